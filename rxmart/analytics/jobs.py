"""Jobs that each run one analysis on a Parquet extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.analytics import (
    co_prescribing,
    dashboards,
    districts,
    estimates,
    goals,
    loyalty,
    markets,
    prescribers,
    rebalance,
    sharing,
    territories,
    trends,
)
from rxmart.gold.answers import district_sales
from rxmart.operators.skew import rebalance_scan
from rxmart.scratch import new_scratch_path
from rxmart.settings import OWN_MANUFACTURER
from rxmart.silver.conform import conform_wide_sales
from rxmart.silver.extract import Extract
from rxmart.sources import feeds
from rxmart.sources.database import Database


def sales_mart_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export monthly sales with all their attributes as a denormalized table for dashboards."""
    extract = Extract(spark, data_dir)
    sales = conform_wide_sales(rebalance_scan(extract.raw(feeds.SALES)))
    mart = dashboards.sales_mart(
        sales, extract.prescribers, extract.addresses, extract.products
    )
    return dashboards.export_sales_mart(
        mart, output_dir or new_scratch_path(spark, "export")
    )


def specialty_manufacturer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and count writers for every combination of specialty, manufacturer and quarter."""
    extract = Extract(spark, data_dir)
    return dashboards.specialty_manufacturer_cube(
        extract.sales, extract.prescribers, extract.packs
    )


def brand_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's market share, rank and growth by quarter."""
    extract = Extract(spark, data_dir)
    return trends.brand_share_growth(extract.sales, extract.packs)


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pack's monthly sales with rolling and year-to-date totals."""
    return trends.product_monthly_trend(Extract(spark, data_dir).sales)


def new_refill_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's share of new prescriptions with its share of total prescriptions."""
    extract = Extract(spark, data_dir)
    return trends.new_refill_mix(extract.sales, extract.packs)


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each brand's quarterly change in dollars into volume, price and range effects."""
    extract = Extract(spark, data_dir)
    return markets.price_volume_bridge(extract.sales, extract.packs)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure manufacturer concentration by market and quarter."""
    extract = Extract(spark, data_dir)
    return markets.market_concentration(extract.sales, extract.packs)


def brand_writer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's new, continuing, returning and lapsed writers by month."""
    extract = Extract(spark, data_dir)
    return loyalty.brand_writer_flow(extract.sales, extract.packs)


def writer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each brand's monthly cohorts of new writers."""
    extract = Extract(spark, data_dir)
    return loyalty.writer_cohort_retention(extract.sales, extract.packs)


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prescribers' top-brand transitions from the first half of the year to the second."""
    extract = Extract(spark, data_dir)
    return loyalty.brand_switching(extract.sales, extract.packs)


def brand_co_prescribing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared writer count and lift for each pair of brands."""
    extract = Extract(spark, data_dir)
    return co_prescribing.brand_co_prescribing(extract.sales, extract.packs)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to every level of the geography hierarchy."""
    extract = Extract(spark, data_dir)
    return districts.geography_rollup(
        extract.sales, extract.addresses, extract.zip_territories, extract.territories
    )


def district_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by total yearly units."""
    extract = Extract(spark, data_dir)
    return districts.district_ranking(
        extract.sales, extract.addresses, extract.zip_territories, extract.territories
    )


def top_districts_per_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten districts for each manufacturer."""
    extract = Extract(spark, data_dir)
    geo_tables = (extract.addresses, extract.zip_territories, extract.territories)
    totals = district_sales(extract.sales, extract.packs, *geo_tables)
    return districts.top_districts_per_manufacturer(totals)


def territory_sales_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate all sales to territories, splitting the sales of shared ZIP codes."""
    extract = Extract(spark, data_dir)
    return territories.territory_sales_allocated(
        extract.sales, extract.addresses, extract.zip_territories
    )


def territory_market_share(
    spark: SparkSession, data_dir: str, manufacturer: str = OWN_MANUFACTURER
) -> DataFrame:
    """Compare a manufacturer's market share in each territory with its overall share."""
    extract = Extract(spark, data_dir)
    return territories.territory_market_share(
        extract.sales,
        extract.packs,
        extract.addresses,
        extract.zip_territories,
        manufacturer,
    )


def territory_target_list(
    spark: SparkSession, data_dir: str, manufacturer: str = OWN_MANUFACTURER
) -> DataFrame:
    """List each territory's top ten prescribers who prescribe only competitors' products."""
    extract = Extract(spark, data_dir)
    return territories.territory_target_list(
        extract.sales,
        extract.packs,
        extract.addresses,
        extract.zip_territories,
        manufacturer,
    )


def suggest_zip_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a territory for each ZIP code that has sales but is missing from the ZIP map."""
    extract = Extract(spark, data_dir)
    return territories.suggest_zip_territories(
        extract.sales, extract.addresses, extract.zip_territories
    )


def territory_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group territories that are connected by shared ZIP codes."""
    return territories.territory_overlap_groups(
        Extract(spark, data_dir).zip_territories
    )


def rebalance_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a ZIP map that balances each district's territories, reassigning few prescribers."""
    extract = Extract(spark, data_dir)
    return rebalance.rebalance_territories(
        extract.sales, extract.addresses, extract.zip_territories, extract.territories
    )


def prescriber_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yearly sales in one row per prescriber."""
    extract = Extract(spark, data_dir)
    return prescribers.prescriber_scorecard(
        extract.sales, extract.prescribers, extract.addresses
    )


def prescriber_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each market's prescribers to deciles of roughly equal unit volume."""
    extract = Extract(spark, data_dir)
    return prescribers.prescriber_deciles(extract.sales, extract.packs)


def practice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group prescribers into accounts by the sites they share, and sum each account's units."""
    extract = Extract(spark, data_dir)
    return prescribers.practice_groups(extract.sales, extract.raw(feeds.ADDRESSES))


def approx_brand_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's number of writers, per quarter and for the year."""
    extract = Extract(spark, data_dir)
    return estimates.approx_brand_writers(extract.sales, extract.packs)


def approx_geography_reach(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Store a sketch per territory, and merge them to estimate active prescribers at each level."""
    extract = Extract(spark, data_dir)
    database = database or Database.scratch(spark)
    sketches = estimates.store_territory_reach(
        extract.sales, extract.addresses, extract.zip_territories, database
    )
    return estimates.approx_geography_reach(sketches, extract.territories)


def approx_prescriber_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of yearly dollars per prescriber within each specialty."""
    extract = Extract(spark, data_dir)
    return estimates.approx_prescriber_quantiles(extract.sales, extract.prescribers)


def shareable_sales_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export brand sales by specialty and location, in groups of at least five prescribers."""
    extract = Extract(spark, data_dir)
    grouped_sales = sharing.shareable_sales(
        extract.sales, extract.packs, extract.prescribers, extract.addresses
    )
    return sharing.export_shareable_sales(
        grouped_sales, output_dir or new_scratch_path(spark, "export")
    )


def territory_goal_attainment(
    spark: SparkSession, data_dir: str, manufacturer: str = OWN_MANUFACTURER
) -> DataFrame:
    """Allocate a manufacturer's fourth-quarter goal to territories, and rank them by attainment."""
    extract = Extract(spark, data_dir)
    return goals.territory_goal_attainment(
        extract.sales,
        extract.packs,
        extract.addresses,
        extract.zip_territories,
        manufacturer,
    )
