"""Jobs that build a report's source table from a Parquet extract and return the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.gold import jobs as gold_jobs
from rxmart.gold.tables import TRX_COLUMNS
from rxmart.operators.profile import profile_table
from rxmart.operators.reshape import create_literal_df
from rxmart.plans.refresh import build_gold
from rxmart.plans.summary import add_control_totals
from rxmart.reports import previews, stakeholder
from rxmart.settings import OWN_MANUFACTURER
from rxmart.silver import jobs as silver_jobs
from rxmart.silver import tables as silver
from rxmart.silver.extract import Extract
from rxmart.sources import feeds
from rxmart.sources.database import Database


def report_market_share(
    spark: SparkSession, data_dir: str, manufacturer: str | None = OWN_MANUFACTURER
) -> DataFrame:
    """Return a manufacturer's packs with their shares of the total market."""
    database = Database.scratch(spark)
    gold_jobs.market_share(spark, data_dir, database)
    return stakeholder.MARKET_SHARE.rows(database, manufacturer)


def report_brand_trend(
    spark: SparkSession, data_dir: str, manufacturer: str | None = OWN_MANUFACTURER
) -> DataFrame:
    """Return the quarterly sales trend for a manufacturer's brands."""
    database = Database.scratch(spark)
    gold_jobs.brand_quarter_trend(spark, data_dir, database)
    return stakeholder.BRAND_TREND.rows(database, manufacturer)


def report_specialty_sales(
    spark: SparkSession, data_dir: str, manufacturer: str | None = OWN_MANUFACTURER
) -> DataFrame:
    """Return a manufacturer's sales per pack and specialty, sorted by TRx units descending."""
    database = Database.scratch(spark)
    gold_jobs.sales_by_specialty(spark, data_dir, database)
    return stakeholder.SPECIALTY_SALES.rows(database, manufacturer)


def report_top_districts(
    spark: SparkSession, data_dir: str, manufacturer: str | None = OWN_MANUFACTURER
) -> DataFrame:
    """Return a manufacturer's rows from the overall top-ten district ranking."""
    database = Database.scratch(spark)
    gold_jobs.top_districts(spark, data_dir, database)
    return stakeholder.TOP_DISTRICTS.rows(database, manufacturer)


def report_top_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top prescribers in each city."""
    database = Database.scratch(spark)
    gold_jobs.top_prescribers_by_city(spark, data_dir, database)
    return stakeholder.TOP_PRESCRIBERS.rows(database)


def report_pack(
    spark: SparkSession,
    data_dir: str,
    manufacturer: str = OWN_MANUFACTURER,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the gold layer, export all nine reports, and return their control totals."""
    extract = Extract(spark, data_dir)
    database = Database.scratch(spark)
    silver_dfs = {
        silver.SALES.name: extract.sales,
        silver.PRODUCTS.name: extract.products,
        silver.PRESCRIBERS.name: extract.prescribers,
        silver.ADDRESSES.name: extract.addresses,
        silver.ZIP_TERRITORIES.name: extract.zip_territories,
        silver.TERRITORIES.name: extract.territories,
    }
    build_gold(database, given=silver_dfs)
    output_dir = output_dir or f"{database.location}/_reports"
    report_paths = stakeholder.save_report_pack(database, manufacturer, output_dir)

    manifest_rows, exports = [], {}
    for variant, path in report_paths.items():
        table = variant.report.table
        report_df = spark.read.schema(database.read(table).schema).parquet(path)
        manifest_rows.append((path, variant.report.name, variant.manufacturer or "ALL"))
        exports[path] = (report_df, TRX_COLUMNS[table])
    manifest_df = create_literal_df(
        spark, manifest_rows, "folder string, report_name string, audience string"
    )
    return add_control_totals(manifest_df, "folder", exports).drop("folder")


def profile_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw product table's columns and types, with row and null counts."""
    return profile_table(Extract(spark, data_dir).raw(feeds.PRODUCTS))


def preview_geography(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the first ``k`` conformed hierarchy nodes, sorted by level."""
    database = Database.scratch(spark)
    silver_jobs.conform_geography(spark, data_dir, database)
    return previews.preview_geography(database, k)


def preview_territories(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the first ``k`` resolved territories, sorted by code."""
    database = Database.scratch(spark)
    silver_jobs.resolve_geography(spark, data_dir, database)
    return previews.preview_territories(database, k)
