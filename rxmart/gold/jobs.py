"""Jobs that build one gold table from a Parquet extract, store it and return the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.gold import tables
from rxmart.silver.extract import Extract
from rxmart.sources.database import Database


def market_share(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Compute each pack's share of its market, by units, volume and dollars."""
    extract = Extract(spark, data_dir)
    return tables.MARKET_SHARE.store(extract.sales, extract.products, database=database)


def brand_quarter_trend(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Sum prescriptions per brand, quarter and manufacturer."""
    extract = Extract(spark, data_dir)
    return tables.BRAND_TREND.store(extract.sales, extract.packs, database=database)


def sales_by_specialty(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Sum prescriptions per pack and prescriber specialty."""
    extract = Extract(spark, data_dir)
    return tables.SPECIALTY_SALES.store(
        extract.sales, extract.prescribers, extract.products, database=database
    )


def top_districts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Find the top ten district-manufacturer pairs by units."""
    extract = Extract(spark, data_dir)
    return tables.TOP_DISTRICTS.store(
        extract.sales,
        extract.packs,
        extract.addresses,
        extract.zip_territories,
        extract.territories,
        database=database,
    )


def top_prescribers_by_city(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Find the top five prescribers by dollars in each city."""
    extract = Extract(spark, data_dir)
    return tables.TOP_PRESCRIBERS.store(
        extract.sales, extract.prescribers, extract.addresses, database=database
    )
