"""Jobs that build one silver table from a Parquet extract, write it and return the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.silver import tables
from rxmart.silver.extract import Extract
from rxmart.sources import feeds
from rxmart.sources.database import Database


def conform_geography(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Validate and clean the nodes of the sales hierarchy."""
    raw = Extract(spark, data_dir).raw(feeds.GEOGRAPHY)
    return tables.GEOGRAPHY.store(raw, database=database)


def resolve_geography(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Resolve each territory's district, region and nation."""
    return tables.TERRITORIES.store(
        Extract(spark, data_dir).geography, database=database
    )


def conform_markets(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Clean markets and deduplicate by market code."""
    raw = Extract(spark, data_dir).raw(feeds.MARKETS)
    return tables.MARKETS.store(raw, database=database)


def conform_prescribers(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Clean prescriber profiles and deduplicate by prescriber ID."""
    raw = Extract(spark, data_dir).raw(feeds.PRESCRIBERS)
    return tables.PRESCRIBERS.store(raw, database=database)


def conform_addresses(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Clean addresses and deduplicate by prescriber ID."""
    raw = Extract(spark, data_dir).raw(feeds.ADDRESSES)
    return tables.ADDRESSES.store(raw, database=database)


def conform_zip_territories(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Clean and deduplicate the ZIP-to-territory mappings."""
    raw = Extract(spark, data_dir).raw(feeds.ZIP_TERRITORIES)
    return tables.ZIP_TERRITORIES.store(raw, database=database)


def conform_products(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Clean the product master, deduplicate by pack ID and add the market name."""
    extract = Extract(spark, data_dir)
    return tables.PRODUCTS.store(
        extract.raw(feeds.PRODUCTS), extract.markets, database=database
    )


def conform_sales(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Unpivot the wide sales feed into monthly rows with normalized keys."""
    raw = Extract(spark, data_dir).raw(feeds.SALES)
    return tables.SALES.store(raw, database=database)
