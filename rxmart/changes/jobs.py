"""Jobs that apply the change logs of a Parquet extract to its feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.changes import addresses, alignment, closes
from rxmart.changes.gold_feed import GoldChangeFeed
from rxmart.changes.restatements import RestatedSales
from rxmart.plans.refresh import build_gold, build_silver
from rxmart.settings import SALES_YEAR
from rxmart.silver.extract import Extract
from rxmart.sources.database import Database
from rxmart.sources.feeds import ADDRESS_CHANGES, RESTATEMENTS


def merge_address_changes(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Store the clean addresses and merge the change log into them."""
    extract = Extract(spark, data_dir)
    table = addresses.CurrentAddresses(database or Database.scratch(spark))
    table.load(extract.addresses)
    table.merge(extract.raw(ADDRESS_CHANGES))
    return table.read()


def address_history(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each prescriber's address."""
    extract = Extract(spark, data_dir)
    return addresses.store_address_history(
        extract.addresses,
        extract.raw(ADDRESS_CHANGES),
        database or Database.scratch(spark),
    )


def merge_restatements(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Store the monthly sales and merge the restatements into them."""
    extract = Extract(spark, data_dir)
    table = RestatedSales(database or Database.scratch(spark))
    table.load(extract.monthly_sales)
    table.merge(extract.raw(RESTATEMENTS))
    return table.read()


def territory_move_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the address changes move prescribers and their units between territories."""
    extract = Extract(spark, data_dir)
    new_addresses = addresses.apply_address_changes(
        extract.addresses, extract.raw(ADDRESS_CHANGES)
    )
    return alignment.territory_move_impact(
        extract.sales, extract.addresses, new_addresses, extract.zip_territories
    )


def territory_sales_as_of_month(
    spark: SparkSession, data_dir: str, year: int = SALES_YEAR
) -> DataFrame:
    """Credit each month's sales to the prescriber's territories as of the start of that month."""
    extract = Extract(spark, data_dir)
    history = addresses.address_history(extract.addresses, extract.raw(ADDRESS_CHANGES))
    return alignment.territory_sales_as_of_month(
        extract.sales, history, extract.zip_territories, year
    )


def sales_as_reported(
    spark: SparkSession, data_dir: str, year: int = SALES_YEAR
) -> DataFrame:
    """Reproduce each brand's monthly sales as of every month-end close."""
    extract = Extract(spark, data_dir)
    return closes.sales_as_reported(
        extract.sales, extract.raw(RESTATEMENTS), extract.packs, year
    )


def gold_change_feed(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the silver and gold tables, apply both logs, and return the gold rows that changed."""
    extract = Extract(spark, data_dir)
    database = database or Database.scratch(spark)
    build_silver(database, given=extract.as_bronze())
    build_gold(database)
    feed = GoldChangeFeed(database)
    feed.load()
    changes = feed.apply(extract.raw(RESTATEMENTS), extract.raw(ADDRESS_CHANGES))
    return changes.drop("row_before", "row_after")
