"""Jobs that run one quality check on a Parquet extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.quality import (
    audit,
    duplicates,
    figures,
    geography,
    keys,
    mastering,
    reconciliation,
)
from rxmart.silver.extract import Extract
from rxmart.sources import feeds
from rxmart.sources.database import Database


def dropped_rows_audit(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning drops, and count each feed's rows by outcome."""
    extract = Extract(spark, data_dir)
    raw_feeds = {feed.name: extract.raw(feed) for feed in feeds.FEEDS}
    return audit.audit_dropped_rows(raw_feeds, database or Database.scratch(spark))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting values for duplicate master data keys, and which value was kept."""
    extract = Extract(spark, data_dir)
    master_feeds = (feeds.MARKETS, feeds.PRESCRIBERS, feeds.ADDRESSES, feeds.PRODUCTS)
    return audit.find_duplicate_key_conflicts(
        {feed.name: extract.raw(feed) for feed in master_feeds}
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphan foreign keys in the cleaned data, with the number of affected rows."""
    extract = Extract(spark, data_dir)
    return keys.find_orphan_keys(
        extract.sales,
        extract.packs,
        extract.markets,
        extract.prescribers,
        extract.addresses,
        extract.zip_territories,
        extract.territories,
    )


def trx_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the monthly measures whose total differs from new plus refill."""
    return figures.find_trx_mismatches(Extract(spark, data_dir).monthly_sales)


def repeated_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (prescriber, pack) keys in the raw sales feed."""
    return keys.find_duplicate_sales_keys(Extract(spark, data_dir).raw(feeds.SALES))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each gold table's units against the silver sales."""
    extract = Extract(spark, data_dir)
    return reconciliation.reconcile_gold(
        extract.sales,
        extract.products,
        extract.prescribers,
        extract.addresses,
        extract.zip_territories,
        extract.territories,
    )


def geography_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hierarchy nodes that are duplicated, unreferenced or lack a valid parent."""
    extract = Extract(spark, data_dir)
    return geography.find_geography_defects(extract.geography, extract.zip_territories)


def geography_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ancestors of every hierarchy node, which exposes extra levels and cycles."""
    return geography.find_geography_ancestors(
        Extract(spark, data_dir).raw(feeds.GEOGRAPHY)
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the monthly rows whose unit price is far from their pack's median."""
    return figures.find_unit_price_outliers(Extract(spark, data_dir).sales)


def probable_duplicate_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of prescriber ids that probably belong to the same person."""
    extract = Extract(spark, data_dir)
    return duplicates.find_probable_duplicate_prescribers(
        extract.prescribers, extract.addresses
    )


def master_prescribers(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Merge each person's ids into a master record, ranked by their combined sales."""
    extract = Extract(spark, data_dir)
    return mastering.build_prescriber_master(
        extract.sales,
        extract.prescribers,
        extract.addresses,
        database or Database.scratch(spark),
    )
