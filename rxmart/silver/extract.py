"""Conformed views of a Parquet extract, for running a single job without a refresh."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rxmart.concurrency import map_concurrently
from rxmart.operators.projection import require_columns
from rxmart.silver import conform, rules
from rxmart.sources import feeds
from rxmart.sources.versions import CommitRecord


class Extract:
    """Reader for a directory with one ``<name>.parquet`` file or subdirectory per source dataset.

    Also accepts a refreshed database's directory, reading the seven feeds from its bronze tables.

    The properties are lazily evaluated DataFrames. A job reads only the datasets and columns it
    uses, and the cleaning steps become part of its query plan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, dataset: feeds.Dataset) -> DataFrame:
        """Read a raw dataset and validate that it has the required columns."""
        df = self.spark.read.parquet(self._path(dataset))
        return require_columns(df, dataset.columns, dataset.name)

    def as_bronze(self) -> dict[str, DataFrame]:
        """Return the seven raw feeds, keyed by bronze table name."""
        dfs = map_concurrently(self.spark, self.raw, feeds.FEEDS)
        return {feed.table: df for feed, df in zip(feeds.FEEDS, dfs)}

    def _path(self, dataset: feeds.Dataset) -> str:
        if isinstance(dataset, feeds.Feed):
            bronze_commit = CommitRecord.of(
                self.spark, f"{self.data_dir}/{dataset.table}"
            )
            if bronze_commit:
                return bronze_commit.folder
        return f"{self.data_dir}/{dataset.name}.parquet"

    @cached_property
    def geography(self) -> DataFrame:
        """The valid nodes of the hierarchy."""
        return conform.conform_geography(self.raw(feeds.GEOGRAPHY))

    @cached_property
    def territories(self) -> DataFrame:
        """Each territory with its district, region and nation."""
        return conform.resolve_geography(self.geography)

    @cached_property
    def markets(self) -> DataFrame:
        """Markets, deduplicated by market code."""
        return conform.conform_markets(self.raw(feeds.MARKETS))

    @cached_property
    def prescribers(self) -> DataFrame:
        """Prescriber profiles, deduplicated by prescriber ID."""
        return conform.conform_prescribers(self.raw(feeds.PRESCRIBERS))

    @cached_property
    def addresses(self) -> DataFrame:
        """Addresses, deduplicated by prescriber ID."""
        return conform.conform_addresses(self.raw(feeds.ADDRESSES))

    @cached_property
    def zip_territories(self) -> DataFrame:
        """Distinct ZIP-to-territory mappings."""
        return conform.conform_zip_territories(self.raw(feeds.ZIP_TERRITORIES))

    @cached_property
    def products(self) -> DataFrame:
        """Products, deduplicated by pack ID and enriched with the market name."""
        return conform.conform_products(self.raw(feeds.PRODUCTS), self.markets)

    @cached_property
    def packs(self) -> DataFrame:
        """Products, deduplicated by pack ID, for jobs that don't need market names."""
        return rules.PRODUCTS.conformed(self.raw(feeds.PRODUCTS))

    @cached_property
    def sales(self) -> DataFrame:
        """Conformed sales in wide format."""
        return conform.conform_wide_sales(self.raw(feeds.SALES))

    @cached_property
    def monthly_sales(self) -> DataFrame:
        """Conformed sales in monthly (long) format."""
        return conform.conform_stored_sales(self.raw(feeds.SALES))
