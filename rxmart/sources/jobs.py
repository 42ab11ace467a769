"""Jobs that process the raw delivery lines archived in a Parquet extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.silver.extract import Extract
from rxmart.sources import feeds
from rxmart.sources.deliveries import check_headers


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivery's normalized column names, and flag unexpected columns."""
    return check_headers(Extract(spark, data_dir).raw(feeds.LANDED_LINES))
