"""Jobs that build an entire layer from a Parquet extract and return a summary of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.plans.refresh import build_gold, build_silver
from rxmart.plans.summary import column_summary
from rxmart.silver.extract import Extract
from rxmart.sources.database import Database


def build_silver_layer(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build and write the eight silver tables, using the extract as the bronze layer."""
    database = database or Database.scratch(spark)
    silver_tables = build_silver(database, given=Extract(spark, data_dir).as_bronze())
    return column_summary(database, silver_tables, "char_count")


def build_gold_layer(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build and write the silver layer, then the five gold tables derived from it."""
    database = database or Database.scratch(spark)
    build_silver(database, given=Extract(spark, data_dir).as_bronze())
    return column_summary(database, build_gold(database), "value_sum")
