"""Jobs that each train a model on a Parquet extract and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.models import forecast, lapse, recommend, segments, specialty
from rxmart.silver.extract import Extract


def forecast_quarter_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last quarter's units per prescriber and pack from the preceding months."""
    return forecast.forecast_quarter_units(Extract(spark, data_dir).sales)


def writer_lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the risk that each current writer of a pack lapses in the last quarter."""
    return lapse.writer_lapse_risk(Extract(spark, data_dir).sales)


def prescriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster prescribers into eight segments by market mix."""
    extract = Extract(spark, data_dir)
    return segments.prescriber_segments(extract.sales, extract.packs)


def predict_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each prescriber's specialty from their prescriptions, leaving out their own label."""
    extract = Extract(spark, data_dir)
    return specialty.predict_specialty(
        extract.sales, extract.prescribers, extract.packs
    )


def recommend_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five brands that each prescriber is most likely to start prescribing."""
    extract = Extract(spark, data_dir)
    return recommend.recommend_brands(extract.sales, extract.packs)
