"""SparkSession helpers and the recommended configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Fail on numeric overflow or invalid casts instead of returning null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "rxmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def derive_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same tables and configuration as ``spark``, plus ``overrides``."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
