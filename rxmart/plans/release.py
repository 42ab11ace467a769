"""Publish the five gold tables to the consumer database using write-audit-publish.

A release is staged and validated before any of its tables becomes visible. If the build fails, or
the output suggests a missing delivery, the last good release stays in place.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from rxmart.concurrency import map_concurrently
from rxmart.gold.tables import GOLD_TABLES, TRX_COLUMNS, prepare_sales_inputs
from rxmart.operators.projection import MissingColumnsError
from rxmart.operators.reshape import create_literal_df
from rxmart.plans.summary import add_control_totals
from rxmart.silver import tables as silver
from rxmart.silver.conform import conform_wide_sales
from rxmart.sources.database import Database, StagedVersion
from rxmart.sources.table import Table
from rxmart.sources.versions import discard_version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReleaseResult:
    """A release's outcome (``published``, ``held`` or ``failed``) and row count per built table."""

    target: Database
    outcome: str
    built_rows: Mapping[str, int] = field(default_factory=dict)
    error: Exception | None = None

    def summary(self) -> DataFrame:
        """Return one row per gold table, with its current control totals in the target database."""
        spark = self.target.spark
        metadata = []
        table_data = {}
        for name in (table.name for table in GOLD_TABLES):
            qualified_name = f"{self.target.name}.{name}"
            metadata.append(
                (name, qualified_name, self.outcome, self.built_rows.get(name))
            )
            if self.target.receipt(name):
                table_data[name] = self.target.read(name), TRX_COLUMNS[name]
            else:
                table_data[name] = spark.range(0), None
        schema = "table_name string, qualified_name string, outcome string, built_rows bigint"
        return add_control_totals(
            create_literal_df(spark, metadata, schema), "table_name", table_data
        )


def release_gold(
    raw_dfs: Mapping[str, DataFrame],
    catalog: str,
    schema: str,
    location: str | None = None,
) -> ReleaseResult:
    """Build, validate and publish the gold tables from seven raw inputs keyed by bronze table name.

    A release is held if it would empty a non-empty table. An unknown catalog raises an error.
    """
    spark = next(iter(raw_dfs.values())).sparkSession
    target = Database(spark, f"{catalog}.{schema}", location)
    try:
        staged_versions = stage_gold(target, _build_silver_frames(raw_dfs))
    except (MissingColumnsError, PySparkException, Py4JJavaError) as error:
        log.error("the release to %s could not be built: %s", target.name, error)
        return ReleaseResult(target, "failed", error=error)

    row_counts = {version.table: version.rows.count() for version in staged_versions}
    empty_tables = [
        name for name, count in row_counts.items() if not count and target.receipt(name)
    ]
    if any(not target.read(name).isEmpty() for name in empty_tables):
        for version in staged_versions:
            discard_version(spark, version.receipt.folder)
        return ReleaseResult(target, "held", row_counts)
    for version in staged_versions:
        target.publish(version)
    return ReleaseResult(target, "published", row_counts)


def stage_gold(
    database: Database, silver_dfs: Mapping[str, DataFrame]
) -> list[StagedVersion]:
    """Stage the next version of each gold table from silver DataFrames keyed by table name."""
    gold_dfs = {}
    for table, sales in prepare_sales_inputs(silver_dfs[silver.SALES.name]).items():
        input_dfs = {**silver_dfs, silver.SALES.name: sales}
        gold_dfs[table] = table.build(*[input_dfs[name] for name in table.inputs])

    def stage_table(table: Table) -> StagedVersion:
        return database.draft(gold_dfs[table], table.name, table.comment)

    return map_concurrently(database.spark, stage_table, GOLD_TABLES)


def _build_silver_frames(raw_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build lazy silver DataFrames. Sales stay in wide format, as nothing needs monthly rows."""
    dfs = dict(raw_dfs)
    for table in silver.SILVER_TABLES:
        build = conform_wide_sales if table is silver.SALES else table.build
        dfs[table.name] = build(*[dfs[name] for name in table.inputs])
    return dfs
