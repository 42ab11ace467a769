"""Control totals of stored tables, for comparing refresh runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rxmart.concurrency import map_concurrently
from rxmart.functions.measures import dollars_to_double, or_zero, sum_dollars
from rxmart.functions.text import quote_text
from rxmart.gold.tables import TRX_COLUMNS
from rxmart.operators.joins import lookup
from rxmart.operators.profile import profile_table
from rxmart.operators.reshape import create_literal_df, union_by_name
from rxmart.plans.refresh import LAYERS, written_in_run
from rxmart.sources.database import Database


def add_control_totals(
    metadata: DataFrame,
    key: str,
    table_data: Mapping[str, tuple[DataFrame, Sequence[str] | None]],
) -> DataFrame:
    """Add ``row_count``, ``trx_unit`` and ``trx_dollar`` to per-table metadata, in one Spark job.

    ``table_data`` maps each value of ``key`` to a DataFrame and its unit and dollar columns, if any.
    """
    measure_dfs = []
    for name, (df, columns) in table_data.items():
        unit_col, dollar_col = columns or ("null", "null")
        key_expr = f"{quote_text(name)} AS {key}"
        measure_dfs.append(
            df.selectExpr(
                key_expr, f"bigint({unit_col}) unit", f"double({dollar_col}) dollar"
            )
        )
    totals = (
        union_by_name(measure_dfs)
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            F.sum("unit").alias("trx_unit"),
            sum_dollars("dollar").alias("trx_dollar"),
        )
    )
    joined = lookup(metadata, totals, key).withColumn("row_count", or_zero("row_count"))
    return dollars_to_double(
        joined.select(*metadata.columns, "row_count", "trx_unit", "trx_dollar")
    )


def refresh_summary(database: Database) -> DataFrame:
    """Return one row per table with its layer, the run that wrote it and its control totals."""
    tables = [
        (layer, table) for layer, table_names in LAYERS.items() for table in table_names
    ]
    metadata = create_literal_df(
        database.spark,
        [(layer, table, written_in_run(database, table)) for layer, table in tables],
        "layer string, table_name string, written_in_run int",
    )
    table_names = [table for _, table in tables]
    dfs = map_concurrently(database.spark, database.read, table_names)
    table_data = {
        name: (df, TRX_COLUMNS.get(name)) for name, df in zip(table_names, dfs)
    }
    return add_control_totals(metadata, "table_name", table_data)


def column_summary(
    database: Database, tables: Sequence[str], *statistics: str
) -> DataFrame:
    """Return row and null counts and the given ``profile_table`` statistics per table and column."""

    def summarize(table: str) -> DataFrame:
        return profile_table(database.read(table), statistics).select(
            lit(table).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
            *statistics,
        )

    return union_by_name(map_concurrently(database.spark, summarize, tables))
