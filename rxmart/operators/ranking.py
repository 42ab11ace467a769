"""Sorting and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from rxmart.functions.text import ColumnOrName
from rxmart.operators.skew import max_salt_buckets, row_salt

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def sort_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort across all partitions. Nulls come first when ascending and last when descending."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``. Each task emits only its local top ``k``."""
    return sort_rows(df, order).limit(k)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Number the rows of each group from 1 and keep the first ``n``.

    Spark's window group limit keeps only each task's top ``n`` rows per group before the shuffle,
    so a large group is never sent to a single task. If ``n`` exceeds the optimizer's threshold,
    groups are first ranked within salt buckets for the same effect. ``order`` should have no ties.
    """

    def keep_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn(rank_col, rank).where(col(rank_col) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salted_df = df.withColumn(
            "_salt", row_salt(df.columns, max_salt_buckets(spark))
        )
        df = keep_top_n(salted_df, [*keys, "_salt"]).drop("_salt")
    return keep_top_n(df, keys)
