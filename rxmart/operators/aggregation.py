"""Grouped aggregations, percentage shares and deduplication by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, struct, when

from rxmart.functions.measures import percent_of
from rxmart.functions.text import quote_name
from rxmart.operators.skew import max_salt_buckets, row_salt


def sum_by(df: DataFrame, keys: Sequence[str], measures: Iterable[str]) -> DataFrame:
    """Sum ``measures`` per group, preserving their column names.

    Null keys form a group, and a group with only null values sums to null.
    """
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def row_count(
    df: DataFrame, keys: Sequence[str] = (), output_col: str = "row_count"
) -> DataFrame:
    """Count the rows of each group, or of the whole table if ``keys`` is empty."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, treating nulls as equal."""
    return df.distinct()


def share_of_group(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add group totals and each row's rounded percentage of them.

    ``measures`` maps a column to its total and share column names. Both are null for rows with a
    null key. The window processes each group in a single task, so ``df`` should be pre-aggregated,
    e.g. to one row per pack. Rows with null keys are distributed across tasks to avoid skew.
    """
    has_keys = expr(" and ".join(f"{quote_name(key)} is not null" for key in keys))
    window = Window.partitionBy(*keys, when(~has_keys, F.hash(*df.columns)))
    totals = {
        total: when(has_keys, F.sum(name).over(window))
        for name, (total, _) in measures.items()
    }
    shares = {
        share: percent_of(name, total) for name, (total, share) in measures.items()
    }
    return df.withColumns(totals).withColumns(shares)


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key that holds ``columns`` and sorts ascending with nulls last."""
    fields = ", ".join(f"{name} is null, {name}" for name in map(quote_name, columns))
    return expr(f"struct({fields})")


def _one_row_per_key(df: DataFrame, keys: Sequence[str], row_agg: Column) -> DataFrame:
    """Select one struct per key with the aggregate ``row_agg`` and expand it into columns.

    Partial aggregation runs in each task before the shuffle, so skewed keys add no extra cost.
    """
    agg_df = df.groupBy(*keys).agg(row_agg.alias("_row"))
    return agg_df.selectExpr(
        *[
            quote_name(name) if name in keys else f"_row.{quote_name(name)}"
            for name in df.columns
        ]
    )


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate deterministically, keeping one complete row per key.

    Keeps the first row by ``order`` and then by the remaining columns, ascending with nulls last.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    if not sort_cols:
        return distinct_rows(df)
    return _one_row_per_key(df, keys, F.min(nulls_last_key(sort_cols)))


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``version_cols``. Null versions sort as oldest."""
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    return _one_row_per_key(df, keys, F.max(struct(*version_cols, *other_cols)))


def mark_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows, and add a flag that is true for exactly one per key: the first by ``order``.

    Rows are ranked within salt buckets, then only the first row of each bucket is ranked per key.
    This avoids shuffling all rows of a hot key to a single task.
    """
    is_first = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order)) == 1
    )
    salted_df = df.withColumn(
        "_heat", row_salt(order, max_salt_buckets(df.sparkSession))
    )
    ranked_df = salted_df.withColumn("_heat", when(~is_first, col("_heat")))
    return ranked_df.withColumn(flag_col, col("_heat").isNull() & is_first).drop(
        "_heat"
    )
