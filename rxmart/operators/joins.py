"""Dimension lookups and skew-aware joins. As in any equi-join, null keys never match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit, when

from rxmart.functions.text import quote_name
from rxmart.operators.projection import drop_null_rows
from rxmart.operators.skew import (
    fits_broadcast,
    find_hot_buckets,
    key_bucket,
    row_salt,
    rows_per_task,
)
from rxmart.scratch import stage, stage_and_observe

# Number of 64-bit words in the ``without_keys`` bitmap, and therefore its maximum row count.
_BITMAP_WORDS = 1 << 22


def lookup(df: DataFrame, dim: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left join a dimension on one or more join keys with the same name on both sides."""
    return df.join(dim, keys if isinstance(keys, str) else list(keys), "left")


def lookup_mapped(
    df: DataFrame, dim: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Left join a dimension whose join key has a different name."""
    return lookup(df, dim.withColumnRenamed(right_key, left_key), left_key)


def lookup_required(
    df: DataFrame, dim: DataFrame, key: str, required_col: str
) -> DataFrame:
    """Inner join to the dimension rows where ``required_col`` is not null."""
    return df.join(drop_null_rows(dim, [required_col]), key)


def join_skewed(
    df: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join unaggregated rows with potentially skewed keys to a dimension.

    A dimension within the broadcast threshold is broadcast. Otherwise the rows in hot key buckets
    are salted across as many tasks as needed, and only those buckets' dimension rows are
    replicated. The salt hashes all columns, or only ``salt_by``, which lets Spark prune the rest.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Hot key detection makes an extra
    pass over the key columns of ``df``, so ``df`` should be a scan or be materialized.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join can't be salted")
    keys = list(keys)
    if fits_broadcast(dim):
        return df.join(broadcast(dim), keys, how)
    hot_buckets = find_hot_buckets(df, keys)
    if not hot_buckets:
        return df.join(dim, keys, how)
    if df.select(*keys).dtypes != dim.select(*keys).dtypes:
        raise TypeError(
            f"{keys} must have the same types on both sides to be hashed alike"
        )

    # Safe to broadcast: ``salt_counts`` has at most KEY_BUCKETS rows.
    values = ", ".join(f"({bucket}L, {count})" for bucket, count in hot_buckets.items())
    salt_counts = broadcast(
        df.sparkSession.sql(f"VALUES {values} AS pieces(_bucket, _pieces)")
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = lookup(
            input_df.withColumn("_bucket", key_bucket(keys)), salt_counts, "_bucket"
        )
        return joined_df.withColumn("_salt", salt).drop("_bucket", "_pieces")

    is_cold = col("_pieces").isNull()
    left_salt = when(is_cold, 0).otherwise(
        row_salt(salt_by or df.columns, col("_pieces"))
    )
    salted_df = add_salt(df, left_salt)
    replicated_dim = add_salt(
        dim, expr("explode(sequence(0, coalesce(_pieces, 1) - 1))")
    )
    return salted_df.join(replicated_dim, [*keys, "_salt"], how).drop("_salt")


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-key aggregates back to their source rows, as an alternative to a window function.

    Spark estimates an aggregate to be about as large as its input. If that exceeds the broadcast
    threshold, the summary is staged first so its actual size determines whether to shuffle.
    """
    if not fits_broadcast(summary):
        summary = stage(summary, "summary")
    return join_skewed(df, summary, keys, "inner")


def stage_lookup(df: DataFrame, label: str, entries: Column | None = None) -> DataFrame:
    """Stage a narrow lookup table, such as a list of IDs, for joining to much wider rows.

    Rows are counted during the write. A table of up to ``spark.rxmart.rowsPerTask`` rows gets a
    broadcast hint to avoid shuffling the wide side; larger tables get no hint. If a row contains
    an array, ``entries`` gives the number of rows it counts as.
    """
    staged, count = stage_and_observe(
        df, label, F.sum(lit(1) if entries is None else entries)
    )
    return (
        broadcast(staged) if (count or 0) <= rows_per_task(df.sparkSession) else staged
    )


def without_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join against a materialized table of keys, shuffling few of the retained rows.

    Up to ``spark.rxmart.rowsPerTask`` keys are broadcast. Larger sets are hashed into a fixed-size
    bitmap (a single-hash Bloom filter), and only possible matches enter the anti-join. ``df``
    should be a scan.
    """
    if keys.count() <= rows_per_task(df.sparkSession):
        return df.join(broadcast(keys), keys.columns, "left_anti")
    hash_sql = f"xxhash64(1, {', '.join(map(quote_name, keys.columns))})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 6), {_BITMAP_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(
        broadcast(stage(bitmap, "bitmap")), word_index == col("_word"), "left"
    )
    may_match = coalesce(col("_bits").bitwiseAND(bit_mask), lit(0)) != 0
    candidates, unmatched = (
        joined.where(cond).select(df["*"]) for cond in (may_match, ~may_match)
    )
    return unmatched.unionByName(
        join_skewed(stage(candidates, "rows"), keys, keys.columns, "left_anti")
    )
