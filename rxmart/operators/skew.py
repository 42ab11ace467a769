"""Size estimation and skew detection, used by operators to decide when to split hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from rxmart.functions.text import quote_name

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ROWS_PER_TASK_SETTING = "spark.rxmart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Number of hash buckets used to count keys. Bounds how much data the count shuffles and collects.
KEY_BUCKETS = 1 << 16

_MIN_REPARTITION_BYTES = 4 << 20
_TARGET_TASK_BYTES = 128 << 20
_SKEW_FACTOR = 2
_FILES_PER_TASK = 32


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the maximum number of salt buckets for a hot key.

    This exceeds the shuffle partition count because buckets may hash to the same partition.
    """
    return 4 * shuffle_partitions(spark)


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``, in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_threshold(df.sparkSession)


def scan_settings(scan: DataFrame, row_count: int | None = None) -> dict[str, str]:
    """Return any config overrides needed for each scan task to read about ``rows_per_task`` rows.

    Spark sizes input partitions by bytes, so a Parquet partition may far exceed that row count.
    Row groups are never split across tasks. Runs a count unless ``row_count`` is given.
    """
    spark = scan.sparkSession
    num_tasks = (scan.count() if row_count is None else row_count) / rows_per_task(
        spark
    )
    if num_tasks <= 1:
        return {}
    task_bytes = math.ceil(estimate_size_bytes(scan) / num_tasks)
    if (
        task_bytes
        >= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return {}
    return {
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.files.openCostInBytes": str(task_bytes // _FILES_PER_TASK),
    }


def is_scan_underparallelized(scan: DataFrame) -> bool:
    """Return whether a Parquet scan of non-trivial size is concentrated in a few partitions.

    This happens because row groups can't be split. The check is skipped for inputs large enough
    to use every core.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if (
        not _MIN_REPARTITION_BYTES
        <= estimate_size_bytes(scan)
        < cores * _TARGET_TASK_BYTES
    ):
        return False
    # Cheap to collect: at this size there is about one partition per core, and no columns are read.
    counts = [
        row["count"] for row in scan.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts, default=0) > _SKEW_FACTOR * sum(counts) / cores


def rebalance_scan(scan: DataFrame) -> DataFrame:
    """Repartition an underparallelized scan. Use before work that costs far more than a shuffle."""
    if not is_scan_underparallelized(scan):
        return scan
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores, monotonically_increasing_id())


def row_salt(columns: Sequence[str], num_salts: Column | int) -> Column:
    """Return a salt in ``[0, num_salts)`` by hashing ``columns`` and the input partition ID.

    Only the partition ID distinguishes duplicate rows. The salt does not depend on randomness or
    row order, so a task retried after executor loss sends every row to the same partition.
    """
    return pmod(F.hash(spark_partition_id(), *map(quote_name, columns)), lit(num_salts))


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's key."""
    return pmod(xxhash64(lit(0), *keys), lit(KEY_BUCKETS))


def find_hot_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each key bucket with too many rows for one task to the number of salts it needs.

    If the table is so large that every bucket exceeds the limit, only those with over twice the
    average row count are hot. These counts affect partitioning only, never query results.
    """
    spark = df.sparkSession
    counts = df.groupBy(key_bucket(keys)).count()
    large_buckets = dict(counts.where(col("count") > rows_per_task(spark)).collect())
    balanced_size = sum(large_buckets.values()) / min(
        max_salt_buckets(spark), KEY_BUCKETS // 2
    )
    max_rows = max(rows_per_task(spark), balanced_size)
    return {
        bucket: math.ceil(n / max_rows)
        for bucket, n in large_buckets.items()
        if n > max_rows
    }
