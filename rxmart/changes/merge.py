"""Upsert versioned changes into a table, at a cost that scales with batch size, not table size.

Each row stores the version of the change that wrote it, and the highest version per key is kept.
Merges are therefore idempotent, and batches may arrive in any order.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from rxmart.functions.text import quote_text
from rxmart.operators.aggregation import latest_by_key
from rxmart.operators.joins import without_keys
from rxmart.operators.reshape import create_literal_df, union_by_name
from rxmart.operators.skew import estimate_size_bytes, rows_per_task, scan_settings
from rxmart.scratch import stage_and_observe
from rxmart.session import derive_session
from rxmart.sources.database import Database

# Maximum number of scans in the ``read_by_shard`` plan. Beyond this, shards share scans.
_MAX_SCANS = 128

# Scans don't buffer rows, so each scan task can read this many task-sized partitions.
_SCAN_FACTOR = 8

# Caps the size of a scan task when a table has outgrown its shard count.
_MAX_SCAN_BYTES = 128 << 20

# Spark's default Parquet timestamp type has no statistics for predicate pushdown. This type lets a
# merge skip row groups in which every version is null when it scans for earlier changes.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Batch(NamedTuple):
    """Staged ``rows`` with their shard column, and the table ``partitions`` they affect."""

    rows: DataFrame
    partitions: list[str]


def estimate_shard_count(
    df: DataFrame, partitions_per_shard: int = 1, row_count: int | None = None
) -> int:
    """Estimate the number of shards needed for each partition to fit in one task."""
    row_count = df.count() if row_count is None else row_count
    return max(
        1, math.ceil(row_count / partitions_per_shard / rows_per_task(df.sparkSession))
    )


@dataclass(frozen=True)
class ShardedTable:
    """A stored table partitioned by ``split_by`` and by a hash of ``shard_by``."""

    database: Database
    name: str
    shard_by: Sequence[str]
    split_by: Sequence[str] = ()

    def load(self, df: DataFrame, comment: str, shards: int) -> None:
        """Create or replace the table."""
        # A union uses its first DataFrame's session, so the empty one applies the write settings.
        session = derive_session(df.sparkSession, _WRITE_SETTINGS)
        df = create_literal_df(session, [], df.schema).union(df)
        sharded_df = self._gathered(self._with_shard(df, shards))
        self.database.store(
            sharded_df, self.name, comment, self._partition_by, {"shards": shards}
        )

    def batch(self, df: DataFrame) -> Batch:
        """Shard and stage rows as a batch, which is reusable for tables with the same sharding."""
        sharded_df = self._with_shard(
            df, self.database.finished(self.name).notes["shards"]
        )
        return Batch(
            *stage_and_observe(
                sharded_df, "batch", expr(f"collect_set({self._partition})")
            )
        )

    def read(self, batch: Batch | None = None) -> DataFrame:
        """Read the table, pruning to the batch's partitions if a batch is given."""
        df = self.database.read(self.name)
        if batch is None:
            return df
        partition_literals = ", ".join(map(quote_text, batch.partitions)) or "null"
        return df.where(f"{self._partition} IN ({partition_literals})")

    def read_by_shard(self) -> DataFrame:
        """Read all rows, co-locating each shard in a few tasks according to its size on disk.

        By default Spark assigns files to tasks by size, which scatters the rows of a key. That makes
        partial aggregation across ``split_by`` ineffective before the shuffle.
        """
        spark = self.database.spark
        df = self.read()
        scan_id = col("shard") % _MAX_SCANS
        metadata = self.database.finished(self.name)
        num_scans = min(metadata.notes["shards"], _MAX_SCANS)
        if num_scans < 2 or not metadata.folders:
            return df
        scans = [df.where(scan_id == i) for i in range(num_scans)]
        sizes = [estimate_size_bytes(scan) for scan in scans]
        num_tasks = max(
            spark.sparkContext.defaultParallelism, len(metadata.folders) / _SCAN_FACTOR
        )
        bytes_per_task = min(sum(sizes) / num_tasks, _MAX_SCAN_BYTES)
        # Spark runs a union of single-partition DataFrames as one task, so give each at least two.
        return union_by_name(
            scan.coalesce(max(2, round(size / bytes_per_task)))
            for scan, size in zip(scans, sizes)
        )

    def merge(
        self,
        batch: Batch,
        keys: Sequence[str],
        version_columns: Sequence[str],
        row_count: int | None = None,
    ) -> None:
        """Upsert the latest change for each key in the batch, replacing all of the key's rows.

        Each key must map to one partition. Only the batch's partitions are read and rewritten, and
        they are replaced together. Rows from the initial load have a null version and are not
        shuffled. Passing the table's ``row_count`` avoids a count when every partition is affected.
        """
        if not batch.partitions:
            return
        current = self._read_to_rewrite(batch, row_count)
        is_original = col(version_columns[0]).isNull()
        unchanged = without_keys(current.where(is_original), batch.rows.select(*keys))
        latest = latest_by_key(
            current.where(~is_original).unionByName(batch.rows), keys, version_columns
        )
        self.database.replace_partitions(
            unchanged.unionByName(self._gathered(latest)), self.name
        )

    def _read_to_rewrite(self, batch: Batch, row_count: int | None) -> DataFrame:
        """Read the batch's partitions in tasks small enough for the partitioned write's sort."""
        spark, df = self.database.spark, self.read(batch)
        settings = scan_settings(df, row_count if self._is_covered_by(batch) else None)
        session = derive_session(spark, {**settings, **_WRITE_SETTINGS})
        session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
        database = Database(session, self.database.name, self.database.location)
        return replace(self, database=database).read(batch)

    def _is_covered_by(self, batch: Batch) -> bool:
        """Return whether the table has partitions and the batch affects all of them."""
        # Convert partition paths (month_num=3/shard=7) to the batch's format (3/7).
        table_partitions = {
            re.sub(r"\w+=", "", path)
            for path in self.database.finished(self.name).folders
        }
        return bool(table_partitions) and table_partitions <= set(batch.partitions)

    @property
    def _partition_by(self) -> list[str]:
        return [*self.split_by, "shard"]

    @property
    def _partition(self) -> str:
        return f"concat_ws('/', {', '.join(self._partition_by)})"

    def _with_shard(self, df: DataFrame, shards: int) -> DataFrame:
        return df.withColumn(
            "shard", pmod(xxhash64(*self.shard_by), lit(shards)).cast("int")
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Spark still splits oversized partitions."""
        return df.hint("rebalance", *self._partition_by)
