"""Read an input directory as a file stream and checkpoint streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rxmart.operators.skew import SHUFFLE_PARTITIONS_SETTING, shuffle_partitions
from rxmart.session import derive_session, is_local_mode
from rxmart.sources.database import Database
from rxmart.sources.delimited import SEPARATOR
from rxmart.sources.feeds import Dataset

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "sep": SEPARATOR,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}

# Spark skips files more than maxFileAge older than the newest file (one week by default).
_UNLIMITED_FILE_AGE = "1000000d"

# Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    dataset: Dataset,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream files of any age from ``input_dir`` recursively, using the dataset's schema.

    Files must appear atomically, for example by being moved in. ``csv`` means pipe-delimited text
    with a header and the declared columns in order. ``files_per_batch`` rate-limits a backlog.

    The stream runs in its own session with a RocksDB state store. ``state_partitions`` is fixed
    on the first run. It defaults to the session's shuffle partition count, capped at the number
    of cores in local mode.
    """
    partitions = shuffle_partitions(spark)
    if is_local_mode(spark):
        partitions = min(partitions, spark.sparkContext.defaultParallelism)
    settings = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS_SETTING: str(state_partitions or partitions),
    }
    reader = derive_session(spark, settings).readStream.schema(dataset.schema)
    reader = reader.options(
        maxFileAge=_UNLIMITED_FILE_AGE, **_FORMAT_OPTIONS[file_format]
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir, file_format, recursiveFileLookup=True)


def build_checkpointed_writer(
    stream_df: DataFrame, database: Database, table: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer with its checkpoint for ``table`` under the database location."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{database.location}/_progress/{table}"
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def publish_totals(
    totals_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    database: Database,
    table: str,
    comment: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``transform`` to a low-cardinality streaming aggregate and overwrite a table per batch.

    The totals are held in Spark's state store, which rolls back when a batch fails. The table is
    derived only from those totals, so a replayed batch is never double-counted.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        database.store(transform(batch_df), table, comment, notes={"batch": batch_id})

    writer = build_checkpointed_writer(totals_df, database, table, interval)
    return writer.outputMode("complete").foreachBatch(write_batch).start()
