"""List the files in a landing directory, and read them line by line or as whole files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    url_decode,
    xxhash64,
)

from rxmart.session import derive_session
from rxmart.sources.database import Database

MANIFEST_TABLE = "bs_file_manifest"

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def _file_name() -> Column:
    # Spark returns the name URI-encoded, so a plus sign is literal and must not decode to a space.
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def file_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per landed file with its size, without opening any files.

    Spark skips empty files, and marker and checksum files, whose names start with ``_`` or ``.``.
    """
    return (
        spark.read.format("binaryFile")
        .load(landing_dir)
        .select(
            lit(landing_dir).alias("volume_path"),
            _file_name().alias("file_name"),
            col("length").alias("size_bytes"),
        )
    )


def delivery_digest(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or directory by paths, sizes and mtimes, without opening any files."""
    file_hash = xxhash64("path", "length", "modificationTime")
    files = spark.read.format("binaryFile").load(path)
    file_count, combined_hash = files.agg(count("*"), bit_xor(file_hash)).first()
    return f"{file_count}:{combined_hash}"


def store_file_manifest(landing_dir: str, database: Database) -> DataFrame:
    """Write the manifest of landed files to a table."""
    manifest = file_manifest(database.spark, landing_dir)
    return database.store(manifest, MANIFEST_TABLE, "Files found in the landing folder")


def read_lines(
    spark: SparkSession, landing_dir: str, pattern: str, larger_than: int = 0
) -> DataFrame:
    """Read files matching a glob pattern as ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in splits, so ``line_no`` is a sort key rather than a sequential number.
    It preserves line order within a file and is stable across scans of this DataFrame. Only files
    over ``larger_than`` bytes are included.
    """
    # Pin the partitioning: splits otherwise depend on the core count, which can vary between scans.
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    session = derive_session(spark, {_MIN_PARTITIONS_SETTING: str(min_partitions)})
    lines = session.read.text(landing_dir, pathGlobFilter=pattern)
    return lines.where(col("_metadata.file_size") > larger_than).select(
        _file_name().alias("file_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "line_no"
        ),
        col("value").alias("line_text"),
    )


def read_texts(
    spark: SparkSession, landing_dir: str, pattern: str, max_bytes: int
) -> DataFrame:
    """Read the ``file_name`` and full ``text`` of each matching file of at most ``max_bytes``.

    A leading byte-order mark is stripped, as it is when reading line by line.
    """
    files = spark.read.text(landing_dir, wholetext=True, pathGlobFilter=pattern)
    small_files = files.where(col("_metadata.file_size") <= max_bytes)
    text = regexp_replace("value", r"\A\uFEFF", "")
    return small_files.select(_file_name().alias("file_name"), text.alias("text"))
