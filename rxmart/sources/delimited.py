"""Readers for delimited text files that share the same header row."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    format_string,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    size,
    split,
    transform,
    when,
)

from rxmart import filesystem
from rxmart.functions.text import quote_name
from rxmart.operators.projection import require_columns
from rxmart.sources.feeds import Feed

SEPARATOR = "|"

_CORRUPT_RECORD_COLUMN = "_unparsed_record"
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


class MissingFeedError(FileNotFoundError):
    """Raised when a feed is missing from the landing directory."""


def normalize_header(name: str) -> str:
    """Strip a header name and replace each inner space with an underscore, preserving case."""
    return name.strip().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names so they can be stored and referenced without quoting."""
    return df.toDF(*map(normalize_header, df.columns))


def split_fields(line: Column, sep: str = SEPARATOR) -> Column:
    """Split a line into unquoted fields. Only lines containing a quote take the slow path."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = regexp_replace(inner, r'\\(["\\])', "$1")
        return when(
            field.rlike(rf"(?s)\A{_QUOTED_FIELD_PATTERN}\z"), unescaped
        ).otherwise(field)

    sep_re = re.escape(sep)
    field_re = (
        rf"(?s){sep_re}({_QUOTED_FIELD_PATTERN}(?={sep_re}|\z)|.*?(?={sep_re}|\z))"
    )
    raw_fields = regexp_extract_all(concat(lit(sep), line), lit(field_re))
    unquoted_fields = transform(raw_fields, unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, sep_re))


def _build_csv_reader(spark: SparkSession, path: str, sep: str) -> DataFrameReader:
    """Build a CSV reader that fails on a header mismatch instead of reading columns by position.

    Header validation is skipped for a single file, because it fails on unnamed columns.
    """
    is_single_file = len(spark.read.text(path)._jdf.inputFiles()) == 1
    return spark.read.options(header=True, sep=sep, enforceSchema=is_single_file)


def scan_delimited_text(
    spark: SparkSession, path: str, sep: str = SEPARATOR
) -> DataFrame:
    """Read a file or directory with every column as a string. Empty fields are null."""
    return _build_csv_reader(spark, path, sep).csv(path)


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str = SEPARATOR,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file or directory into typed columns with normalized names.

    ``types`` maps normalized lower-case column names to data types, regardless of column order;
    other columns are strings. Missing trailing fields are null. A type mismatch or an extra field
    fails the job, to prevent silent data loss. Without ``types`` the schema is inferred, which
    scans the data twice and drops leading zeros from columns that contain only digits.
    """
    reader = _build_csv_reader(spark, path, sep)
    if types is None:
        return normalize_headers(reader.csv(path, inferSchema=True))
    names = reader.csv(path).columns
    columns = [
        f"{quote_name(n)} {types.get(normalize_header(n).lower(), 'string')}"
        for n in names
    ]
    schema = ", ".join([*columns, f"{_CORRUPT_RECORD_COLUMN} string"])
    options = {"sep": sep, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}

    # Spark also flags short records as corrupt. Pad and reparse so only malformed records fail.
    record = col(_CORRUPT_RECORD_COLUMN)
    padded = concat(
        record, repeat(lit(sep), len(names) - size(split_fields(record, sep)))
    )
    template = "the record of %s in %s doesn't fit its columns: %s"
    error_msg = format_string(template, quote_name(names[0]), lit(path), record)
    check = assert_true(
        from_csv(padded, schema, options)[_CORRUPT_RECORD_COLUMN].isNull(), error_msg
    )
    df = reader.options(**options).csv(path, schema=schema)
    return normalize_headers(
        df.where(record.isNull() | check.isNull()).drop(_CORRUPT_RECORD_COLUMN)
    )


def feed_path(spark: SparkSession, landing_dir: str, feed: Feed) -> str:
    """Return the path of a landed feed, either a single file or a directory of part files."""
    path = f"{landing_dir}/{feed.file_name}"
    if not filesystem.exists(spark, path):
        raise MissingFeedError(f"{feed.file_name} has not landed in {landing_dir}")
    return path


def read_feed(
    spark: SparkSession, landing_dir: str, feed: Feed, infer_types: bool = False
) -> DataFrame:
    """Read a landed feed without cleaning it. Raise if the feed or a required column is missing."""
    path = feed_path(spark, landing_dir, feed)
    raw = scan_delimited(spark, path, types=None if infer_types else feed.landed_types)
    return require_columns(raw, feed.columns, feed.file_name)
