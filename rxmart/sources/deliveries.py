"""Bulk ingestion of pipe-delimited files, each parsed against its own header.

Spark's CSV reader applies one header to all files. Here the files are read as lines, and each line
is joined to the layout of its file, so one job can read any number of files and layouts.

Empty and all-space lines are skipped. The first remaining line is the header, whose names are
matched case-insensitively and in any order. A double-quoted name or field may contain pipes, and
inside quotes a backslash escapes a quote or a backslash. Empty and missing fields are null.

``lines`` is a DataFrame with the columns returned by ``rxmart.sources.landed.read_lines``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from rxmart.operators.joins import join_skewed, lookup
from rxmart.operators.projection import with_column_evaluated_once
from rxmart.scratch import stage
from rxmart.sources import feeds
from rxmart.sources.database import Database
from rxmart.sources.delimited import split_fields
from rxmart.sources.landed import read_lines

# Delivery files are named <prefix>*.txt.
DELIVERY_PREFIXES = {"sales_": feeds.SALES, "address_": feeds.ADDRESSES}
ADDRESS_TABLE = "bs_address_deliveries"

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

_PIPE_PATTERN = r"\|"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|\s+\z"


def _normalize_column_name(name: Column) -> Column:
    return translate(regexp_replace(name, _OUTER_WHITESPACE_PATTERN, ""), " ", "_")


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(trim("line_text") != "")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` line and its position, ``header_no``."""
    first = F.min(
        struct(col("line_no").alias("header_no"), col("line_text").alias("header"))
    )
    first_lines = _drop_blank_lines(lines).groupBy("file_name").agg(first.alias("line"))
    return first_lines.select("file_name", "line.*")


def parse_header_columns(headers: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its position and raw and normalized names."""
    fields = headers.select("file_name", posexplode(split("header", _PIPE_PATTERN)))
    return fields.select(
        "file_name",
        (col("pos") + 1).alias("column_no"),
        col("col").alias("raw_name"),
        _normalize_column_name(col("col")).alias("column_name"),
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """List the header fields of sales and address deliveries, flagging those in the feed schema."""
    file_name = col("file_name")
    is_delivery = lit(False)
    is_expected = lit(False)
    for prefix, feed in DELIVERY_PREFIXES.items():
        is_delivery |= file_name.startswith(prefix)
        is_expected |= file_name.startswith(prefix) & lower("column_name").isin(
            *feed.columns
        )
    headers = extract_file_headers(
        lines.where(is_delivery & file_name.endswith(".txt"))
    )
    return parse_header_columns(headers).withColumn("is_expected", is_expected)


def _join_data_lines_to_headers(
    lines: DataFrame, headers: DataFrame, derived_cols: Mapping[str, Column]
) -> DataFrame:
    """Join each data line to its file's ``header`` and the ``derived_cols`` computed from it.

    Many files share a few distinct headers, so each file references its header by hash. The two
    lookup tables stay small enough to broadcast at a much larger scale than a combined one would.
    """
    layout_key = xxhash64("header").alias("layout")
    files = headers.select("file_name", "header_no", layout_key)
    layouts = (
        headers.select(layout_key, "header").distinct().withColumns(dict(derived_cols))
    )
    data_lines = join_skewed(_drop_blank_lines(lines), files, ["file_name"]).where(
        "line_no != header_no"
    )
    enriched = join_skewed(data_lines, layouts, ["layout"])
    return enriched.select("file_name", "line_text", "header", *derived_cols)


def read_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line after the header, including repeated headers, into string ``columns``.

    ``has_all_columns`` is true if the file's header contains them all, and ``fits_header`` if the
    line's field count matches the header. The lines are scanned twice: for headers, then records.
    """
    names = transform(
        split_fields(col("header")), lambda name: lower(_normalize_column_name(name))
    )
    requested = split(lit("|".join(columns)), _PIPE_PATTERN)
    indices = transform(
        requested, lambda name: array_position(names, name).cast("int") - 1
    )
    derived_cols = {
        "places": indices,
        "width": size(names),
        "has_all_columns": array_min(indices) >= 0,
    }
    records = _join_data_lines_to_headers(
        lines, stage(extract_file_headers(lines), "headers"), derived_cols
    )
    return with_column_evaluated_once(
        records, "fields", split_fields(col("line_text"))
    ).selectExpr(
        "file_name",
        "line_text",
        "has_all_columns",
        "size(fields) = width AS fits_header",
        *[
            f"nullif(get(fields, places[{i}]), '') AS {name}"
            for i, name in enumerate(columns)
        ],
    )


def append_by_name(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union all files by name, with ``columns`` as unmodified strings. Missing columns are null."""
    return read_records(lines, columns).select("file_name", *columns)


def load_address_deliveries(landing_dir: str, database: Database) -> DataFrame:
    """Load all landed address deliveries into one table of string columns."""
    lines = read_lines(database.spark, landing_dir, "address_*.txt")
    records = append_by_name(lines, list(feeds.ADDRESSES.columns))
    return database.store(
        records, ADDRESS_TABLE, "Address deliveries, appended by column name"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest of ``INFERRED_TYPES`` that fits all values, per file and column.

    As in Spark's schema inference, a number padded with spaces makes its column a double. A column
    without values defaults to string. Repeated header lines are ignored.
    """
    headers = stage(extract_file_headers(lines), "headers")
    records = _join_data_lines_to_headers(lines, headers, {}).where(
        "line_text != header"
    )
    fields = records.select("file_name", posexplode(split_fields(col("line_text"))))

    text = col("col")
    int_rank = when(text.try_cast("int").isNotNull(), 0).when(
        text.try_cast("bigint").isNotNull(), 1
    )
    rank = when(text.rlike(_INTEGER_PATTERN), int_rank.otherwise(2))
    rank = rank.when(text.rlike(_DECIMAL_PATTERN), 2).otherwise(3)
    max_ranks = (
        fields.where(text != "")
        .groupBy("file_name", "pos")
        .agg(F.max(rank).alias("width"))
    )
    types = max_ranks.select(
        "file_name",
        (col("pos") + 1).alias("column_no"),
        get(lit(list(INFERRED_TYPES)), "width").alias("inferred_type"),
    )
    columns = parse_header_columns(headers).drop("raw_name")
    return lookup(columns, types, ["file_name", "column_no"]).fillna(
        "string", ["inferred_type"]
    )
