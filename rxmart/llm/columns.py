"""Column expressions for text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    trim,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(column: str) -> Column:
    """Count the words in a text column; null counts as zero."""
    return coalesce(regexp_count(column, lit(f"[^{WHITE_SPACE}]+")), lit(0)).cast(
        "long"
    )


def normalize_whitespace(column: str) -> Column:
    """Collapse whitespace to single spaces and trim; null becomes an empty string."""
    pattern = f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.strip(' ')}]"
    return trim(regexp_replace(coalesce(column, lit("")), pattern, " "))


def utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes; null becomes empty bytes."""
    return coalesce(column, lit("")).cast("binary")


def fingerprint(*columns: str) -> Column:
    """Hash columns to 128 bits, distinguishing null from empty and respecting column boundaries."""
    values = [value for name in columns for value in (isnull(name), col(name))]
    return struct(
        *[xxhash64(lit(half), *values).alias(half) for half in ("high", "low")]
    )
