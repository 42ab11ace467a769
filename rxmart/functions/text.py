"""Cleaning functions for text, codes and names.

Trimming removes leading and trailing spaces only. Tabs and non-breaking spaces are preserved, and
a string of only spaces becomes empty rather than null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    initcap,
    lit,
    lpad,
    nullif,
    regexp_replace,
    trim,
    upper,
    when,
)

ColumnOrName = Column | str

ZIP_LENGTH = 5


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_name(name: str) -> str:
    """Quote a column or table name, so that special characters such as dots are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_text(column: ColumnOrName) -> Column:
    """Trim text, preserving case."""
    return trim(column)


def clean_id(column: ColumnOrName) -> Column:
    """Cast an identifier of any type to a trimmed string, preserving case."""
    return clean_text(as_column(column).cast("string"))


def clean_number_id(column: ColumnOrName) -> Column:
    """Apply ``clean_id`` and strip leading zeros if all digits: "007" gives "7"; "007a" is kept."""
    text = clean_id(column)
    unpadded = regexp_replace(text, r"\A(?=[0-9]++\z)0+(?=[0-9])", "")
    return when(text.startswith("0"), unpadded).otherwise(text)


def clean_code(column: ColumnOrName) -> Column:
    """Trim and upper-case a code, so that it matches across feeds."""
    return upper(clean_text(column))


def clean_name(column: ColumnOrName) -> Column:
    """Trim a name and capitalise each space-separated word: "o'BRIEN jr" gives "O'brien Jr"."""
    return initcap(clean_text(column))


def clean_zip(column: ColumnOrName) -> Column:
    """Left-pad a ZIP code with zeros, or truncate a ZIP+4 to its first five characters."""
    return lpad(clean_id(column), ZIP_LENGTH, "0")


def sentinel_to_null(column: ColumnOrName, sentinel: str = "-") -> Column:
    """Replace exact matches of ``sentinel`` with null. Padded values are left unchanged."""
    return nullif(column, lit(sentinel))
