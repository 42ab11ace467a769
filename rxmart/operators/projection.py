"""Column projection and row filtering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from rxmart.functions.text import quote_name


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` if it has all ``columns``, ignoring case, or raise ``MissingColumnsError``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
    return df


def conform_columns(
    df: DataFrame,
    mapping: Mapping[str, Column],
    keep_rest: bool = False,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Derive the named columns in a single projection.

    With ``keep_rest``, existing columns not listed in ``drop`` keep their order, and new columns
    are appended.
    """
    if keep_rest:
        return df.withColumns(dict(mapping)).drop(*drop)
    return df.select(*[column.alias(name) for name, column in mapping.items()])


def with_column_evaluated_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Spark would otherwise inline the expression into downstream filters and lambda bodies. A
    generator acts as an optimizer barrier, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, explode(array(column)))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows with a null in any of ``columns``."""
    if not columns:
        return df
    return df.where(" and ".join(f"{quote_name(name)} is not null" for name in columns))


def filter_allowed_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep the rows where ``column`` exactly matches one of ``values``. Nulls never match."""
    return df.where(col(column).isin(*values))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep the rows where ``column`` equals ``value``, e.g. a hierarchy level or manufacturer."""
    return df.where(col(column) == value)
