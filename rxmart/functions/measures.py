"""Arithmetic on unit and dollar measures.

Dollars arrive as doubles, whose sums would depend on row order. They are therefore rounded
half-up to four decimals, summed exactly, and cast back to doubles as the last step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide
from pyspark.sql.types import DecimalType

from rxmart.functions.text import ColumnOrName, as_column, quote_name

TICKS_PER_DOLLAR = 10_000
_LOW_BITS = 16

# At or above this amount, a double times TICKS_PER_DOLLAR may not round to the nearest tick.
_LARGE_AMOUNT = 1e11


def cast_measure(column: ColumnOrName, dtype: str, lenient: bool = False) -> Column:
    """Cast a measure; integer casts truncate toward zero. ``lenient`` maps bad values to null."""
    return (
        as_column(column).try_cast(dtype) if lenient else as_column(column).cast(dtype)
    )


def ticks_sql(column: str) -> str:
    """Build SQL that converts an amount below ``_LARGE_AMOUNT`` to ticks (1/10,000 of a dollar).

    ``round`` is slow because it converts the double to a decimal string, so it is only called for
    the rare amounts with more than four decimals.
    """
    scale = f"{TICKS_PER_DOLLAR}d"
    rounded = f"if(rint({column} * {scale}) / {scale} = {column}, {column}, round({column}, 4))"
    return f"cast(rint({rounded} * {scale}) as bigint)"


def is_large_sql(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any dollar amount is too large for ``ticks_sql``."""
    return f"greatest(0d, {', '.join(f'abs({column})' for column in columns)}) >= {_LARGE_AMOUNT}d"


def decimal_dollars_sql(column: str) -> str:
    """Build SQL that casts dollars to a four-place decimal. Slow, but handles large amounts."""
    return f"cast({column} as decimal(28, 4))"


def row_sum_sql(columns: Sequence[str], convert: Callable[[str], str] = str) -> str:
    """Build SQL for a row-wise sum of converted columns, ignoring nulls; null if all are null."""
    terms = [convert(column) for column in columns]
    if len(terms) == 1:
        return terms[0]
    total = " + ".join(f"coalesce({term}, 0L)" for term in terms)
    return f"if(coalesce({', '.join(columns)}) is null, null, {total})"


def sum_units(*columns: str) -> Column:
    """Sum one or more integer SQL expressions across rows; null if there are no values."""
    return expr(f"sum({row_sum_sql(columns)})")


def sum_dollars_sql(*columns: str) -> str:
    """Build SQL for the exact decimal sum of one or more dollar expressions.

    The high and low bits of the ticks go into separate 64-bit sums. This is more than twice as fast
    as a decimal sum, and doesn't overflow for up to a hundred trillion rows and totals below 6e19
    dollars. The rare rows with large amounts are split using decimal arithmetic instead.
    """
    is_large = is_large_sql(columns)
    base = 1 << _LOW_BITS
    small_ticks = f"if({is_large}, 0L, {row_sum_sql(columns, ticks_sql)})"
    decimal_sum = f"cast({row_sum_sql(columns, decimal_dollars_sql)} as decimal(28, 4))"
    large_ticks = f"if({is_large}, {decimal_sum} * {TICKS_PER_DOLLAR}, null)"
    high = f"sum(shiftright({small_ticks}, {_LOW_BITS}) + coalesce({large_ticks} div {base}, 0L))"
    low = f"sum(({small_ticks} & {base - 1}) + coalesce(bigint({large_ticks} % {base}), 0L))"
    ticks = f"cast({high} as decimal(20, 0)) * {base} + {low}"
    return f"cast(({ticks}) * {1 / TICKS_PER_DOLLAR}bd as decimal(28, 4))"


def sum_dollars(*columns: str) -> Column:
    """Sum one or more dollar SQL expressions exactly across rows; null if there are no values."""
    return expr(sum_dollars_sql(*columns))


def dollars_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns (exact dollar totals) of a final result to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: col(quote_name(name)).cast("double") for name in decimal_columns}
    )


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute a percentage, rounded half-up to two decimals; null if the total is zero.

    The division is done first, in double precision, so 23 of 160 gives 14.37.
    """
    ratio = try_divide(as_column(part).cast("double"), as_column(total).cast("double"))
    return F.round(ratio * 100, 2)


def unrounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute a percentage without rounding; null if the total is zero."""
    return try_divide(as_column(part) * 100.0, total)


def or_zero(column: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(column, lit(0))
