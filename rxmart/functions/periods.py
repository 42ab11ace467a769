"""The sales calendar: months numbered 1 to 12, with no year component."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)

from rxmart.functions.text import ColumnOrName, as_column

MONTHS = tuple(range(1, 13))
QUARTERS = {"Q1": (1, 2, 3), "Q2": (4, 5, 6), "Q3": (7, 8, 9), "Q4": (10, 11, 12)}

_SECONDS_PER_DAY = 86_400


def quarter_label(month: ColumnOrName) -> Column:
    """Label months 1 to 12 as ``Q1`` to ``Q4``; any other number gives null."""
    month = as_column(month)
    return when(month.between(1, 12), concat(lit("Q"), ceil(month / 3).cast("string")))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


@dataclass(frozen=True)
class Grain:
    """A time grain: the period column and the months that belong to each period."""

    column: str
    periods: Mapping[str | int, tuple[int, ...]]
    label: Callable[[ColumnOrName], Column]


BY_MONTH = Grain("month_num", {month: (month,) for month in MONTHS}, as_column)
BY_QUARTER = Grain("quarter", QUARTERS, quarter_label)
