"""Monthly unit time series per prescriber and pack, with lag features at two forecast origins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxmart.functions.periods import MONTHS
from rxmart.scratch import stage
from rxmart.silver.conform import SALES_KEYS
from rxmart.silver.totals import Total, sum_sales

# Lag columns holding the units of the last six months, most recent first.
LAGS = tuple(f"lag_{offset}" for offset in range(1, 7))

# Models train on features as of month 6 with labels from months 7 to 9, then predict as of month 9.
TRAINING_ORIGIN = 6
FORECAST_ORIGIN = 9


def unit_series(sales: DataFrame) -> DataFrame:
    """Stage one row per prescriber and pack with a units column per month, filling nulls with 0."""
    monthly_totals = {f"unit_{month}": Total(months=(month,)) for month in MONTHS}
    return stage(sum_sales(sales, SALES_KEYS, monthly_totals).fillna(0), "series")


def lag_features_as_of(series: DataFrame, origin: int) -> DataFrame:
    """Return ``LAGS`` and previous- and next-quarter units as of the end of month ``origin``."""

    def sum_quarter_after(month: int) -> str:
        return " + ".join(f"unit_{month + offset}" for offset in (1, 2, 3))

    return series.selectExpr(
        *SALES_KEYS,
        *[
            f"greatest(unit_{origin - offset}, 0) AS {lag}"
            for offset, lag in enumerate(LAGS)
        ],
        f"{sum_quarter_after(origin - 3)} AS previous_unit",
        f"{sum_quarter_after(origin)} AS actual_unit",
    )
