"""Consistency and outlier checks for monthly sales measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxmart.functions.measures import (
    TICKS_PER_DOLLAR,
    decimal_dollars_sql,
    is_large_sql,
    ticks_sql,
)
from rxmart.operators.joins import join_summary
from rxmart.operators.ordered import exact_median
from rxmart.silver.conform import CELL_KEYS, to_monthly
from rxmart.sources.feeds import QUANTITY_TYPES


def find_trx_mismatches(sales: DataFrame) -> DataFrame:
    """Return monthly measures whose total differs from new plus refill, where all are non-null.

    Dollars are compared at four decimals, to catch one-cent errors but ignore floating-point noise.
    """
    checks = {}
    for quantity, dtype in QUANTITY_TYPES.items():
        measure_cols = new_col, refill_col, total_col = [
            f"{kind}_rx_{quantity}" for kind in "nrt"
        ]

        def build_check(to_exact: Callable[[str], str], scale: int) -> str:
            reported = to_exact(total_col)
            expected = f"({to_exact(new_col)} + {to_exact(refill_col)})"
            fields = f"double({reported}) / {scale} reported, double({expected}) / {scale} expected"
            return f"if({reported} != {expected}, struct({fields}), null)"

        if dtype == "double":
            slow_path = build_check(decimal_dollars_sql, 1)
            fast_path = build_check(ticks_sql, TICKS_PER_DOLLAR)
            checks[quantity] = (
                f"if({is_large_sql(measure_cols)}, {slow_path}, {fast_path})"
            )
        else:
            checks[quantity] = build_check("bigint({})".format, 1)

    has_mismatch = " or ".join(f"{check} is not null" for check in checks.values())
    stack_args = ", ".join(
        f"'{quantity}', {check}" for quantity, check in checks.items()
    )
    mismatches = to_monthly(sales).where(has_mismatch)
    mismatches = mismatches.selectExpr(
        *CELL_KEYS, f"stack({len(checks)}, {stack_args}) AS (measure, figures)"
    )
    return mismatches.where("figures is not null").select(
        *CELL_KEYS, "measure", "figures.*"
    )


def find_unit_price_outliers(sales: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return monthly rows with a unit price over ``factor`` times above or below the pack median.

    These are mostly misplaced decimal points. Only rows with positive units and dollars are used.
    """
    positive_sales = to_monthly(sales, ["trx_unit", "trx_dollar"]).where(
        "t_rx_unit > 0 and t_rx_dollar > 0"
    )
    unit_prices = positive_sales.selectExpr(
        *CELL_KEYS, "t_rx_unit", "t_rx_dollar", "t_rx_dollar / t_rx_unit AS unit_price"
    )
    medians = exact_median(unit_prices, ["product_id"], "unit_price", "median_price")
    price = col("unit_price")
    median = col("median_price")
    with_medians = join_summary(unit_prices, medians, ["product_id"])
    is_outlier = (price > median * factor) | (price < median / factor)
    return with_medians.where(is_outlier).select(*unit_prices.columns, median)
