"""Aggregations over cleaned sales, the first step of every analysis.

All functions here accept both layouts and return the same result for them: the stored monthly
table, and the wide rows of ``conform_wide_sales``. Wide rows are aggregated without unpivoting,
so joins and aggregations process a twelfth of the rows. Several results can also share one scan of
the monthly table by starting from ``preaggregate_sales``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, grouping

from rxmart.functions.measures import sum_dollars, sum_units
from rxmart.functions.periods import MONTHS, Grain
from rxmart.operators.aggregation import sum_by
from rxmart.operators.joins import join_skewed
from rxmart.operators.projection import drop_null_rows
from rxmart.operators.skew import fits_broadcast
from rxmart.scratch import stage
from rxmart.silver.conform import CELL_KEYS, MONTHLY_COLUMNS, SALES_KEYS, is_monthly
from rxmart.sources.feeds import MEASURE_TYPES, month_column

# Prefix of the measure columns in ``PreaggregatedSales``.
_PREAGGREGATED_PREFIX = "_summed_"


@dataclass(frozen=True)
class Total:
    """The sum of a measure over the given months. Dollar totals are exact decimals."""

    measure: str = "trx_unit"
    months: tuple[int, ...] = MONTHS

    def aggregate(self, monthly: bool) -> Column:
        """Return the aggregate expression for the monthly or wide layout."""
        return self._add(self._cells(monthly))

    def aggregate_sums(self) -> Column:
        """Return the aggregate expression for ``PreaggregatedSales`` rows."""
        if self != Total(self.measure):
            raise ValueError(
                f"{self} needs single monthly values, which sums no longer have"
            )
        return F.sum(_PREAGGREGATED_PREFIX + self.measure)

    def _cells(self, monthly: bool) -> list[str]:
        """Return SQL expressions for the values each row contributes to this total."""
        if not monthly:
            return [month_column(month, self.measure) for month in self.months]
        column = MONTHLY_COLUMNS[self.measure]
        if self.months == MONTHS:
            return [column]
        return [
            f"if(month_num in ({', '.join(map(str, self.months))}), {column}, null)"
        ]

    def _add(self, exprs: Sequence[str]) -> Column:
        return (
            sum_dollars(*exprs)
            if MEASURE_TYPES[self.measure] == "double"
            else sum_units(*exprs)
        )


class PositiveTotal(Total):
    """The sum of positive monthly values, which excludes returns; null if there are none."""

    def counts_row(self, monthly: bool) -> Column:
        """Return a predicate matching sales rows with a positive value for this total."""
        return F.expr(" or ".join(f"{expr} > 0" for expr in self._cells(monthly)))

    def _add(self, exprs: Sequence[str]) -> Column:
        return super()._add([f"if({expr} > 0, {expr}, null)" for expr in exprs])


class ValueCount(Total):
    """The count of non-null monthly values."""

    def _add(self, exprs: Sequence[str]) -> Column:
        return sum_units(*[f"int({expr} is not null)" for expr in exprs])


def yearly(*measures: str, prefix: str = "") -> dict[str, Total]:
    """Return full-year totals, keyed by ``prefix`` plus the measure name."""
    return {prefix + measure: Total(measure) for measure in measures}


class PreaggregatedSales(NamedTuple):
    """Exact per-pack sums. Each DataFrame can replace sales for ``yearly`` totals by its keys."""

    by_prescriber: DataFrame
    by_month: DataFrame


def preaggregate_sales(
    monthly_sales: DataFrame, measures: Sequence[str]
) -> PreaggregatedSales:
    """Sum each pack's sales by prescriber and by month in one scan, and stage them for reuse."""
    totals = yearly(*measures, prefix=_PREAGGREGATED_PREFIX)
    pack_month_keys = ("product_id", "month_num")
    aggregated = monthly_sales.groupingSets(
        [SALES_KEYS, pack_month_keys], *CELL_KEYS
    ).agg(
        grouping("month_num").cast("boolean").alias("is_yearly"),
        *[total.aggregate(monthly=True).alias(name) for name, total in totals.items()],
    )
    staged = stage(aggregated, "sums")
    return PreaggregatedSales(
        by_prescriber=staged.where("is_yearly").select(*SALES_KEYS, *totals),
        by_month=staged.where("not is_yearly").select(*pack_month_keys, *totals),
    )


def _is_preaggregated(sales: DataFrame) -> bool:
    return any(name.startswith(_PREAGGREGATED_PREFIX) for name in sales.columns)


def sum_sales(
    sales: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Total],
    grain: Grain | None = None,
) -> DataFrame:
    """Compute the named totals per group. Sums ignore nulls, and are null if all values are null.

    With a ``grain``, return one row per group for each period in which it has sales rows.
    """
    monthly = is_monthly(sales)
    preaggregated = _is_preaggregated(sales)
    if grain is None:
        aggregates = [
            (
                total.aggregate_sums() if preaggregated else total.aggregate(monthly)
            ).alias(name)
            for name, total in totals.items()
        ]
        return sales.groupBy(*keys).agg(*aggregates)
    if monthly:
        labelled = sales.withColumn(grain.column, grain.label("month_num"))
        return sum_sales(
            drop_null_rows(labelled, [grain.column]), [*keys, grain.column], totals
        )
    period_totals = {
        f"{name}_{label}": replace(total, months=months)
        for label, months in grain.periods.items()
        for name, total in totals.items()
    }
    args = ", ".join(
        f"{label!r}, " + ", ".join(f"{name}_{label}" for name in totals)
        for label in grain.periods
    )
    stack_expr = (
        f"stack({len(grain.periods)}, {args}) AS ({grain.column}, {', '.join(totals)})"
    )
    return sum_sales(sales, keys, period_totals).selectExpr(*keys, stack_expr)


def sum_sales_across_prescribers(
    sales: DataFrame,
    attributes: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Total],
    how: str = "inner",
    grain: Grain | None = None,
) -> DataFrame:
    """Like ``sum_sales``, but with some keys from ``attributes`` (one row per prescriber).

    Attributes within the broadcast limit use a broadcast join. Otherwise sales are first aggregated
    per prescriber to limit skew: even the largest contributes only one row per group to the join.
    ``PreaggregatedSales`` skip that shuffle, as they have only one row per prescriber and pack.
    """
    if fits_broadcast(attributes):
        enriched = sales.join(broadcast(attributes), "prescriber_id", how)
        return sum_sales(enriched, keys, totals, grain)
    if _is_preaggregated(sales):
        return sum_sales(
            sales.join(attributes, "prescriber_id", how), keys, totals, grain
        )
    fact_keys = [key for key in keys if key not in attributes.columns]
    per_prescriber = sum_sales(sales, ["prescriber_id", *fact_keys], totals, grain)
    group_keys = [*keys, grain.column] if grain else keys
    return sum_by(
        per_prescriber.join(attributes, "prescriber_id", how), group_keys, totals
    )


def packs(products: DataFrame, *attributes: str) -> DataFrame:
    """Select pack attributes, keyed by ``product_id`` to match the sales join key."""
    return products.selectExpr("prd_pack_id AS product_id", *attributes)


def join_pack_attributes(
    sales: DataFrame,
    products: DataFrame,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Join pack attributes to sales, dropping rows that are missing a ``required`` attribute."""
    attributes = drop_null_rows(packs(products, *required, *optional), required)
    how = "inner" if required else "left"
    return join_skewed(sales, attributes, ["product_id"], how, salt_by=SALES_KEYS)
