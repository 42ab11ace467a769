"""Sales as of each month-end close, for auditing past reports against later restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    row_number,
    struct,
    trunc,
)

from rxmart.changes.restatements import VERSION_COLUMNS, clean_restatements
from rxmart.functions.measures import dollars_to_double, or_zero
from rxmart.functions.periods import BY_MONTH, utc_date
from rxmart.operators.aggregation import latest_by_key, sum_by
from rxmart.operators.joins import join_skewed, lookup_required
from rxmart.operators.reshape import union_by_name
from rxmart.scratch import stage
from rxmart.silver.conform import CELL_KEYS, SALES_KEYS, to_monthly
from rxmart.silver.totals import packs, sum_sales, yearly

_TOTALS = yearly("trx_unit", "trx_dollar")
_DELTA_KEYS = ("product_id", "month_num", "since")


def sales_as_reported(
    sales: DataFrame, raw_restatements: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Return monthly brand sales as of each close, applying the restatements received by then.

    There is one close for every UTC month in which a restatement arrived. ``restated_count`` counts
    the cells restated as of that close, and ``unit_revision`` is their net change in units.

    To avoid merging sales once per close, each restatement is reduced to the range of closes in
    which it is effective, and only the brand totals are exploded across closes.
    """
    restatements = raw_restatements.withColumn(
        "since", trunc(utc_date("received_at"), "month")
    )
    # Safe to collect: one value per calendar month.
    close_months = [
        row["since"] for row in restatements.select("since").distinct().collect()
    ]
    effective = stage(
        _effective_restatements(clean_restatements(restatements, ["since"])), "entries"
    )

    aggregates = [
        total.aggregate(monthly=True).alias(name) for name, total in _TOTALS.items()
    ]
    restated = effective.groupBy(*_DELTA_KEYS, "until").agg(
        *aggregates, count("*").alias("restated_count")
    )
    original = sum_sales(sales, ["product_id"], _TOTALS, BY_MONTH)
    combined = union_by_name(
        [original, restated, _reversal_entries(sales, effective)], fill_missing=True
    )
    with_brand = lookup_required(
        combined, packs(products, "brand_name"), "product_id", "brand_name"
    )
    interval_totals = sum_by(
        with_brand,
        ["brand_name", "month_num", "since", "until"],
        [*_TOTALS, "restated_count"],
    )

    per_close = (
        interval_totals.withColumn(
            "close_month", explode(lit(close_months).cast("array<date>"))
        )
        .where(f"close_month >= greatest(since, make_date({year}, month_num, 1))")
        .where("until is null or close_month < until")
    )
    totals = per_close.groupBy("close_month", "brand_name", "month_num").agg(
        *[or_zero(F.sum(name)).alias(name) for name in (*_TOTALS, "restated_count")],
        or_zero(expr("sum(if(since is null, 0, trx_unit))")).alias("unit_revision"),
    )
    return dollars_to_double(totals)


def _effective_restatements(restatements: DataFrame) -> DataFrame:
    """Keep the restatements that were their cell's latest version on arrival.

    ``until`` is the close at which each one is superseded. Rows are first deduplicated to one per
    cell and close, which bounds the window partition size.
    """
    projected = restatements.select(
        *CELL_KEYS, "since", *VERSION_COLUMNS, "t_rx_unit", "t_rx_dollar"
    )
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("since")
    version = struct(*VERSION_COLUMNS)
    return (
        latest_by_key(projected, [*CELL_KEYS, "since"], VERSION_COLUMNS)
        .withColumn("is_newest", version == F.max(version).over(cell_window))
        .where("is_newest")
        .withColumn("until", lead("since").over(cell_window))
        .withColumn("is_first", row_number().over(cell_window) == 1)
    )


def _reversal_entries(sales: DataFrame, restatements: DataFrame) -> DataFrame:
    """Negate the original values of restated cells, effective from their first restatement."""
    cells = restatements.where("is_first").select(*CELL_KEYS, "since")
    matched_sales = join_skewed(
        sales, cells.select(*SALES_KEYS), SALES_KEYS, "left_semi", SALES_KEYS
    )
    per_cell = sum_sales(to_monthly(matched_sales, list(_TOTALS)), CELL_KEYS, _TOTALS)
    totals = sum_by(per_cell.join(cells, list(CELL_KEYS)), _DELTA_KEYS, _TOTALS)
    return totals.withColumns({name: -col(name) for name in _TOTALS})
