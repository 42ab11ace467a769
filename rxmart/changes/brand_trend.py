"""Apply restatements to the quarterly brand trend incrementally, without re-aggregating all sales.

The trend is a fixed baseline plus one adjustment per restated cell: the latest values minus the
originally delivered ones. Original sales and adjustments use the same sharding, so a batch reads
only the affected shards of both tables and applies its delta to the running totals.

The totals record the version of the adjustments they include, and are recomputed if a failure left
them stale. Applying a batch is therefore idempotent and safe to retry after any failure. Each sum
is stored with a non-null count to distinguish a zero total from one restated to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rxmart.changes.merge import Batch, ShardedTable, estimate_shard_count
from rxmart.changes.restatements import VERSION_COLUMNS, clean_restatements
from rxmart.functions.measures import dollars_to_double, or_zero
from rxmart.functions.periods import quarter_label
from rxmart.gold.answers import TREND_KEYS, TRX, brand_quarter_totals
from rxmart.operators.aggregation import latest_by_key, sum_by
from rxmart.operators.joins import join_skewed, lookup
from rxmart.operators.reshape import create_literal_df, union_by_name
from rxmart.scratch import stage
from rxmart.silver.conform import (
    CELL_KEYS,
    MONTHLY_COLUMNS,
    SALES_KEYS,
    select_measures,
    to_monthly,
)
from rxmart.silver.totals import ValueCount, sum_sales, join_pack_attributes, yearly
from rxmart.sources.database import Database

TREND_TABLE = "g_brand_sales_trend_restated"
BASELINE_TABLE = "brand_trend_baseline"
DELIVERED_TABLE = "brand_trend_delivered"
ADJUSTMENTS_TABLE = "brand_trend_adjustments"
TOTALS_TABLE = "brand_trend_adjustment_totals"

_RESTATEMENT_KEY_SCHEMA = (
    "prescriber_id string, product_id string, month_num int, "
    "issued_at timestamp, restatement_id bigint"
)
_AGGREGATES = {
    **yearly(*TRX),
    **{f"{measure}_count": ValueCount(measure) for measure in TRX},
}


class IncrementalBrandTrend:
    """An incrementally updated brand trend. Sales and products must not change after ``load``."""

    def __init__(self, database: Database, sales: DataFrame, products: DataFrame):
        self.database = database
        self.sales = sales
        self.products = products
        self._delivered = ShardedTable(database, DELIVERED_TABLE, SALES_KEYS)
        self._adjusted = ShardedTable(database, ADJUSTMENTS_TABLE, SALES_KEYS)

    def load(self, shards: int | None = None) -> None:
        """Store the baseline trend from the original sales and clear all adjustments."""
        shards = shards or estimate_shard_count(self.sales)
        self._delivered.load(
            select_measures(self.sales, TRX), "TRx before corrections", shards
        )
        totals = brand_quarter_totals(
            self._delivered.read(), self.products, _AGGREGATES
        )
        baseline = self.database.store(
            totals, BASELINE_TABLE, "Brand trend before corrections"
        )
        empty_df = create_literal_df(
            self.database.spark,
            [],
            f"{_RESTATEMENT_KEY_SCHEMA}, {baseline.schema.toDDL()}",
        )
        self._adjusted.load(
            empty_df, "What each restated cell adds to the brand trend", shards
        )
        self._publish([empty_df])

    def apply(self, raw_restatements: DataFrame) -> None:
        """Apply a batch of restatements to the stored trend."""
        if self.database.finished(TOTALS_TABLE).notes != self._includes():
            self._publish([self._adjusted.read()])
        restatements = join_pack_attributes(
            clean_restatements(raw_restatements),
            self.products,
            ["brand_name"],
            ["prod_mnf"],
        )
        batch = self._adjusted.batch(
            latest_by_key(restatements, CELL_KEYS, VERSION_COLUMNS)
        )
        if not batch.partitions:
            return
        previous_totals = stage(
            sum_by(self._adjusted.read(batch), TREND_KEYS, _AGGREGATES), "totals"
        )
        adjustments = stage(self._adjustments(batch), "adjustments")
        self._adjusted.merge(
            batch._replace(rows=adjustments), CELL_KEYS, VERSION_COLUMNS
        )
        reversals = previous_totals.withColumns(
            {name: -col(name) for name in _AGGREGATES}
        )
        self._publish(
            [self.database.read(TOTALS_TABLE), reversals, self._adjusted.read(batch)]
        )

    def read(self) -> DataFrame:
        """Return the current trend; ``unit_change`` is the net unit change from restatements."""
        return self.database.read(TREND_TABLE)

    def _adjustments(self, batch: Batch) -> DataFrame:
        """Compute restated minus original values for each cell in the batch."""
        batch_keys = batch.rows.select(*SALES_KEYS)
        shard_sales = self._delivered.read(batch)
        matched_sales = join_skewed(
            shard_sales, batch_keys, SALES_KEYS, "left_semi", salt_by=SALES_KEYS
        )
        original_aggregates = {
            f"was_{name}": aggregate for name, aggregate in _AGGREGATES.items()
        }
        original_totals = sum_sales(
            to_monthly(matched_sales, TRX), CELL_KEYS, original_aggregates
        )

        delta_exprs = []
        for measure in TRX:
            column = MONTHLY_COLUMNS[measure]
            cast_expr = (
                f"cast({column} as {dict(original_totals.dtypes)[f'was_{measure}']})"
            )
            for name, new_value in (
                (measure, cast_expr),
                (f"{measure}_count", f"int({column} is not null)"),
            ):
                delta_exprs.append(
                    f"coalesce({new_value}, 0) - coalesce(was_{name}, 0) AS {name}"
                )
        with_quarter = batch.rows.withColumn("quarter", quarter_label("month_num"))
        joined = lookup(with_quarter, original_totals, CELL_KEYS)
        return joined.selectExpr(
            *CELL_KEYS, *VERSION_COLUMNS, *TREND_KEYS, *delta_exprs, "shard"
        )

    def _includes(self) -> dict[str, str]:
        return {"adjustments": self.database.finished(ADJUSTMENTS_TABLE).version}

    def _publish(self, adjustments: list[DataFrame]) -> None:
        """Store the sum of the adjustments as the running totals, then store the updated trend."""
        summed = sum_by(
            union_by_name(adjustments, fill_missing=True), TREND_KEYS, _AGGREGATES
        )
        baseline = self.database.read(BASELINE_TABLE)
        comment = "What all corrections so far add to the brand trend"
        totals = self.database.store(
            summed.to(baseline.schema), TOTALS_TABLE, comment, notes=self._includes()
        )
        deltas = totals.withColumn("change", col("trx_unit"))
        trend = (
            union_by_name([baseline, deltas], fill_missing=True)
            .groupBy(*TREND_KEYS)
            .agg(
                *[
                    when(F.sum(f"{name}_count") > 0, F.sum(name)).alias(name)
                    for name in TRX
                ],
                or_zero(F.sum("change")).alias("unit_change"),
            )
        )
        comment = "TRx per brand, quarter and manufacturer, with all corrections so far"
        self.database.store(dollars_to_double(trend), TREND_TABLE, comment)
