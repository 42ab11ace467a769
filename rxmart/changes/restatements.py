"""Late-arriving corrections to monthly sales. Each holds the full new measures for one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxmart.changes.merge import ShardedTable, estimate_shard_count
from rxmart.functions.periods import MONTHS
from rxmart.operators.projection import (
    conform_columns,
    filter_allowed_values,
    drop_null_rows,
)
from rxmart.silver import rules
from rxmart.silver.conform import (
    CELL_KEYS,
    MONTHLY_COLUMNS,
    SALES_KEYS,
    is_monthly,
    to_monthly,
)
from rxmart.sources.database import Database

RESTATED_TABLE = "sl_sales_restated"
VERSION_COLUMNS = ("issued_at", "restatement_id")


def clean_restatements(
    raw: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Conform restatements to the monthly sales schema, plus version and passthrough columns.

    Rows with a null key or an invalid month are dropped.
    """
    keyed = drop_null_rows(raw, rules.SALES.required["null_key"])
    columns = {
        **rules.SALES.expressions(),
        "month_num": col("month_num"),
        **{monthly: col(measure) for measure, monthly in MONTHLY_COLUMNS.items()},
        **{name: col(name) for name in (*VERSION_COLUMNS, *passthrough_columns)},
    }
    return conform_columns(filter_allowed_values(keyed, "month_num", MONTHS), columns)


class RestatedSales:
    """A monthly sales table that supports upserting restatements.

    Each month is sharded by prescriber and pack, and a merge rewrites only the affected shards.
    """

    def __init__(self, database: Database):
        self._table = ShardedTable(database, RESTATED_TABLE, SALES_KEYS, ["month_num"])
        # Cached from a load until the next merge. Only used to size tasks; never affects results.
        self._row_count: int | None = None

    def load(self, sales: DataFrame, shards: int | None = None) -> None:
        """Initialize the table from clean sales, estimating the shard count if none is given."""
        rows = to_monthly(sales).selectExpr(
            "*", "timestamp(null) AS issued_at", "bigint(null) AS restatement_id"
        )
        months_per_row = 1 if is_monthly(sales) else len(MONTHS)
        row_count = None if shards else sales.count() * months_per_row
        shards = shards or estimate_shard_count(rows, len(MONTHS), row_count)
        self._table.load(
            rows, "Monthly sales with the latest corrections merged in", shards
        )
        self._row_count = row_count

    def merge(self, raw_restatements: DataFrame) -> None:
        """Upsert the latest restatement for each key, replacing all existing rows with that key."""
        batch = self._table.batch(clean_restatements(raw_restatements))
        self._table.merge(batch, CELL_KEYS, VERSION_COLUMNS, self._row_count)
        self._row_count = None

    def read(self, by_shard: bool = False) -> DataFrame:
        """Return all monthly rows; ``restatement_id`` is null for rows that were never restated.

        ``by_shard`` co-locates all months of a prescriber and pack, for yearly aggregations.
        """
        rows = self._table.read_by_shard() if by_shard else self._table.read()
        return rows.select(*CELL_KEYS, *MONTHLY_COLUMNS.values(), "restatement_id")
