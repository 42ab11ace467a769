"""Propagate restatements and address changes to the gold tables and publish a change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json

from rxmart.changes.addresses import CurrentAddresses
from rxmart.changes.restatements import RestatedSales
from rxmart.concurrency import map_concurrently
from rxmart.gold.tables import GOLD_KEYS, TRX_COLUMNS
from rxmart.operators.reshape import union_by_name
from rxmart.plans.release import stage_gold
from rxmart.silver import tables as silver
from rxmart.sources.database import Database

CHANGES_TABLE = "g_changes"
KEY_COLUMNS = ("key_1", "key_2", "key_3")


class GoldChangeFeed:
    """Keeps a database's gold tables up to date. Its silver and gold layers must already exist."""

    def __init__(self, database: Database):
        self.database = database
        self._merged = {
            silver.SALES.name: RestatedSales(database),
            silver.ADDRESSES.name: CurrentAddresses(database),
        }

    def load(self) -> None:
        """Initialize the merge target tables from the original silver tables."""
        self._for_each_log(
            lambda name: self._merged[name].load(self.database.read(name))
        )

    def apply(
        self, raw_restatements: DataFrame, raw_address_changes: DataFrame
    ) -> DataFrame:
        """Merge both logs, replace the gold tables, and store and return the row-level changes.

        The change feed is stored before any gold table is replaced, so readers never see a change
        that is missing from the feed. Replaying logs that were already applied yields no changes.
        """
        database = self.database
        change_logs = dict(zip(self._merged, (raw_restatements, raw_address_changes)))
        self._for_each_log(lambda name: self._merged[name].merge(change_logs[name]))

        silver_dfs = {
            table.name: database.read(table.name) for table in silver.SILVER_TABLES
        }
        silver_dfs[silver.SALES.name] = self._merged[silver.SALES.name].read(
            by_shard=True
        )
        silver_dfs[silver.ADDRESSES.name] = self._merged[silver.ADDRESSES.name].read()
        staged_tables = stage_gold(database, silver_dfs)
        changes = [
            diff_snapshots(name, database.read(name), df)
            for name, _, df in staged_tables
        ]
        comment = (
            "The gold rows that the last update changed, as they were before and after"
        )
        change_feed = database.store(union_by_name(changes), CHANGES_TABLE, comment)
        for staged_table in staged_tables:
            database.publish(staged_table)
        return change_feed

    def _for_each_log(self, action) -> None:
        map_concurrently(self.database.spark, action, list(self._merged))


def diff_snapshots(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of a gold table.

    Keys and values are compared null-safely, with doubles rounded to four decimals. Each change
    includes the TRx before and after, and both full rows as JSON.
    """
    keys = GOLD_KEYS[table_name]
    rounded = [
        F.round(name, 4).alias(name) if dtype == "double" else name
        for name, dtype in after.dtypes
    ]

    def to_keyed_rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(struct(*keys).alias("key"), struct(*rounded).alias(side))

    def extract_before_after(name: str, get_value) -> list[Column]:
        return [
            get_value(col(side)).alias(f"{name}_{side}") for side in ("before", "after")
        ]

    key_values = [col("key")[name] for name in keys] + [lit(None)] * len(KEY_COLUMNS)
    change_type = "if(before is null, 'insert', if(after is null, 'delete', 'update'))"
    unit_column, dollar_column = TRX_COLUMNS[table_name]
    joined = to_keyed_rows(before, "before").join(
        to_keyed_rows(after, "after"), "key", "full"
    )
    return joined.where("before is distinct from after").select(
        lit(table_name).alias("table_name"),
        *[
            value.cast("string").alias(name)
            for name, value in zip(KEY_COLUMNS, key_values)
        ],
        expr(change_type).alias("change_type"),
        *extract_before_after("unit", lambda row: row[unit_column]),
        *extract_before_after("dollar", lambda row: row[dollar_column]),
        *extract_before_after(
            "row", lambda row: to_json(row, {"ignoreNullFields": "false"})
        ),
    )
