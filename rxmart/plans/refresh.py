"""Refresh pipeline that builds twenty tables from seven landed feeds.

Every table is overwritten, never appended to, and is built from its stored upstream tables. Its
receipt records the run that wrote it and its lineage: the landed files, or the input table
versions. A refresh with ``only_stale`` rebuilds only the tables whose lineage is out of date. This
both resumes an interrupted run and picks up a redelivered feed.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

from rxmart.concurrency import map_concurrently, submit
from rxmart.gold.tables import GOLD_TABLES, prepare_sales_inputs
from rxmart.silver.tables import SALES, SILVER_TABLES
from rxmart.sources.database import Database
from rxmart.sources.delimited import feed_path, read_feed
from rxmart.sources.feeds import FEEDS, Feed
from rxmart.sources.landed import delivery_digest
from rxmart.sources.table import Table

log = logging.getLogger(__name__)

LAYERS = {
    "bronze": tuple(feed.table for feed in FEEDS),
    "silver": tuple(table.name for table in SILVER_TABLES),
    "gold": tuple(table.name for table in GOLD_TABLES),
}


def refresh(
    landing_dir: str,
    database: Database,
    only_stale: bool = False,
    infer_types: bool = False,
) -> list[str]:
    """Write the bronze, silver and gold layers, and return the names of the tables written.

    Feeds are read with their declared schemas, unless ``infer_types`` is set.
    """
    run = _RefreshRun(database, only_stale)
    bronze_tables = run.load(landing_dir, FEEDS, infer_types)
    return bronze_tables + run.build(SILVER_TABLES + GOLD_TABLES, given={})


def load_bronze(
    landing_dir: str,
    database: Database,
    feeds: Sequence[Feed] = FEEDS,
    infer_types: bool = False,
) -> list[str]:
    """Load landed feeds into bronze tables, with normalized column names and unchanged values."""
    return _RefreshRun(database).load(landing_dir, feeds, infer_types)


def build_silver(
    database: Database, given: Mapping[str, DataFrame] | None = None
) -> list[str]:
    """Write the silver layer. ``given`` supplies external input DataFrames by table name."""
    return _RefreshRun(database).build(SILVER_TABLES, given or {})


def build_gold(
    database: Database, given: Mapping[str, DataFrame] | None = None
) -> list[str]:
    """Write the gold layer. ``given`` supplies external input DataFrames by table name."""
    return _RefreshRun(database).build(GOLD_TABLES, given or {})


def written_in_run(database: Database, table_name: str) -> int | None:
    """Return the 1-based number of the run that wrote a table, or None if no run completed it."""
    receipt = database.receipt(table_name)
    return receipt.notes.get("run") if receipt else None


class _RefreshRun:
    """A single refresh of a database. All state from earlier runs comes from table receipts."""

    def __init__(self, database: Database, only_stale: bool = False):
        self.spark = database.spark
        self.database = database
        self.only_stale = only_stale
        table_names = [name for layer in LAYERS.values() for name in layer]
        self.number = 1 + max(
            written_in_run(database, name) or 0 for name in table_names
        )
        self._gold_sales: dict[Table, DataFrame] = {}
        self._gold_sales_lock = Lock()

    def load(
        self, landing_dir: str, feeds: Sequence[Feed], infer_types: bool
    ) -> list[str]:
        """Load feeds into bronze tables, validating all headers before writing any table."""
        paths = [feed_path(self.spark, landing_dir, feed) for feed in feeds]
        digests = map_concurrently(
            self.spark, partial(delivery_digest, self.spark), paths
        )
        lineage = {
            feed.table: {"files": digest, "infer_types": infer_types}
            for feed, digest in zip(feeds, digests)
        }
        feeds_to_load = [
            feed for feed in feeds if self._is_due(feed.table, lineage[feed.table])
        ]

        def read_source(feed: Feed) -> tuple[str, DataFrame]:
            return feed.table, read_feed(self.spark, landing_dir, feed, infer_types)

        def write_table(feed: Feed) -> None:
            self._store(
                feed_dfs[feed.table], feed.table, feed.comment, lineage[feed.table]
            )

        feed_dfs = dict(map_concurrently(self.spark, read_source, feeds_to_load))
        map_concurrently(self.spark, write_table, feeds_to_load)
        return list(feed_dfs)

    def build(
        self, tables: Sequence[Table], given: Mapping[str, DataFrame]
    ) -> list[str]:
        """Build each table once its inputs are ready. A failure blocks only downstream tables."""
        futures: dict[str, Future[bool]] = {}
        with ThreadPoolExecutor(len(tables)) as pool:
            for table in tables:
                upstream = [futures[name] for name in table.inputs if name in futures]
                futures[table.name] = submit(
                    self.spark, pool, self._build, table, given, upstream
                )
        return [name for name, future in futures.items() if future.result()]

    def _build(
        self, table: Table, given: Mapping[str, DataFrame], upstream: list[Future]
    ) -> bool:
        for future in upstream:
            future.result()
        stored_inputs = [name for name in table.inputs if name not in given]
        input_dfs = {
            **given,
            **{name: self.database.read(name) for name in stored_inputs},
        }
        lineage = {name: self.database.receipt(name).version for name in stored_inputs}
        if not self._is_due(table.name, lineage):
            return False
        if table in GOLD_TABLES:
            input_dfs[SALES.name] = self._sales_for(table, input_dfs[SALES.name])
        df = table.build(*[input_dfs[name] for name in table.inputs])
        self._store(df, table.name, table.comment, lineage)
        return True

    def _sales_for(self, table: Table, sales: DataFrame) -> DataFrame:
        """Return a gold table's sales input. The first call aggregates sales for the whole run."""
        with self._gold_sales_lock:
            if not self._gold_sales:
                self._gold_sales = prepare_sales_inputs(sales)
            return self._gold_sales[table]

    def _is_due(self, table_name: str, lineage: Mapping) -> bool:
        receipt = self.database.receipt(table_name) if self.only_stale else None
        return receipt is None or receipt.notes.get("built_from") != lineage

    def _store(
        self, df: DataFrame, table_name: str, comment: str, lineage: Mapping
    ) -> None:
        self.database.store(
            df, table_name, comment, notes={"run": self.number, "built_from": lineage}
        )
        log.info("run %d stored %s", self.number, table_name)
