"""Streaming queries over the two change logs, which may contain late and duplicate events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rxmart.changes.addresses import CURRENT_TABLE, CurrentAddresses
from rxmart.functions.periods import utc_date
from rxmart.functions.text import clean_id
from rxmart.operators.aggregation import sum_by
from rxmart.operators.joins import lookup
from rxmart.silver.totals import packs
from rxmart.sources.database import Database
from rxmart.streaming.arrivals import publish_totals, build_checkpointed_writer

RESTATEMENT_MONITOR_TABLE = "restatements_per_day"


def start_address_upsert(
    changes: DataFrame, addresses: CurrentAddresses, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch of changes into the loaded address table, with no late-data cutoff."""
    writer = build_checkpointed_writer(
        changes, addresses.database, CURRENT_TABLE, interval
    )
    return writer.foreachBatch(lambda batch_df, _: addresses.merge(batch_df)).start()


def start_restatement_monitor(
    restatements: DataFrame,
    products: DataFrame,
    database: Database,
    late_after: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of restatement totals and late-arrival counts by UTC issue date and market.

    No watermark is set, because an event or its duplicate can be arbitrarily late and must still be
    counted exactly once. The state therefore retains every event ID, distributed evenly across the
    executors' disks.
    """
    # Subtracting timestamps directly would use the session time zone and be affected by DST.
    delay_micros = unix_micros("received_at") - unix_micros("issued_at")
    is_late = delay_micros > late_after // timedelta(microseconds=1)
    pack_totals_df = (
        restatements.dropDuplicates(["restatement_id"])
        .groupBy(
            utc_date("issued_at").alias("issue_date"),
            clean_id("prod_id").alias("product_id"),
        )
        .agg(
            count("*").alias("entry_count"),
            count_if(is_late).alias("late_count"),
            F.sum("trx_unit").alias("trx_unit"),
        )
    )

    def aggregate_by_market(totals_df: DataFrame) -> DataFrame:
        measures = ["entry_count", "late_count", "trx_unit"]
        with_market_df = lookup(totals_df, packs(products, "market_code"), "product_id")
        return sum_by(with_market_df, ["issue_date", "market_code"], measures)

    comment = "Corrections per day of issue and market, with the number that came late"
    return publish_totals(
        pack_totals_df,
        aggregate_by_market,
        database,
        RESTATEMENT_MONITOR_TABLE,
        comment,
        interval,
    )
