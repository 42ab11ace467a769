"""Streaming queries over incoming sales deliveries in raw wide format."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from rxmart.changes.merge import ShardedTable, estimate_shard_count
from rxmart.functions.measures import dollars_to_double
from rxmart.gold import answers
from rxmart.operators.reshape import create_literal_df
from rxmart.scratch import stage
from rxmart.silver.conform import conform_sales, conform_wide_sales
from rxmart.silver.totals import yearly
from rxmart.sources.database import Database
from rxmart.streaming.arrivals import publish_totals, build_checkpointed_writer

SALES_TABLE = "sl_sales_live"
MARKET_SHARE_TABLE = "g_market_share_live"
TOP_PRESCRIBERS_TABLE = "g_top_prescribers_by_city_live"
PRESCRIBER_TOTALS_TABLE = "prescriber_totals_live"

_CITY = ("city", "state")


def start_sales_ingest(
    deliveries: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Append conformed monthly sales to a table with exactly-once semantics.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """
    monthly_df = conform_sales(deliveries)
    path = database.declare(
        monthly_df, SALES_TABLE, "Monthly sales, appended as deliveries arrive"
    )
    writer = build_checkpointed_writer(monthly_df, database, SALES_TABLE, interval)
    return writer.start(path, format="parquet", outputMode="append")


def ingest_summary(database: Database) -> DataFrame:
    """Return control totals of the ingested sales by pack and month."""
    totals = yearly("nrx_unit", "rrx_unit", "trx_unit", "trx_dollar")
    summary_df = (
        database.read(SALES_TABLE)
        .groupBy("product_id", "month_num")
        .agg(
            count("*").alias("row_count"),
            *[
                total.aggregate(monthly=True).alias(name)
                for name, total in totals.items()
            ],
        )
    )
    return dollars_to_double(summary_df)


def start_market_share(
    deliveries: DataFrame,
    products: DataFrame,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a market share table over all deliveries to date, with one state row per pack."""
    return publish_totals(
        answers.pack_totals(conform_wide_sales(deliveries)),
        partial(answers.market_share_of_totals, products=products),
        database,
        MARKET_SHARE_TABLE,
        "Each pack's share of its market, over the deliveries so far",
        interval,
    )


def start_top_prescribers(
    deliveries: DataFrame,
    prescribers: DataFrame,
    addresses: DataFrame,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the top five prescribers per city over all deliveries to date.

    The state holds every prescriber's total, because returns can drop a prescriber out of the top
    five and later sales can bring them back. Each batch emits only the updated totals. These are
    upserted into a table sharded by city, and only the affected cities are re-ranked. Both steps
    write cumulative totals rather than deltas, so replaying a batch is idempotent.
    """
    totals_df = answers.prescriber_totals(conform_wide_sales(deliveries))
    locations_df = addresses.where("city is not null").select("prescriber_id", *_CITY)
    totals_table = ShardedTable(database, PRESCRIBER_TOTALS_TABLE, _CITY)
    comment = "Each city's top five prescribers, over the deliveries so far"

    def enrich_totals(updates_df: DataFrame, batch_id: int) -> DataFrame:
        return updates_df.join(locations_df, "prescriber_id").withColumn(
            "batch", lit(batch_id).cast("long")
        )

    def update_rankings(updates_df: DataFrame, batch_id: int) -> None:
        # A batch must be fully consumed for its state to commit, which a join doesn't guarantee.
        batch = totals_table.batch(enrich_totals(stage(updates_df, "totals"), batch_id))
        totals_table.merge(batch, ["prescriber_id"], ["batch"])
        cities_df = batch.rows.select(struct(*_CITY).alias("touched")).distinct()
        same_city = struct(*_CITY) == col("touched")
        affected_df = totals_table.read(batch).join(cities_df, same_city, "left_semi")
        unaffected_df = database.read(TOP_PRESCRIBERS_TABLE).join(
            cities_df, same_city, "left_anti"
        )
        ranking_df = unaffected_df.unionByName(
            answers.rank_in_cities(affected_df, prescribers)
        )
        database.store(
            ranking_df, TOP_PRESCRIBERS_TABLE, comment, notes={"batch": batch_id}
        )

    if not database.receipt(TOP_PRESCRIBERS_TABLE):
        empty_df = enrich_totals(
            create_literal_df(database.spark, [], totals_df.schema), 0
        )
        totals_table.load(
            empty_df,
            "Each prescriber's TRx over the deliveries so far",
            estimate_shard_count(locations_df),
        )
        database.store(
            answers.rank_in_cities(empty_df, prescribers),
            TOP_PRESCRIBERS_TABLE,
            comment,
        )
    writer = build_checkpointed_writer(
        totals_df, database, TOP_PRESCRIBERS_TABLE, interval
    )
    return writer.outputMode("update").foreachBatch(update_rankings).start()
