"""Test streaming queries against batch results, across a restart and a replayed micro-batch."""

import os
import shutil
import time
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rxmart.changes.addresses import CurrentAddresses
from rxmart.definitions import definition_sql
from rxmart.silver.conform import conform_addresses, conform_prescribers
from rxmart.silver.extract import Extract
from rxmart.sources import feeds
from rxmart.streaming import logs, sales
from rxmart.streaming.arrivals import read_file_stream
from tests import worked_example
from tests.support import (
    assert_rows,
    assert_tables_equal,
    create_df,
    collect_rows,
    raw,
    run_sql,
    sales_row,
    utc,
)


@pytest.fixture
def stream(spark, database, tmp_path):
    """Return a function that runs a streaming query over two file deliveries.

    After the first delivery, the batch's commit file is deleted from the checkpoint to simulate a
    crash just before the commit. The restarted query must then replay that batch. Files in the
    second delivery have modification times a year earlier than those in the first.
    """

    def run_stream(dataset, deliveries, start_query, *args):
        input_dir = tmp_path / "inbox"
        for index, files in enumerate(deliveries):
            (input_dir / str(index)).mkdir(parents=True)
            for file in files:
                mtime = time.time() - index * 365 * 86_400
                os.utime(shutil.copy(file, input_dir / str(index)), (mtime, mtime))
            query = start_query(
                read_file_stream(spark, str(input_dir), dataset, state_partitions=3),
                *args,
            )
            query.awaitTermination()
            assert [progress.batchId for progress in query.recentProgress] == [0, 1][
                : index + 1
            ]
            if index == 0:
                (commit,) = Path(urlparse(database.location).path).glob(
                    "_progress/*/commits/0"
                )
                commit.unlink()
                commit.with_name(".0.crc").unlink(missing_ok=True)

    return run_stream


def split_dataset_files(odd_dir, dataset):
    files = sorted(Path(odd_dir, f"{dataset.name}.parquet").iterdir())
    return files[:1], files[1:]


def write_delivery_files(spark, output_dir, dataset, *deliveries):
    for index, rows in enumerate(deliveries):
        raw(spark, dataset, *rows).write.parquet(str(output_dir / str(index)))
        yield list((output_dir / str(index)).glob("*.parquet"))


def assert_matches_definition(df, definition_name, input_dir):
    assert_tables_equal(
        df.toArrow(), run_sql(definition_sql(definition_name), input_dir)
    )


def test_sales_rows_are_ingested_exactly_once(stream, database, odd_dir):
    stream(
        feeds.SALES,
        split_dataset_files(odd_dir, feeds.SALES),
        sales.start_sales_ingest,
        database,
    )
    assert_matches_definition(
        database.read(sales.SALES_TABLE), "conform_sales", odd_dir
    )
    assert_matches_definition(
        sales.ingest_summary(database), "monthly_sales_summary", odd_dir
    )


def test_streaming_market_share_matches_batch(spark, stream, database, odd_dir):
    products = Extract(spark, odd_dir).products
    stream(
        feeds.SALES,
        split_dataset_files(odd_dir, feeds.SALES),
        sales.start_market_share,
        products,
        database,
    )
    assert_matches_definition(
        database.read(sales.MARKET_SHARE_TABLE), "market_share", odd_dir
    )

    # Only the RocksDB state store writes changelog files.
    changelogs = Path(urlparse(database.location).path).glob(
        "_progress/*/state/0/*/1.changelog"
    )
    assert len(list(changelogs)) == 3
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_streaming_top_prescribers_match_batch(spark, stream, database, odd_dir):
    extract = Extract(spark, odd_dir)
    args = (extract.prescribers, extract.addresses, database)
    stream(
        feeds.SALES,
        split_dataset_files(odd_dir, feeds.SALES),
        sales.start_top_prescribers,
        *args,
    )
    ranking = database.read(sales.TOP_PRESCRIBERS_TABLE)
    assert_matches_definition(ranking, "top_prescribers_by_city", odd_dir)


def test_prescriber_can_leave_and_reenter_top_five(spark, database, tmp_path):
    address_rows = [
        (f"p{n}", None, None, "Here" if n < 7 else "There", None, "1")
        for n in range(1, 8)
    ]
    addresses = conform_addresses(raw(spark, feeds.ADDRESSES, *address_rows))
    prescribers = conform_prescribers(raw(spark, feeds.PRESCRIBERS))

    def ingest_and_rank(dollars):
        rows = [
            sales_row(f"p{n}", 1, month_1_trx_dollar=amount)
            for n, amount in dollars.items()
        ]
        if rows:
            raw(spark, feeds.SALES, *rows).coalesce(1).write.parquet(
                str(tmp_path), "append"
            )
        sales_stream = read_file_stream(
            spark, str(tmp_path), feeds.SALES, state_partitions=2
        )
        query = sales.start_top_prescribers(
            sales_stream, prescribers, addresses, database
        )
        query.awaitTermination()
        assert len(query.recentProgress) == 1
        ranking = database.read(sales.TOP_PRESCRIBERS_TABLE).orderBy(
            "city", "rank_in_city"
        )
        return [int(total) for (total,) in collect_rows(ranking, "total_trx_dollar")]

    assert ingest_and_rank({n: 10.0 * n for n in range(1, 8)}) == [
        60,
        50,
        40,
        30,
        20,
        70,
    ]
    assert ingest_and_rank({6: -55.0}) == [50, 40, 30, 20, 10, 70]
    assert ingest_and_rank({6: 30.0}) == [50, 40, 35, 30, 20, 70]
    for commit in Path(urlparse(database.location).path).glob(
        "_progress/*/commits/*2*"
    ):
        commit.unlink()
    assert ingest_and_rank({}) == [50, 40, 35, 30, 20, 70]


def test_late_arriving_update_does_not_restore_deleted_address(
    spark, stream, database, tmp_path
):
    def build_change(change_id, prescriber, street, month):
        return (
            change_id,
            prescriber,
            street,
            None,
            None,
            None,
            "1",
            not street,
            utc(month),
            utc(12),
        )

    table = CurrentAddresses(database)
    initial_rows = [
        (prescriber, "Elm", None, None, None, "1") for prescriber in ("p1", "p2", "p3")
    ]
    table.load(conform_addresses(raw(spark, feeds.ADDRESSES, *initial_rows)))
    first_batch = [
        build_change(1, "p1", None, 5),
        build_change(2, "p2", None, 5),
        build_change(3, "p4", "Oak", 5),
    ]
    second_batch = [
        build_change(4, "p1", "Stale", 4),
        build_change(5, "p2", "Back", 5),
        build_change(3, "p4", "Oak", 5),
    ]
    deliveries = write_delivery_files(
        spark, tmp_path, feeds.ADDRESS_CHANGES, first_batch, second_batch
    )

    stream(feeds.ADDRESS_CHANGES, deliveries, logs.start_address_upsert, table)
    assert_rows(
        table.read().select("prescriber_id", "address_1", "change_id"),
        ("P2", "Back", 5),
        ("P3", "Elm", None),
        ("P4", "Oak", 3),
    )


def test_late_and_duplicate_restatements_are_counted_once(
    spark, stream, database, tmp_path
):
    def build_row(restatement_id, pack_id, units, issued_at, received_at):
        return (
            restatement_id,
            None,
            pack_id,
            99,
            *[None] * 6,
            units,
            None,
            None,
            issued_at,
            received_at,
        )

    on_time = build_row(1, 1, 5, utc(3, 1, 23), utc(3, 2, 23))
    first_batch = [
        on_time,
        build_row(2, 9, None, utc(11), utc(11)),
        build_row(3, None, None, utc(11), utc(11)),
    ]
    second_batch = [on_time, build_row(4, 1, 2, utc(3, 1), utc(12))]
    deliveries = write_delivery_files(
        spark, tmp_path, feeds.RESTATEMENTS, first_batch, second_batch
    )
    products = create_df(spark, "prd_pack_id string, market_code string", ("1", "M1"))

    stream(
        feeds.RESTATEMENTS,
        deliveries,
        logs.start_restatement_monitor,
        products,
        database,
    )
    assert_rows(
        database.read(logs.RESTATEMENT_MONITOR_TABLE),
        (date(2023, 3, 1), "M1", 2, 1, 7),
        (date(2023, 11, 1), None, 2, 0, None),
    )


def test_delimited_files_are_ingested_with_processing_time_trigger(
    spark, database, tmp_path
):
    for index, row in enumerate(worked_example.SALES[:2]):
        (tmp_path / f"{index}.txt").write_text(worked_example.sales_text([row]))
    sales_stream = read_file_stream(
        spark, str(tmp_path), feeds.SALES, "csv", files_per_batch=1
    )
    query = sales.start_sales_ingest(sales_stream, database, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    positive_sales = database.read(sales.SALES_TABLE).where("t_rx_unit > 0")
    assert_rows(
        positive_sales.select("product_id", "month_num"), ("1", 1), ("1", 4), ("2", 3)
    )
