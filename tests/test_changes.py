"""Change log merges: results must not depend on batch order, batch boundaries or replays."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from rxmart.changes.addresses import CURRENT_TABLE, CurrentAddresses, address_history
from rxmart.changes.brand_trend import (
    ADJUSTMENTS_TABLE,
    DELIVERED_TABLE,
    IncrementalBrandTrend,
)
from rxmart.changes.closes import sales_as_reported
from rxmart.changes.gold_feed import GoldChangeFeed
from rxmart.changes.restatements import RESTATED_TABLE, RestatedSales
from rxmart.definitions import definition_sql
from rxmart.gold.answers import brand_quarter_trend
from rxmart.operators.skew import ROWS_PER_TASK_SETTING
from rxmart.plans.refresh import LAYERS, refresh
from rxmart.plans.release import stage_gold
from rxmart.silver.conform import conform_addresses, to_monthly
from rxmart.silver.extract import Extract
from rxmart.sources import feeds
from tests import worked_example
from tests.support import (
    assert_rows,
    assert_tables_equal,
    create_df,
    max_plan_metric,
    collect_rows,
    raw,
    count_rows_read,
    run_sql,
    sales_row,
    settings,
    utc,
    wide_sales,
)


def restatement(restatement_id, pack_id, month, units, issued_at, received_at=utc(12)):
    return (
        restatement_id,
        " p1",
        pack_id,
        month,
        *[None] * 6,
        units,
        None,
        None,
        issued_at,
        received_at,
    )


def overlapping_batches(log_df, id_column):
    """Split a change log into overlapping, out-of-order batches, one of which is empty."""
    bucket = col(id_column) % 3
    return [
        log_df.where(bucket != 0),
        log_df.where(bucket < 0),
        log_df.where(bucket != 1),
    ]


def test_address_merge_is_independent_of_batching(spark, database, odd_dir):
    extract = Extract(spark, odd_dir)
    CurrentAddresses(database).load(extract.addresses, shards=3)
    for batch in overlapping_batches(extract.raw(feeds.ADDRESS_CHANGES), "change_id"):
        CurrentAddresses(database).merge(batch)
    expected = run_sql(definition_sql("merge_address_changes"), odd_dir)
    assert_tables_equal(CurrentAddresses(database).read().toArrow(), expected)


def test_address_history_builds_expected_scd2_versions(spark):
    def make_change(change_id, street, month, zip_code="1"):
        return (
            change_id,
            "p1",
            street,
            None,
            None,
            None,
            zip_code,
            not street,
            utc(month),
            utc(12),
        )

    initial_df = conform_addresses(
        raw(spark, feeds.ADDRESSES, ("P1", "Elm", None, None, None, "00001"))
    )
    changes = [
        make_change(1, " Elm ", 1),
        make_change(2, "Overruled", 2),
        make_change(3, "Oak", 2),
        make_change(4, "No Zip", 3, zip_code=None),
        make_change(5, None, 4),
        make_change(6, None, 5),
        make_change(7, "Oak", 6),
    ]
    history = address_history(
        initial_df, raw(spark, feeds.ADDRESS_CHANGES, *changes, *changes)
    )
    assert_rows(
        history.select("version_no", "address_1", "valid_from", "valid_to"),
        (1, "Elm", None, utc(2)),
        (2, "Oak", utc(2), utc(4)),
        (3, "Oak", utc(6), None),
    )


def test_restatement_upserts_by_key_and_rewrites_only_its_month_partition(
    spark, database
):
    table = RestatedSales(database)
    table.load(wide_sales(spark, *[sales_row("p1", 1, {1: 5, 2: 6})] * 2))
    files_before = set(database.read(RESTATED_TABLE).inputFiles())

    newer_batch = [restatement(1, 1, 1, 9, utc(5)), restatement(3, 2, 1, 4, utc(5))]
    for batch in (newer_batch, [restatement(2, 1, 1, 8, utc(4))], newer_batch):
        table.merge(raw(spark, feeds.RESTATEMENTS, *batch))

    result = table.read().select(
        "product_id", "month_num", "t_rx_unit", "restatement_id"
    )
    unchanged_rows = [("1", 2, 6, None)] * 2
    assert_rows(
        result.where("month_num < 3"), ("1", 1, 9, 1), ("2", 1, 4, 3), *unchanged_rows
    )
    replaced_files = files_before - set(database.read(RESTATED_TABLE).inputFiles())
    assert {Path(file).parents[1].name for file in replaced_files} == {"month_num=1"}


@pytest.mark.parametrize("entries", [96, 150])
def test_merge_limits_rows_per_task_on_large_table(
    spark, database, monkeypatch, entries
):
    partition_sizes = []
    replace_partitions = database.replace_partitions

    def spy_replace_partitions(df, name):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        replace_partitions(df, name)

    monkeypatch.setattr(database, "replace_partitions", spy_replace_partitions)
    restatements = [restatement(n, n, n % 12 + 1, 9, utc(5)) for n in range(entries)]
    table = RestatedSales(database)
    with settings(spark, {ROWS_PER_TASK_SETTING: 100}):
        table.load(wide_sales(spark, *[sales_row("p1", pack) for pack in range(300)]))
        table.merge(raw(spark, feeds.RESTATEMENTS, *restatements))

    assert max(partition_sizes) <= 2 * 100
    assert_rows(
        table.read().agg(count("*"), F.sum("t_rx_unit")), (12 * 300, 9 * entries)
    )


def test_merge_scans_delivered_rows_once(spark, database):
    table = RestatedSales(database)
    row_count = 12 * 200
    table.load(wide_sales(spark, *[sales_row("p1", pack) for pack in range(200)]))
    log_df = raw(
        spark,
        feeds.RESTATEMENTS,
        *[restatement(n, n, n + 1, 9, utc(5)) for n in range(12)],
    )

    assert count_rows_read(spark, lambda: table.merge(log_df)) // row_count == 1
    # A subsequent merge needs an extra scan to count the rows.
    assert count_rows_read(spark, lambda: table.merge(log_df)) // row_count == 2


def test_merge_preserves_null_keys_and_duplicates_and_orders_versions_with_nulls(
    spark, database
):
    sales = wide_sales(
        spark, *[sales_row("p1", pack, {1: 5}) for pack in (1, 2, 3, 4)] * 2
    )
    table = RestatedSales(database)
    table.load(sales.withColumn("product_id", expr("nullif(product_id, '4')")))

    # Synthetic edge cases: a null ID, timestamp or pack, and timestamps one microsecond apart.
    later_ts = utc(5).replace(microsecond=1)
    first_batch = [
        (None, 1, 1, 11, utc(5)),
        (2, 2, 1, 12, None),
        (3, 3, 1, 13, later_ts),
    ]
    second_batch = [(4, 1, 1, 21, utc(4)), (1, 2, 1, 22, None), (6, 3, 1, 23, utc(5))]
    for batch in (first_batch * 2, [], [*second_batch, (7, None, 1, 24, utc(5))]):
        table.merge(
            raw(spark, feeds.RESTATEMENTS, *[restatement(*entry) for entry in batch])
        )
    assert_rows(
        table.read()
        .where("month_num = 1")
        .select("product_id", "t_rx_unit", "restatement_id"),
        ("1", 11, None),
        ("2", 22, 1),
        ("3", 13, 3),
        *[(None, 5, None)] * 2,
    )


def test_restated_months_are_aggregated_before_shuffle(spark, database):
    sales = wide_sales(
        spark, *[sales_row(f"p{n}", 1, {1: n, 12: 1}) for n in range(400)]
    )
    table = RestatedSales(database)
    table.load(sales, shards=6)
    sharded_df = table.read(by_shard=True)

    assert_tables_equal(sharded_df.toArrow(), table.read().toArrow())
    assert sharded_df.rdd.getNumPartitions() == 2 * 6
    annual_totals = sharded_df.groupBy("prescriber_id", "product_id").sum("t_rx_unit")
    assert max_plan_metric(annual_totals, "shuffleRecordsWritten") == 2 * 400


def test_stage_gold_scans_restated_sales_once(spark, database, tmp_path):
    refresh(worked_example.write_landing_files(tmp_path), database)
    silver_tables = {name: database.read(name) for name in LAYERS["silver"]}
    table = RestatedSales(database)
    table.load(
        wide_sales(spark, *[sales_row(f"p{n}", 1, {1: n}) for n in range(200)]),
        shards=2,
    )

    def run_staging():
        stage_gold(database, silver_tables | {"sl_sales": table.read(by_shard=True)})

    assert count_rows_read(spark, run_staging) // (12 * 200) == 1


@pytest.mark.parametrize("copies", [0, 2])
def test_read_by_shard_handles_empty_shards_duplicates_and_null_keys(
    spark, database, copies
):
    sales = wide_sales(spark, *[sales_row("p1", 1, {1: 5})] * copies)
    table = RestatedSales(database)
    table.load(sales.withColumn("prescriber_id", lit(None).cast("string")), shards=5)
    sharded_df = table.read(by_shard=True)
    assert sharded_df.count() == 12 * copies
    assert_rows(sharded_df, *collect_rows(table.read()))


def test_shard_with_hot_key_is_split_across_more_tasks(spark, database):
    regular_rows = [sales_row(f"p{n}", 1) for n in range(20)]
    skewed_df = wide_sales(spark, sales_row("hot", 1)).crossJoin(spark.range(5000))
    measures = {
        feeds.month_column(month, "trx_unit"): F.hash("id") for month in range(1, 13)
    }
    table = RestatedSales(database)
    table.load(
        wide_sales(spark, *regular_rows).union(
            skewed_df.withColumns(measures).drop("id")
        ),
        shards=3,
    )
    hot_key_df = table.read(by_shard=True).where("prescriber_id = 'HOT'")
    assert hot_key_df.select(spark_partition_id()).distinct().count() > 2


def test_incremental_trend_handles_null_restatements_and_new_brands(spark, database):
    schema = "prd_pack_id string, brand_name string, prod_mnf string"
    products = create_df(spark, schema, ("1", "OLD", None), ("2", "NEW", "M"))
    sales = wide_sales(spark, *[sales_row("p1", 1, {1: 5, 4: 6})] * 2)
    trend = IncrementalBrandTrend(database, sales, products)
    trend.load()
    assert collect_rows(trend.read().agg(F.sum("trx_unit"), F.max("unit_change"))) == [
        (22, 0)
    ]

    entries = [
        (1, 1, 1, None),
        (2, 1, 4, 0),
        (3, 2, 12, 7),
        (4, 9, 1, 100),
        (5, 1, 13, 100),
    ]
    trend.apply(
        raw(
            spark,
            feeds.RESTATEMENTS,
            *[restatement(*entry, utc(5)) for entry in entries],
        )
    )
    assert_rows(
        trend.read().select("brand_name", "quarter", "trx_unit", "unit_change"),
        ("OLD", "Q1", None, -10),
        ("OLD", "Q2", 0, -12),
        ("OLD", "Q3", None, 0),
        ("OLD", "Q4", None, 0),
        ("NEW", "Q4", 7, 7),
    )


def test_incremental_trend_matches_full_recompute(spark, database, odd_dir):
    extract = Extract(spark, odd_dir)
    log_df = extract.raw(feeds.RESTATEMENTS)
    restated_sales = RestatedSales(database)
    restated_sales.load(extract.sales)
    restated_sales.merge(log_df)

    IncrementalBrandTrend(database, extract.sales, extract.packs).load()
    trend = IncrementalBrandTrend(database, extract.sales, extract.packs)
    for batch in overlapping_batches(log_df, "restatement_id"):
        trend.apply(batch)
    expected = collect_rows(brand_quarter_trend(restated_sales.read(), extract.packs))
    assert_rows(trend.read().drop("unit_change"), *expected)


def assert_only_its_shard_is_used(spark, database, tables, key_sql, apply_batch):
    """Assert that a batch touches only its key's shard, corrupting the rest so reading them fails."""
    target_shard = (
        f"shard={spark.sql(f'SELECT pmod(xxhash64({key_sql}), 16)').first()[0]}"
    )
    before = {table: database.finished(table).folders for table in tables}
    for folders in before.values():
        assert len(folders) > 12
        for folder in (
            folder for folder in folders.values() if not folder.endswith(target_shard)
        ):
            for file in Path(urlparse(folder).path).glob("*.parquet"):
                file.write_text("deliberately corrupted for the test")
    apply_batch()
    after = database.finished(tables[0]).folders
    rewritten_partitions = [
        name for name in after if after[name] != before[tables[0]][name]
    ]
    assert [name.split("/")[-1] for name in rewritten_partitions] == [target_shard]


def test_address_batch_touches_only_affected_shard(spark, database):
    initial_rows = [(f"p{n}", "Elm", None, None, None, "1") for n in range(310)]
    table = CurrentAddresses(database)
    with settings(spark, {ROWS_PER_TASK_SETTING: 20}):
        table.load(conform_addresses(raw(spark, feeds.ADDRESSES, *initial_rows)))
    change = (1, "p1", "Oak", None, None, None, "1", False, utc(1), utc(1))
    batch = raw(spark, feeds.ADDRESS_CHANGES, change)
    assert_only_its_shard_is_used(
        spark, database, [CURRENT_TABLE], "'P1'", lambda: table.merge(batch)
    )


def test_restatement_batch_touches_only_affected_shard(spark, database):
    sales = wide_sales(spark, *[sales_row("p1", pack, {1: 1}) for pack in range(100)])
    schema = "prd_pack_id string, brand_name string, prod_mnf string"
    products = create_df(spark, schema, *[(str(pack), "B", "M") for pack in range(100)])
    table = RestatedSales(database)
    trend = IncrementalBrandTrend(database, sales, products)
    table.load(to_monthly(sales, months=[1, 2]), shards=16)
    trend.load(shards=16)
    trend.apply(
        raw(
            spark,
            feeds.RESTATEMENTS,
            *[restatement(n, n, 1, 2, utc(4)) for n in range(100)],
        )
    )

    batch = raw(spark, feeds.RESTATEMENTS, restatement(500, 7, 1, 9, utc(5)))
    key_sql = "'P1', '7'"
    assert_only_its_shard_is_used(
        spark, database, [RESTATED_TABLE], key_sql, lambda: table.merge(batch)
    )
    tables = [ADJUSTMENTS_TABLE, DELIVERED_TABLE]
    assert_only_its_shard_is_used(
        spark, database, tables, key_sql, lambda: trend.apply(batch)
    )
    assert_rows(
        trend.read().where("quarter = 'Q1'").select("trx_unit", "unit_change"),
        (207, 107),
    )


def test_incremental_trend_recovers_from_failure_between_merge_and_publish(
    spark, database
):
    products = create_df(
        spark, "prd_pack_id string, brand_name string, prod_mnf string", ("1", "B", "M")
    )
    trend = IncrementalBrandTrend(
        database, wide_sales(spark, sales_row("p1", 1, {1: 5})), products
    )
    trend.load()
    batch = raw(spark, feeds.RESTATEMENTS, restatement(1, 1, 1, 9, utc(5)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trend, "_publish", lambda _: None)
        trend.apply(batch)
    trend.apply(batch)
    assert_rows(
        trend.read().where("quarter = 'Q1'").select("trx_unit", "unit_change"), (9, 4)
    )


def test_sales_as_reported_excludes_restatements_received_after_close(spark):
    sales = wide_sales(spark, *[sales_row("p1", 1, {1: 5})] * 2)
    products = create_df(spark, "prd_pack_id string, brand_name string", ("1", "B"))
    restatements = [
        restatement(1, 1, 99, 0, utc(1), utc(1, 31, 23)),
        restatement(2, 1, 1, 7, utc(2, 20), utc(2, 21)),
        restatement(3, 1, 1, 100, utc(2, 10), utc(3)),
        restatement(4, 1, 1, None, utc(4), utc(5)),
    ]
    result = sales_as_reported(
        sales, raw(spark, feeds.RESTATEMENTS, *restatements), products, 2023
    )
    assert result.count() == 1 + 2 + 3 + 5
    assert_rows(
        result.where("month_num = 1").drop("brand_name", "month_num", "trx_dollar"),
        (date(2023, 1, 1), 10, 0, 0),
        (date(2023, 2, 1), 7, 1, -3),
        (date(2023, 3, 1), 7, 1, -3),
        (date(2023, 5, 1), 0, 1, -10),
    )


def test_change_feed_emits_full_row_images_and_is_empty_on_replay(
    spark, database, tmp_path
):
    refresh(worked_example.write_landing_files(tmp_path), database)
    feed = GoldChangeFeed(database)
    feed.load()
    delete_event = (1, "p2", None, None, None, None, None, True, utc(1), utc(1))
    change_logs = raw(spark, feeds.RESTATEMENTS), raw(
        spark, feeds.ADDRESS_CHANGES, delete_event
    )

    rank_changes = feed.apply(*change_logs).where(
        "table_name = 'g_top5_physicians_by_city'"
    )
    changes = collect_rows(
        rank_changes, "key_1", "change_type", "row_before", "row_after"
    )
    assert sorted(
        (
            key,
            change_type,
            *[row and json.loads(row)["rank_in_city"] for row in row_images],
        )
        for key, change_type, *row_images in changes
    ) == [("P1", "update", 2, 1), ("P2", "delete", 1, None), ("P4", "update", 3, 2)]
    assert database.read("g_top_10_districts_by_sales").count() == 2
    assert feed.apply(*change_logs).isEmpty()
