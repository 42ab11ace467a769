"""Test the refresh and reports end to end, from landing files to hand-calculated results."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col

from rxmart import cli
from rxmart.gold.tables import GOLD_TABLES
from rxmart.operators.projection import MissingColumnsError
from rxmart.plans.refresh import (
    LAYERS,
    build_gold,
    load_bronze,
    refresh,
    written_in_run,
)
from rxmart.plans.release import release_gold
from rxmart.plans.summary import refresh_summary
from rxmart.quality.jobs import gold_reconciliation
from rxmart.reports import previews, stakeholder
from rxmart.scratch import stage
from rxmart.silver.conform import to_monthly
from rxmart.silver.totals import PositiveTotal, Total, preaggregate_sales, sum_sales
from rxmart.sources.database import Database, UncommittedTableError
from rxmart.sources.delimited import MissingFeedError
from rxmart.sources.versions import CommitRecord
from tests import worked_example
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    count_rows_read,
    sales_row,
    wide_sales,
)

ALL_TABLES = [table for layer in LAYERS.values() for table in layer]
SALES_DOWNSTREAM_TABLES = ["sl_sales", *LAYERS["gold"]]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    database = Database.scratch(spark)
    assert (
        refresh(
            worked_example.write_landing_files(tmp_path_factory.mktemp("feeds")),
            database,
        )
        == ALL_TABLES
    )
    return database


def totals(database):
    return sorted(collect_rows(refresh_summary(database).drop("written_in_run")))


def reset_catalog(database) -> Database:
    """Drop catalog entries and reopen the database, simulating a new session with no metastore."""
    for table in database.spark.catalog.listTables(database.name):
        database.spark.sql(f"DROP TABLE {database.qualified(table.name)}")
    return Database(database.spark, database.name, database.location)


def test_refresh_creates_all_tables_with_comments(spark, refreshed):
    comments = {
        table.name: table.description
        for table in spark.catalog.listTables(refreshed.name)
    }
    assert (
        sorted(comments) == sorted(ALL_TABLES)
        and len(comments) == 20
        and all(comments.values())
    )


def test_silver_row_counts_and_geo_hierarchy(refreshed):
    counts = dict(collect_rows(refresh_summary(refreshed), "table_name", "row_count"))
    assert [counts[table] for table in LAYERS["silver"]] == [7, 3, 1, 3, 4, 5, 3, 60]
    nation = refreshed.read("sl_geo_hierarchy").where("geo_level = 'NATION'").first()
    assert list(nation.asDict().items())[2:] == [
        ("geo_name", "Country"),
        ("Cost_Center", "001"),
        ("parent_geo_code", None),
    ]
    assert_rows(
        refreshed.read("sl_geo_hierarchy_resolved"),
        ("N1", "R1", "D1", "T1", "Harbor North", "Harbor", "East", "Country"),
        ("N1", "R1", "D2", "T2", "Valley West", "Valley", "East", "Country"),
        (None, None, "D9", "T3", "Orphan", None, None, None),
    )


def test_market_share_is_null_without_market_name(refreshed):
    cardio_totals = (48, 640, 400.0)
    null_metrics = (None,) * 6
    assert_rows(
        refreshed.read("g_market_share"),
        (
            "M1",
            "CARDIO",
            "1",
            "Alpha 10",
            "MFR_A",
            38,
            340,
            200.0,
            *cardio_totals,
            79.17,
            53.13,
            50.0,
        ),
        (
            "M1",
            "CARDIO",
            "2",
            "Beta 5",
            "MFR_B",
            10,
            300,
            200.0,
            *cardio_totals,
            20.83,
            46.88,
            50.0,
        ),
        ("M2", None, "3", "Gamma 1", "MFR_A", 5, 50, 25.0, *null_metrics),
        (None, None, "9", None, None, 7, 70, 35.0, *null_metrics),
    )


def test_brand_trend_includes_quarters_without_sales(refreshed):
    assert collect_rows(
        stakeholder.BRAND_TREND.rows(refreshed, "MFR_A").drop("prod_mnf")
    ) == [
        ("ALPHA", "Q1", 18, 140, 99.5),
        ("ALPHA", "Q2", 20, 200, 100.5),
        *[("ALPHA", quarter, None, None, None) for quarter in ("Q3", "Q4")],
        *[("GAMMA", quarter, None, None, None) for quarter in ("Q1", "Q2", "Q3")],
        ("GAMMA", "Q4", 5, 50, 25.0),
    ]


def test_specialty_sales_exclude_prescribers_without_specialty(refreshed):
    report = stakeholder.SPECIALTY_SALES.rows(refreshed)
    assert [row[4:] for row in collect_rows(report)] == [
        ("1", "Alpha 10", "CARD", 30, 300, 150.75),
        ("2", "Beta 5", "ENDO", 10, 300, 200.0),
    ]


def test_shared_zip_sales_are_attributed_to_both_districts(refreshed):
    assert collect_rows(stakeholder.TOP_DISTRICTS.rows(refreshed)) == [
        ("D1", "Harbor", "MFR_A", 30, 300, 150.75),
        ("D1", "Harbor", "MFR_B", 10, 300, 200.0),
        ("D2", "Valley", "MFR_B", 10, 300, 200.0),
        ("D9", None, "MFR_A", 5, 50, 25.0),
    ]


def test_top_prescribers_require_zip_but_not_profile(refreshed):
    assert collect_rows(stakeholder.TOP_PRESCRIBERS.rows(refreshed)) == [
        ("Boston", "GA", "P3", "Sam", "Ray", None, None, 25.0, 5, 1),
        ("Boston", "MA", "P2", "Mary-jo", "Lee", None, "ENDO", 200.0, 10, 1),
        ("Boston", "MA", "P1", "Ann", "O'brien", "Annie", "CARD", 150.75, 30, 2),
        ("Boston", "MA", "P4", None, None, None, None, 35.0, 7, 3),
    ]
    with pytest.raises(ValueError, match="manufacturer"):
        stakeholder.TOP_PRESCRIBERS.rows(refreshed, "MFR_A")


def test_manufacturer_filter_preserves_share_of_total_market(refreshed):
    report = stakeholder.MARKET_SHARE.rows(refreshed, "MFR_B")
    assert collect_rows(report, "product_id", "market_share_pct") == [("2", 20.83)]


def test_reconciliation_job_runs_on_refreshed_database(spark, refreshed):
    assert_rows(
        gold_reconciliation(spark, refreshed.location),
        ("market_share", 60, 0, 0, 0, 60),
        ("brand_quarter_trend", 60, 7, 0, 0, 53),
        ("sales_by_specialty", 60, 20, 0, 0, 40),
        ("top_districts", 60, 15, 10, 0, 55),
        ("top_prescribers_by_city", 60, 8, 0, 0, 52),
    )


def test_previews_are_sorted_lexicographically(refreshed):
    nodes = collect_rows(previews.preview_geography(refreshed, 4), "geo_code")
    assert nodes == [("D1",), ("D2",), ("N1",), ("R1",)]
    assert collect_rows(
        previews.preview_territories(refreshed, 1), "territory_code"
    ) == [("T1",)]


def test_saving_reports_preserves_row_order_and_unrelated_files(refreshed, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    cli.main(
        [
            "reports",
            str(tmp_path),
            "--database",
            refreshed.name,
            "--manufacturer",
            "../x",
        ]
    )
    output_dirs = stakeholder.save_report_pack(refreshed, "../x", str(tmp_path))

    assert len(output_dirs) == len(list(tmp_path.glob("*/*"))) == 9
    assert (tmp_path / "notes.txt").exists()
    for variant, output_dir in output_dirs.items():
        expected = variant.report.rows(refreshed, variant.manufacturer).toArrow()
        assert (
            CommitRecord.of(refreshed.spark, variant.folder(str(tmp_path))).folder
            == output_dir
        )
        assert pq.read_table(output_dir).to_pylist() == expected.to_pylist()


def test_rerun_with_schema_inference_gives_same_totals(refreshed, database, tmp_path):
    landing_dir = worked_example.write_landing_files(tmp_path)
    load_bronze(landing_dir, database)
    cli.main(["refresh", landing_dir, "--database", database.name, "--infer-types"])
    assert dict(database.read("bs_prescriber_address").dtypes)["zip_code"] == "int"
    assert totals(database) == totals(refreshed)


def read_silver_with_sales(database, sales):
    return {table: database.read(table) for table in LAYERS["silver"]} | {
        "sl_sales": sales
    }


def test_build_gold_scans_monthly_sales_once(spark, refreshed, database):
    wide_df = wide_sales(spark, *[sales_row(f"p{n}", 1, {1: n}) for n in range(200)])
    silver_tables = read_silver_with_sales(
        refreshed, stage(to_monthly(wide_df), "sales")
    )
    assert (
        count_rows_read(spark, lambda: build_gold(database, silver_tables))
        // (12 * 200)
        == 1
    )


def test_preaggregation_preserves_gold_rows_for_edge_cases(
    spark, refreshed, database, either_path
):
    # Synthetic data: null keys, duplicates, invalid months, and sums that lose precision as doubles.
    sales = create_df(
        spark,
        "prescriber_id string, product_id string, month_num int, "
        "t_rx_unit int, t_rx_vol int, t_rx_dollar double",
        *[("P1", "1", 1, 2**31 - 1, None, 0.00005)] * 2,
        ("P1", "1", 2, -1, 0, 3e15),
        ("P1", "2", 2, 1, 0, -3e15),
        ("P2", "2", 7, None, None, None),
        ("P2", "1", None, 3, 30, 0.1),
        ("P3", "3", 13, 4, 40, 0.2),
        (None, "1", 4, 5, 50, -3e15),
        (None, "2", None, 6, 60, 1.5),
        ("P4", None, 5, 7, 70, 2.5),
    )
    silver_tables = read_silver_with_sales(refreshed, sales)
    build_gold(database, silver_tables)
    for table in GOLD_TABLES:
        expected = table.build(*[silver_tables[name] for name in table.inputs])
        assert database.read(table.name).dtypes == expected.dtypes
        assert_rows(database.read(table.name), *collect_rows(expected))


def test_empty_sales_produce_empty_gold_tables(refreshed, database):
    silver_tables = read_silver_with_sales(
        refreshed, refreshed.read("sl_sales").limit(0)
    )
    assert [
        database.read(table).count() for table in build_gold(database, silver_tables)
    ] == [0] * 5


@pytest.mark.parametrize("total", [PositiveTotal(), Total(months=(1, 2))])
def test_preaggregated_sales_reject_totals_requiring_monthly_grain(refreshed, total):
    preaggregated = preaggregate_sales(refreshed.read("sl_sales"), ["trx_unit"])
    with pytest.raises(ValueError, match="single monthly values"):
        sum_sales(preaggregated.by_prescriber, ["product_id"], {"unit": total})


class FailingSalesWriteDatabase(Database):
    """A database that fails partway through writing the monthly sales table."""

    def store(self, df, table, *args, **kwargs):
        if table == "sl_sales":
            df = df.where(assert_true(col("month_num") < 12, "disk full").isNull())
        return super().store(df, table, *args, **kwargs)


def test_restart_and_redelivery_rebuild_only_stale_tables(spark, refreshed, tmp_path):
    landing_dir = worked_example.write_landing_files(tmp_path)
    failing_database = FailingSalesWriteDatabase.scratch(spark)
    with pytest.raises(Exception, match="disk full"):
        refresh(landing_dir, failing_database)
    with pytest.raises(UncommittedTableError):
        failing_database.read("sl_sales")

    database = reset_catalog(failing_database)
    assert refresh(landing_dir, database, only_stale=True) == SALES_DOWNSTREAM_TABLES
    assert [written_in_run(database, table) for table in ALL_TABLES] == [1] * 14 + [
        2
    ] * 6
    assert totals(database) == totals(refreshed)
    assert refresh(landing_dir, database, only_stale=True) == []

    # This run also fails, leaving committed but stale gold tables from the previous delivery.
    (tmp_path / "Sales.txt").write_text(
        worked_example.sales_text(worked_example.SALES[:1])
    )
    with pytest.raises(Exception, match="disk full"):
        refresh(landing_dir, failing_database, only_stale=True)
    assert refresh(landing_dir, database, only_stale=True) == SALES_DOWNSTREAM_TABLES
    assert written_in_run(database, "bs_sales") == 3
    shares = database.read("g_market_share").select("product_id", "market_share_pct")
    assert_rows(shares, ("1", 100))


def test_missing_feed_or_column_fails_refresh_before_any_write(
    spark, database, tmp_path
):
    with pytest.raises(MissingFeedError, match="GeoHiery.txt"):
        refresh(str(tmp_path), database)
    landing_dir = worked_example.write_landing_files(tmp_path)
    (tmp_path / "Sales.txt").write_text(
        worked_example.sales_text([]).replace("_7_RRX_VOL", "")
    )
    with pytest.raises(
        MissingColumnsError, match="Sales.txt lacks .*: month_7_rrx_vol$"
    ):
        refresh(landing_dir, database)
    assert spark.catalog.listTables(database.name) == []


def test_refresh_handles_fractions_alphanumeric_ids_and_missing_trailing_fields(
    database, tmp_path
):
    landing_dir = worked_example.write_landing_files(tmp_path)
    sales = [("p1", "Pk-07", {1: (3.5, -1.5, 2.25), 2: (0.9, 0, 0)}), ("p2", "002", {})]
    lines = worked_example.sales_text(sales).splitlines()
    (tmp_path / "Sales.txt").write_text(
        "".join(f"{line.rstrip('|')}\n" for line in lines)
    )
    with (tmp_path / "ProductMaster.txt").open("a") as products_file:
        products_file.write("m1|Pk-07|Delta 7\n")
    refresh(landing_dir, database)

    bronze = database.read("bs_sales").select(
        "prod_id", "month_1_trx_unit", "month_12_trx_dollar"
    )
    assert_rows(bronze, ("Pk-07", 3.5, None), ("002", None, None))
    assert ("02134",) in collect_rows(database.read("bs_zip_to_terr"), "zip_code")
    assert [
        row[2:8] for row in sorted(collect_rows(database.read("g_market_share")))
    ] == [
        ("2", "Beta 5", "MFR_B", None, None, None),
        ("Pk-07", "Delta 7", None, 3, -1, 2.25),
    ]


def test_failed_or_held_release_keeps_last_published_version(
    spark, refreshed, database
):
    bronze_tables = {table: refreshed.read(table) for table in LAYERS["bronze"]}
    sales = bronze_tables["bs_sales"]
    products = bronze_tables["bs_product_master"]

    def run_release(**overrides):
        summary = release_gold(
            bronze_tables | overrides, "spark_catalog", database.name
        ).summary()
        trend_summary = summary.where(
            f"qualified_name = 'spark_catalog.{database.name}.{LAYERS['gold'][1]}'"
        )
        return collect_rows(
            trend_summary, "outcome", "built_rows", "row_count", "trx_unit"
        )[0]

    assert run_release(bs_sales=sales.drop("month_1_trx_unit")) == (
        "failed",
        None,
        0,
        None,
    )
    assert run_release() == ("published", 12, 12, 53)
    assert run_release(bs_product_master=products.limit(0)) == ("held", 0, 12, 53)
    overflow_sales = sales.withColumn(
        "month_1_trx_unit", col("month_1_trx_unit") * 1e12
    )
    assert run_release(bs_sales=overflow_sales) == ("failed", None, 12, 53)
    assert (
        len([t for t in spark.catalog.listTables(database.name) if t.description]) == 5
    )

    database_count = spark.sql("SHOW DATABASES").count()
    with pytest.raises(AnalysisException):
        release_gold(bronze_tables, "no_such_catalog", "released")
    assert spark.sql("SHOW DATABASES").count() == database_count
