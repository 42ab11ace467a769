"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from rxmart.analytics import dashboards, loyalty, prescribers
from rxmart.gold import answers
from rxmart.operators.skew import is_scan_underparallelized, rebalance_scan
from rxmart.silver.conform import conform_sales, conform_stored_sales
from rxmart.silver.extract import Extract
from rxmart.sources import feeds
from tests.support import data_dir, get_physical_plan, settings


@pytest.fixture
def extract(spark):
    """Yield an extract with automatic broadcast joins off, so Spark plans it like a large one."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield Extract(spark, data_dir("sf0.001"))


def count_operators(df, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", get_physical_plan(df), re.MULTILINE))


def sales_columns_read(df) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(psbr_id.*)>", get_physical_plan(df))
    return [{field.split(":")[0] for field in schema.split(",")} for schema in schemas]


def gold_results(extract) -> list:
    geo_tables = (extract.addresses, extract.zip_territories, extract.territories)
    return [
        answers.market_share(extract.sales, extract.products),
        answers.brand_quarter_trend(extract.sales, extract.products),
        answers.sales_by_specialty(
            extract.sales, extract.prescribers, extract.products
        ),
        answers.top_districts(extract.sales, extract.products, *geo_tables),
        answers.top_prescribers_by_city(
            extract.sales, extract.prescribers, extract.addresses
        ),
    ]


def test_unpivot_uses_single_scan_with_column_pruning(extract):
    units = conform_sales(extract.raw(feeds.SALES)).select("product_id", "n_rx_unit")
    expected = {
        "psbr_id",
        "prod_id",
        *(f"month_{month}_nrx_unit" for month in range(1, 13)),
    }
    assert sales_columns_read(units) == [expected]
    assert count_operators(units, "Exchange") == 0
    assert (
        "PushedFilters: [IsNotNull(psbr_id), IsNotNull(prod_id)]"
        in get_physical_plan(units)
    )


def test_parallel_unpivot_of_single_row_group_matches_default_unpivot(spark):
    raw = Extract(spark, data_dir("sf0.1")).raw(feeds.SALES)
    assert is_scan_underparallelized(raw) and not is_scan_underparallelized(
        rebalance_scan(raw)
    )

    result = conform_stored_sales(raw)
    measures = [
        name for scan in sales_columns_read(result) for name in scan if "month" in name
    ]
    assert sorted(measures) == sorted(feeds.MONTH_COLUMN_TYPES)
    checksum = ["count(*)", "sum(hash(*))"]
    assert (
        result.selectExpr(*checksum).first()
        == conform_sales(raw).selectExpr(*checksum).first()
    )


def test_gold_plans_scan_trx_once_and_avoid_expensive_operators(extract):
    for result, num_measures in zip(gold_results(extract), (3, 3, 3, 3, 2)):
        assert [len(columns) for columns in sales_columns_read(result)] == [
            2 + 12 * num_measures
        ]
        plan = get_physical_plan(result)
        assert not re.search(
            "Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
        )


def test_salting_preserves_column_pruning(spark, as_if_large):
    extract = Extract(spark, data_dir("sf0.001"))
    flow = loyalty.brand_writer_flow(extract.sales, extract.packs)
    assert "_salt" in get_physical_plan(flow)
    assert [len(columns) for columns in sales_columns_read(flow)] == [2 + 12]


def test_codegen_methods_stay_below_jit_size_limit(spark, capsys):
    """The JVM skips JIT compilation for methods over 8,000 bytes, so they run seven times slower."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for result in gold_results(Extract(spark, data_dir("sf0.001"))):
            result.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_top_n_limits_are_applied_before_shuffle(extract):
    *_, top_districts, top_prescribers = gold_results(extract)
    assert count_operators(top_districts, "TakeOrderedAndProject") == 1
    assert count_operators(top_prescribers, "WindowGroupLimit") == 2


def test_deduplication_uses_partial_aggregation_before_shuffle(extract):
    assert count_operators(extract.addresses, "Exchange") == 1
    assert count_operators(extract.addresses, "Window") == 0
    assert "partial_min" in get_physical_plan(extract.addresses)


def test_sales_mart_unpivots_after_joins(extract):
    mart = dashboards.sales_mart(
        extract.sales, extract.prescribers, extract.addresses, extract.products
    )
    plan = get_physical_plan(mart)
    assert plan.index("Expand") < plan.index("Join")


def test_scorecard_joins_addresses_without_extra_shuffle(extract):
    result = prescribers.prescriber_scorecard(
        extract.sales, extract.prescribers, extract.addresses
    )
    assert count_operators(result, "Exchange") == 4
