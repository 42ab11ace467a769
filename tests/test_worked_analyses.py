"""Tests for the analyses using small inputs and hand-calculated expected results."""

import pytest

from rxmart.analytics.dashboards import specialty_manufacturer_cube
from rxmart.analytics.districts import geography_rollup
from rxmart.analytics.goals import territory_goal_attainment
from rxmart.analytics.loyalty import writer_cohort_retention
from rxmart.analytics.markets import market_concentration, price_volume_bridge
from rxmart.analytics.prescribers import prescriber_deciles
from rxmart.analytics.sharing import shareable_sales
from rxmart.analytics.territories import suggest_zip_territories
from rxmart.quality.figures import find_trx_mismatches
from rxmart.quality.mastering import build_prescriber_master
from rxmart.silver.conform import conform_prescribers
from rxmart.sources import feeds
from tests.support import assert_rows, create_df, raw, sales_row, wide_sales

ZIPS = "prescriber_id string, zip_code string"
MAP = "zip_code string, territory_code string"


@pytest.fixture
def products(spark):
    schema = (
        "prd_pack_id string, market_code string, brand_name string, prod_mnf string"
    )
    return create_df(spark, schema, ("1", "M", "B", "OURS"), ("2", "M", "B", "RIVAL"))


def test_price_volume_bridge(spark, products):
    """From 10 units at $2 to 15 at $3: the volume effect is 5 * $2, the price effect 15 * $1."""
    growing = sales_row(
        "a", 1, {1: 10, 4: 15}, month_1_trx_dollar=20.0, month_4_trx_dollar=45.0
    )
    launched = sales_row("a", 2, {5: 1}, month_5_trx_dollar=7.0)
    assert_rows(
        price_volume_bridge(wide_sales(spark, growing, launched), products),
        ("B", "Q2", 32, 10, 15, 7),
        ("B", "Q3", -52, 0, 0, -52),
        ("B", "Q4", 0, 0, 0, 0),
    )


def test_market_concentration(spark, products):
    sales = wide_sales(
        spark, sales_row("a", 1, {1: 1, 4: 6}), sales_row("a", 2, {1: 3, 4: -2})
    )
    assert_rows(
        market_concentration(sales, products),
        ("M", "Q1", 2, 4, "RIVAL", 75, 75**2 + 25**2),
        ("M", "Q2", 1, 6, "OURS", 100, 10_000),
    )


def test_writer_cohort_retention(spark, products):
    monthly_units = {
        "a": {10: 1, 11: 1},
        "b": {10: 1, 12: 1},
        "c": {10: 2, 12: 1},
        "d": {10: 1},
        "e": {12: 4},
    }
    sales = wide_sales(
        spark, *[sales_row(key, 1, units) for key, units in monthly_units.items()]
    )
    assert_rows(
        writer_cohort_retention(sales, products),
        ("B", 10, 10, 4, 4, 100),
        ("B", 10, 11, 4, 1, 25),
        ("B", 10, 12, 4, 2, 50),
        ("B", 12, 12, 1, 1, 100),
    )


def test_suggest_zip_territories(spark):
    sales = wide_sales(spark, *[sales_row(key, 1, {1: 2}) for key in "abcd"])
    zips = create_df(
        spark, ZIPS, ("A", "02199"), ("B", "02199"), ("C", "99999"), ("D", "02101")
    )
    zip_map = create_df(spark, MAP, ("02101", "T2"), ("02102", "T2"), ("02103", "T1"))
    assert_rows(
        suggest_zip_territories(sales, zips, zip_map),
        ("02199", 2, 4, "T2", 2),
        ("99999", 1, 2, None, None),
    )


def test_prescriber_deciles(spark, products):
    units = {"a": 50, "b": 20, "c": 20, "d": 9, "e": 1, "returns": -5}
    sales = wide_sales(
        spark, *[sales_row(key, 1, {1: unit}) for key, unit in units.items()]
    )
    assert_rows(
        prescriber_deciles(sales, products).select(
            "prescriber_id", "unit_ahead", "decile"
        ),
        *[("A", 0, 10), ("B", 50, 5), ("C", 50, 5), ("D", 90, 1), ("E", 99, 1)],
    )


def test_geography_rollup_counts_sales_per_territory_and_distinct_prescribers(spark):
    sales = wide_sales(spark, sales_row("a", 1, {1: 10}), sales_row("b", 1, {1: 1}))
    zips = create_df(spark, ZIPS, ("A", "shared"), ("B", "single"))
    zip_map = create_df(
        spark, MAP, ("shared", "T1"), ("shared", "T2"), ("single", "T2")
    )
    schema = "nation_code string, region_code string, district_code string, territory_code string"
    territories = create_df(spark, schema, ("N", "R", "D", "T1"), ("N", "R", "D", "T2"))
    rollup = geography_rollup(sales, zips, zip_map, territories)
    assert_rows(
        rollup.select("geo_level", "territory_code", "prescriber_count", "trx_unit"),
        ("TERR", "T1", 1, 10),
        ("TERR", "T2", 2, 11),
        *[(level, None, 2, 21) for level in ("DIST", "REGN", "NATION", "ALL")],
    )


def test_cube_counts_distinct_writers_per_cell(spark, products):
    rows = (
        sales_row("a", 1, {1: 1, 4: 2}),
        sales_row("a", 2, {1: 4}),
        sales_row("b", 1, {1: -8}),
    )
    specialties = create_df(spark, "prescriber_id string, specialty string", ("A", "S"))
    cube = specialty_manufacturer_cube(wide_sales(spark, *rows), specialties, products)
    cells = cube.where("trx_unit is not null and rolled_up in (0, 3, 6, 7)")
    assert_rows(
        cells.select(
            "rolled_up", "specialty", "prod_mnf", "quarter", "trx_unit", "writer_count"
        ),
        (0, "S", "OURS", "Q1", 1, 1),
        (0, "S", "OURS", "Q2", 2, 1),
        (0, "S", "RIVAL", "Q1", 4, 1),
        (0, None, "OURS", "Q1", -8, 0),
        (3, "S", None, None, 7, 1),
        (3, None, None, None, -8, 0),
        (6, None, None, "Q1", -3, 1),
        (6, None, None, "Q2", 2, 1),
        (7, None, None, None, -1, 1),
    )


def test_goals_are_allocated_by_largest_remainder(spark, products):
    """The total goal is 32 // 3 = 10; the unrounded allocations are 4.375, 4.375 and 1.25."""
    units = {
        "a": {1: 14, 10: 5},
        "b": {1: 14, 10: 2},
        "c": {9: 4, 12: 1},
        "d": {1: -3, 11: 9},
    }
    rows = [sales_row(key, 1, trx) for key, trx in units.items()] + [
        sales_row("c", 2, {1: 99})
    ]
    identity_pairs = [(key, key) for key in "ABCD"]
    mappings = create_df(spark, ZIPS, *identity_pairs), create_df(
        spark, MAP, *identity_pairs
    )
    result = territory_goal_attainment(
        wide_sales(spark, *rows), products, *mappings, "OURS"
    )
    assert_rows(
        result,
        ("A", 14, 5, 5, 100, 1),
        ("B", 14, 4, 2, 50, 3),
        ("C", 4, 1, 1, 100, 1),
        ("D", -3, 0, 9, None, None),
    )


def test_small_groups_are_rolled_up_or_suppressed(spark, products):
    profiles = ["SXa", "SXa", "SXb", "SXc", "SYa", "SZa", "TXa", "UXa"]
    schema = "prescriber_id string, specialty string, state string, city string"
    prescribers = create_df(
        spark, schema, *[(str(n), *attrs) for n, attrs in enumerate(profiles)]
    )
    sales = wide_sales(spark, *[sales_row(str(n), 1, {1: 2**n}) for n in range(8)])
    tables = (
        sales,
        products,
        prescribers.drop("state", "city"),
        prescribers.drop("specialty"),
    )
    assert_rows(
        shareable_sales(*tables, least_prescribers=2),
        (0, "B", "S", "X", "a", 2, 3, 0),
        (1, "B", "S", "X", None, 2, 12, 0),
        (2, "B", "S", None, None, 2, 48, 0),
        (3, "B", None, None, None, 2, 192, 0),
    )
    assert_rows(shareable_sales(*tables), (2, "B", "S", None, None, 6, 63, 0))


def test_transitive_fuzzy_name_matches_resolve_to_one_prescriber(spark, database):
    profiles = [
        ("a", "Rusk", " "),
        ("b", "Rust", "ent"),
        ("c", "Bust", "gp"),
        ("d", "Other", None),
    ]
    rows = [
        (key, "Kim", last_name, None, specialty)
        for key, last_name, specialty in profiles
    ]
    prescribers = conform_prescribers(raw(spark, feeds.PRESCRIBERS, *rows))
    address_rows = [(key, "1", "Town", None) for key in "ABCD"]
    addresses = create_df(spark, f"{ZIPS}, city string, state string", *address_rows)
    dollars = {"b": 3.0, "c": 3.0, "d": 5.0, "e": 9.0}
    sales = wide_sales(
        spark, *[sales_row(k, 1, month_1_trx_dollar=d) for k, d in dollars.items()]
    )
    master_records = build_prescriber_master(sales, prescribers, addresses, database)
    assert_rows(
        master_records.drop("first_name", "preferred_name", "trx_unit"),
        *[(key, "A", 3, "Rusk", "ENT", 6, 1) for key in "ABC"],
        ("D", "D", 1, "Other", None, 5, 2),
        ("E", "E", 1, None, None, 9, None),
    )


def test_large_amounts_are_compared_to_the_cent(spark):
    def make_row(key, total):
        dollars = {"nrx": 1e15, "rrx": 0.5, "trx": total}
        return sales_row(
            key, 1, **{f"month_1_{kind}_dollar": d for kind, d in dollars.items()}
        )

    mismatches = find_trx_mismatches(
        wide_sales(spark, make_row("right", 1e15 + 0.5), make_row("wrong", 1e15))
    )
    assert_rows(mismatches, ("WRONG", "1", 1, "dollar", 1e15, 1e15 + 0.5))
