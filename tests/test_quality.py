"""Test guarantees of the data quality checks that their SQL definitions do not cover."""

import json
from collections import Counter
from itertools import combinations

from rxmart.quality import audit, jobs
from rxmart.quality.duplicates import find_probable_duplicate_prescribers
from rxmart.quality.figures import find_trx_mismatches
from rxmart.quality.keys import find_duplicate_sales_keys
from rxmart.silver import rules
from rxmart.silver.extract import Extract
from rxmart.sources import feeds
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    raw,
    sales_row,
    wide_sales,
)


def test_quarantine_matches_rows_dropped_by_cleaning(spark, database, odd_dir):
    jobs.dropped_rows_audit(spark, odd_dir, database)
    quarantine = collect_rows(
        database.read(audit.QUARANTINE_TABLE), "source_table", "raw_row"
    )
    for feed_rules in rules.ALL_RULES:
        feed = feed_rules.feed
        raw_df = Extract(spark, odd_dir).raw(feed)
        remaining = Counter(collect_rows(raw_df))
        dropped = [json.loads(row) for source, row in quarantine if source == feed.name]
        remaining.subtract(tuple(row.values()) for row in dropped)
        assert min(remaining.values()) >= 0

        clean = feed_rules.conformed if feed_rules.key else feed_rules.cleaned
        expected = collect_rows(clean(raw_df))
        assert remaining.total() == len(expected)
        assert_rows(
            feed_rules.cleaned(raw(spark, feed, *remaining.elements())), *expected
        )


def test_gold_totals_reconcile_with_silver(spark, odd_dir):
    rows = collect_rows(jobs.gold_reconciliation(spark, odd_dir))
    assert all(any(row[column_index] for row in rows) for column_index in range(1, 6))
    for _, silver, dropped, extra, below_cutoff, gold in rows:
        assert silver - dropped + extra - below_cutoff == gold


def test_duplicate_key_check_distinguishes_versions_by_null_position(spark):
    monthly_units = [{1: 5}, {1: 5}, {1: 5}, {2: 5}, {1: 5, 2: 0}]
    rows = [sales_row("p", 1, units) for units in monthly_units] + [sales_row("p", 2)]
    rows += [
        sales_row("q", 3, month_1_nrx_dollar=0.0),
        sales_row("Q ", 3, month_1_nrx_dollar=-0.0),
    ]
    duplicates = find_duplicate_sales_keys(raw(spark, feeds.SALES, *rows))
    assert_rows(duplicates, ("P", "1", 5, 3, 25, 10), ("Q", "3", 2, 1, 0, 0))


def test_trx_mismatch_check_flags_one_cent_but_tolerates_float_error(spark):
    def build_month(month, measure, *values):
        return {
            f"month_{month}_{kind}rx_{measure}": value
            for kind, value in zip("nrt", values)
        }

    fields = build_month(1, "dollar", 0.1, 0.2, 0.3) | build_month(
        2, "dollar", 0.1, 0.2, 0.31
    )
    fields |= build_month(3, "vol", 2**31 - 1, 2**31 - 1, -2) | build_month(
        4, "unit", 1, None, 5
    )
    assert_rows(
        find_trx_mismatches(wide_sales(spark, sales_row("p", 1, **fields))),
        ("P", "1", 2, "dollar", 0.31, 0.3),
        ("P", "1", 3, "vol", -2, 2**32 - 2),
    )


def test_duplicate_prescriber_check_matches_last_names_within_edit_distance_one(
    spark, either_path
):
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
        )

    names = ["Lee"] * 12 + [
        "Lée",
        "Le",
        "Le",
        "ee",
        "Lees",
        "Klee",
        "Ele",
        "Lye",
        "L",
        "X",
        "L😀e",
    ]
    names_by_id = {f"P{index}": name for index, name in enumerate(names)}
    profiles = [(key, "Ann", name) for key, name in names_by_id.items()]
    profiles += [
        ("other", "Anne", "Lee"),
        ("blank", "Ann", ""),
        ("homeless", "Ann", "Lee"),
    ]
    addresses = [(key, "1") for key, _, _ in profiles[:-1]]
    pairs = find_probable_duplicate_prescribers(
        create_df(
            spark,
            "prescriber_id string, first_name string, last_name string",
            *profiles,
        ),
        create_df(spark, "prescriber_id string, zip_code string", *addresses),
    )
    all_pairs = combinations(sorted(names_by_id), 2)
    expected = [
        (a, b, "1", levenshtein(names_by_id[a], names_by_id[b])) for a, b in all_pairs
    ]
    assert_rows(pairs, *[pair for pair in expected if pair[-1] <= 1])
