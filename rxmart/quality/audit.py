"""Audit which raw rows are kept or dropped by cleaning, and why."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, posexplode, struct, to_json

from rxmart.functions.text import quote_name
from rxmart.operators.aggregation import mark_first_per_key, row_count, sum_by
from rxmart.operators.joins import join_skewed, join_summary
from rxmart.operators.reshape import union_by_name
from rxmart.scratch import materialize
from rxmart.silver.rules import ALL_RULES, CleaningRules
from rxmart.sources.database import Database

QUARANTINE_TABLE = "quarantine_dropped_rows"

_KEY = ("source_table", "key_value")


def _source_table_column(rules: CleaningRules) -> Column:
    return lit(rules.feed.name).alias("source_table")


def _common_audit_columns(rules: CleaningRules) -> list[Column]:
    """Return columns that map a feed to a common schema, so that all feeds share one shuffle.

    ``attributes`` sorts in the order that deduplication uses to pick the row to keep for a key.
    """
    clean_cols = rules.expressions()
    attributes = [
        struct(clean_cols[name].isNull(), clean_cols[name], lit(name))
        for name in rules.attributes
    ]
    attribute_type = "array<struct<is_null: boolean, value: string, name: string>>"
    key_cols = [clean_cols[name] for name in rules.key]
    return [
        _source_table_column(rules),
        (key_cols[0] if len(key_cols) == 1 else to_json(array(*key_cols))).alias(
            "key_value"
        ),
        array(*attributes).cast(attribute_type).alias("attributes"),
    ]


def _pair_with_rules(
    raw_feeds: Mapping[str, DataFrame],
) -> list[tuple[CleaningRules, DataFrame]]:
    rules_by_feed = {rules.feed.name: rules for rules in ALL_RULES}
    return [(rules_by_feed[name], df) for name, df in raw_feeds.items()]


def find_dropped_rows(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row that cleaning drops from the given feeds, with its ``outcome`` and raw values.

    The outcome is the first quality filter that the row fails, or else ``duplicate``.
    """
    dropped_dfs, accepted_dfs = [], []
    for rules, df in _pair_with_rules(raw_feeds):
        row_struct = expr(f"struct({', '.join(map(quote_name, df.columns))})")
        raw_row = to_json(row_struct, {"ignoreNullFields": "false"}).alias("raw_row")
        outcomes = df.select(
            _source_table_column(rules), rules.rejection().alias("outcome"), raw_row
        )
        dropped_dfs.append(outcomes.where("outcome is not null"))
        if rules.key:
            accepted_dfs.append(
                rules.accepted(df).select(*_common_audit_columns(rules), raw_row)
            )
    if accepted_dfs:
        accepted_rows = union_by_name(accepted_dfs)
        duplicate_keys = (
            row_count(accepted_rows, _KEY).where("row_count > 1").drop("row_count")
        )
        duplicate_rows = join_summary(accepted_rows, duplicate_keys, _KEY)
        ranked = mark_first_per_key(
            duplicate_rows, _KEY, ["attributes", "raw_row"], "survives"
        )
        discarded = ranked.where("not survives")
        dropped_dfs.append(
            discarded.selectExpr("source_table", "'duplicate' AS outcome", "raw_row")
        )
    return union_by_name(dropped_dfs)


def audit_dropped_rows(
    raw_feeds: Mapping[str, DataFrame], database: Database
) -> DataFrame:
    """Quarantine the dropped rows, and count each feed's rows by outcome, including ``kept``."""
    comment = "Raw rows that cleaning drops, with the reason"
    quarantine = database.store(find_dropped_rows(raw_feeds), QUARANTINE_TABLE, comment)

    # Count every raw row as kept, then adjust per quarantined row: -1 for kept, +1 for its outcome.
    raw_counts = [
        df.select(
            _source_table_column(rules),
            lit("kept").alias("outcome"),
            lit(1).alias("row_count"),
        )
        for rules, df in _pair_with_rules(raw_feeds)
    ]
    adjustments_expr = "stack(2, 'kept', -1, outcome, 1) AS (outcome, row_count)"
    counts = union_by_name(
        [*raw_counts, quarantine.selectExpr("source_table", adjustments_expr)]
    )
    return sum_by(counts, ["source_table", "outcome"], ["row_count"]).where(
        "row_count > 0"
    )


def find_duplicate_key_conflicts(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each cleaned key and column with conflicting values, and the value that is kept.

    Null counts as a value. Differences that cleaning removes are not conflicts.
    """
    accepted_rows = union_by_name(
        rules.accepted(df).select(*_common_audit_columns(rules))
        for rules, df in _pair_with_rules(raw_feeds)
    )
    key_stats = accepted_rows.groupBy(*_KEY).agg(
        count("*").alias("row_count"),
        F.min("attributes").alias("survivor"),
        F.max("attributes").alias("last"),
    )
    conflicting_keys = materialize(key_stats.where("survivor != last").drop("last"))
    conflicting_rows = join_skewed(
        accepted_rows, conflicting_keys.select(*_KEY), _KEY, "left_semi"
    )
    values = conflicting_rows.select(
        *_KEY, posexplode("attributes.value").alias("place", "value")
    )
    value_counts = row_count(values.distinct(), [*_KEY, "place"], "value_count")
    return conflicting_keys.join(
        value_counts.where("value_count > 1"), list(_KEY)
    ).selectExpr(
        *_KEY,
        "survivor[place].name AS column_name",
        "value_count",
        "row_count",
        "survivor[place].value AS kept_value",
    )
