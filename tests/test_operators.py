"""Test generic operators against brute-force results, on both the default and skew-aware paths."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from rxmart.operators.aggregation import (
    dedupe_by_key,
    latest_by_key,
    mark_first_per_key,
    share_of_group,
)
from rxmart.operators.components import assign_group_ids
from rxmart.operators.cooccurrence import cooccurrence_counts
from rxmart.operators.hierarchy import ancestors
from rxmart.operators.joins import (
    join_skewed,
    lookup,
    lookup_required,
    stage_lookup,
    without_keys,
)
from rxmart.operators.ordered import (
    OrderedGroups,
    exact_median,
    max_before,
    min_after,
    rank_descending,
    sum_before,
)
from rxmart.operators.profile import profile_table
from rxmart.operators.projection import MissingColumnsError, require_columns
from rxmart.operators.ranking import top_n_per_group
from rxmart.operators.skew import (
    ROWS_PER_TASK_SETTING,
    fits_broadcast,
    find_hot_buckets,
)
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    get_physical_plan,
    settings,
)


def test_require_columns_reports_missing_columns(spark):
    df = create_df(spark, "A int, b int")
    assert require_columns(df, ["a", "B"], "feed") is df
    with pytest.raises(MissingColumnsError, match="feed lacks required columns: c, d"):
        require_columns(df, ["a", "c", "d"], "feed")


def test_deduplication_keeps_one_intact_row_per_key(spark):
    rows = [
        (1, None, "a"),
        (1, "é", "b"),
        (1, "z", None),
        (1, "z", "y"),
        (None, None, None),
    ]
    df = create_df(spark, "key int, a string, b string", *rows)
    assert_rows(dedupe_by_key(df, ["key"]), (1, "z", "y"), (None, None, None))
    assert_rows(dedupe_by_key(df, ["key"], ["b"]), (1, None, "a"), (None, None, None))
    assert_rows(latest_by_key(df, ["key"], ["a"]), (1, "é", "b"), (None, None, None))


def test_mark_first_per_key_flags_one_row_among_duplicates(spark):
    df = spark.range(0, 300, 1, 7).selectExpr(
        "nullif(id % 3, 0) AS key", "id % 5 AS rank"
    )
    marked = mark_first_per_key(df, ["key"], ["rank"], "first")
    assert marked.count() == 300
    assert_rows(marked.where("first"), (None, 0, True), (1, 0, True), (2, 0, True))


def test_null_keys_get_no_group_share_or_lookup_match(spark):
    df = create_df(
        spark, "a int, b int, value int", (1, 1, 1), (1, 1, 3), (1, None, 5), (2, 2, 0)
    )
    assert_rows(
        share_of_group(df, ["a", "b"], {"value": ("total", "share")}).select(
            "total", "share"
        ),
        (4, 25.0),
        (4, 75.0),
        (None, None),
        (0, None),
    )
    names = create_df(spark, "a int, b int, name string", (1, None, "x"), (2, 2, None))
    assert {
        name for (name,) in collect_rows(lookup(df, names, ["a", "b"]), "name")
    } == {None}
    assert_rows(
        lookup_required(df, names.drop("b"), "a", "name").select("value"),
        (1,),
        (3,),
        (5,),
    )


def skewed_facts(spark):
    """Return 900 rows, of which a third have key 0 and another third have a null key."""
    return spark.range(0, 900, 1, 8).selectExpr(
        "case id % 3 when 0 then 0 when 1 then id end AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    dim = create_df(
        spark, "key long, name string", (0, "a"), (0, "b"), (4, None), (None, "c")
    )
    joined = join_skewed(skewed_facts(spark), dim, ["key"], how)
    assert "_salt" in get_physical_plan(joined)
    assert_rows(joined, *collect_rows(skewed_facts(spark).join(dim, "key", how)))


def test_salted_join_spreads_hot_keys_across_partitions(spark, as_if_large):
    assert list(find_hot_buckets(skewed_facts(spark), ["key"]).values()) == [15, 15]
    joined = join_skewed(skewed_facts(spark), spark.range(900).toDF("key"), ["key"])
    key_partition_counts = Counter(collect_rows(joined, "key", spark_partition_id()))
    assert max(key_partition_counts.values()) <= 300 / 2


def test_large_input_has_hot_buckets_only_when_skewed(spark):
    df = spark.range(9_000_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS skewed")
    with settings(spark, {ROWS_PER_TASK_SETTING: 20}):
        assert find_hot_buckets(df, ["id"]) == {}
        assert list(find_hot_buckets(df, ["skewed"]).values()) == [11]


def test_fits_broadcast_uses_session_threshold(spark):
    assert fits_broadcast(spark.range(1000)) and not fits_broadcast(spark.range(10**9))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert not fits_broadcast(spark.range(1000))


@pytest.mark.parametrize("group_limit", [1000, 1])
def test_top_n_per_group(spark, group_limit):
    df = spark.range(0, 90, 1, 4).selectExpr("nullif(id % 2, 0) AS key", "id")
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        top = top_n_per_group(df, ["key"], [desc("id")], 2, "rank")
        assert_rows(top, (1, 89, 1), (1, 87, 2), (None, 88, 1), (None, 86, 2))


def test_running_aggregates_span_slice_boundaries(spark, either_path):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "hot", "hot", f"k{i % 9}"]), i, i % 4) for i in range(200)
    ]
    rows.append(("hot", None, 3))
    groups = OrderedGroups.of(
        create_df(spark, "key string, at int, value int", *rows), ["key"], "at"
    )
    assert groups.is_sliced == (either_path == "large")
    result = groups.where(col("value") > 0).with_running(
        total=sum_before("value"), previous=max_before("at"), following=min_after("at")
    )

    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key and row[2]), key=lambda r: r[1] or -1
        )
        times = [None, *[row[1] for row in group], None]
        for i, row in enumerate(group):
            expected.append(
                (*row, sum(r[2] for r in group[:i]), times[i], times[i + 2])
            )
    assert_rows(result.rows, *expected)


def test_exact_median(spark, either_path):
    rng = random.Random(1)
    groups = {
        "hot": [rng.random() for _ in range(300)],
        None: [1.0, 1.0, 2.0, 2.0],
        "one": [5.0],
    }
    groups |= {
        str(size): [float(rng.randrange(4)) for _ in range(size)]
        for size in range(2, 14)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        create_df(spark, "key string, value double", *rows), ["key"], "value", "m"
    )
    assert_rows(
        medians, *[(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_rank_descending_ranks_ties_equally_and_nulls_last(spark, either_path):
    values = [None, None, -1, *range(30), *range(10)]
    ranked = rank_descending(
        create_df(spark, "value int", *zip(values)), "value", "rank"
    )
    non_null = [value for value in values if value is not None]
    assert_rows(
        ranked, *[(v, 1 + sum(v is None or x > v for x in non_null)) for v in values]
    )


def distances_from(start, neighbours) -> dict:
    distances, frontier = {}, {start}
    for distance in range(1, 1000):
        frontier = {dst for src in frontier for dst in neighbours[src]} - set(distances)
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_ancestors_handles_deep_hierarchy_with_shortcuts_and_cycles(spark, either_path):
    edges = [(n, n + 1) for n in range(20)] + [
        (0, 1),
        (2, 6),
        (9, 7),
        (30, 30),
        (31, None),
    ]
    parents = defaultdict(set)
    for code, parent in edges[:-1]:
        parents[code].add(parent)
    expected = [
        (c, *entry)
        for c in list(parents)
        for entry in distances_from(c, parents).items()
    ]
    assert_rows(ancestors(create_df(spark, "code int, parent int", *edges)), *expected)


def test_connected_components_handle_long_chains_and_hot_keys(spark, either_path):
    rng = random.Random(2)
    chain = rng.sample([f"c{n}" for n in range(80)], 80)
    rows = [
        (member, index + offset)
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(f"é{n}", 500) for n in range(50)] + [("", 500), ("", 500), ("z", 500)]
    rows += [("alone", 600), ("nowhere", None), ("nowhere too", None)]
    graph = {
        m: {o for o, s in rows if s is not None and (m, s) in rows} for m, _ in rows
    }
    expected = [
        (member, min([member, *distances_from(member, graph)])) for member in graph
    ]
    assert_rows(
        assign_group_ids(create_df(spark, "member string, shared int", *rows)),
        *expected,
    )


@pytest.mark.parametrize("tile", [1024, 4])
def test_cooccurrence_counts_match_brute_force(spark, tile):
    rng = random.Random(3)
    items = ["", "Z", "a", "é", "я", *"bcdefg"]
    baskets = [rng.sample(items, rng.randrange(5)) for _ in range(90)] + [items]
    expected_counts = Counter()
    for basket in baskets:
        expected_counts.update(combinations_with_replacement(sorted(basket), 2))
    df = create_df(spark, "items array<string>", *zip(baskets)).repartition(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        counts = cooccurrence_counts(df, "items", tile, baskets_per_block=20)
        assert_rows(
            counts, *[(*pair, count) for pair, count in expected_counts.items()]
        )


def test_profile_table_handles_special_characters_in_column_names(spark):
    df = create_df(
        spark, "`a.b` string, `it's` double", ("é ", 0.1), ("", 0.2), (None, None)
    )
    assert_rows(
        profile_table(df, ["char_count", "value_sum"]),
        (1, "a.b", "string", 3, 1, 2, None),
        (2, "it's", "double", 3, 1, None, 0.3),
    )


def test_anti_join_gives_same_rows_on_broadcast_and_bitmap_paths(spark, either_path):
    df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id")
    keys = spark.range(0, 900, 2).selectExpr("nullif(id, 0) AS key")
    expected = [(n,) for n in range(600) if n % 2 or n % 300 == 0]
    assert_rows(without_keys(df, keys).select("id"), *expected)
    plan = get_physical_plan(df.join(stage_lookup(keys, "keys"), "key"))
    assert ("BroadcastHashJoin" in plan) == (either_path == "small")
