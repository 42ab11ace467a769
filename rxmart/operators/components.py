"""Connected components, for grouping members that are transitively linked by shared values.

The graph is contracted iteratively. Each task finds the components of its own edges, each node is
assigned the lowest-hash leader (representative) that any task found for it, and the edges between
leaders form the next, smaller graph. Each iteration uses a new hash seed, which shrinks any graph
by a constant factor on average (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, xxhash64

from rxmart.operators.joins import join_skewed, join_summary, lookup
from rxmart.operators.skew import rows_per_task
from rxmart.scratch import materialize, stage, stage_and_observe


def assign_group_ids(memberships: DataFrame) -> DataFrame:
    """Assign each ``member`` a ``group_id``: the smallest member of its connected component.

    ``memberships`` has a string column ``member`` and a column ``shared`` of any type; members with
    the same non-null ``shared`` value are connected. Each gets an edge only to the smallest of
    them, so the edge count is linear rather than quadratic in the members sharing a value.
    The input is read several times, so it should be a scan or be materialized.
    """
    shared_df = memberships.where("shared is not null")
    hubs = shared_df.groupBy("shared").agg(
        F.min("member").alias("b"), F.max("member").alias("last")
    )
    edges = join_summary(shared_df, hubs.where("b != last").drop("last"), ["shared"])
    components = connected_components(edges.selectExpr("member AS a", "b"))
    members = memberships.select("member").distinct()
    return lookup(
        members, components.withColumnRenamed("node", "member"), "member"
    ).select("member", coalesce("component", "member").alias("group_id"))


def with_group_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add ``group_size`` and the named aggregates, computed per ``group_id``, to each row."""
    df = materialize(df)
    totals_df = df.groupBy("group_id").agg(
        count("*").alias("group_size"),
        *[agg.alias(name) for name, agg in aggregates.items()],
    )
    return join_summary(df, totals_df, ["group_id"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node.

    ``edges`` has the columns ``a`` and ``b``, both strings or both integers.
    """
    leaders = _find_component_leaders(edges, seed=0)
    component_ids = leaders.groupBy("leader").agg(F.min("node").alias("component"))
    return join_summary(leaders, component_ids, ["leader"]).select("node", "component")


def _find_component_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each non-isolated ``node`` to its component's ``leader`` by recursive contraction."""
    edges = (
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    edges, num_edges = stage_and_observe(edges, "links", count("*"))
    num_tasks = max(1, math.ceil(num_edges / rows_per_task(edges.sparkSession)))
    leaders = stage(_elect_leaders(edges, num_tasks, seed), "leaders")
    if num_tasks == 1:
        return leaders

    partly_relabeled = stage(_relabel_nodes(edges, "a", leaders), "links")
    root_leaders = _find_component_leaders(
        _relabel_nodes(partly_relabeled, "b", leaders), seed + 1
    )
    return stage(_relabel_nodes(leaders, "leader", root_leaders), "leaders")


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    mapping_df = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_to")
    )
    joined_df = join_skewed(df, mapping_df, [column])
    return joined_df.withColumn(column, coalesce("_to", column)).drop("_to")


def _elect_leaders(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable from it within any single partition.

    Edges are partitioned by both endpoints, so high-degree nodes do not cause skew.
    """

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays([batch[col] for col in "ab" for batch in batches])
        endpoints = endpoints.dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = np.concatenate(
            [batch[f"{col}_hash"].to_numpy() for col in "ab" for batch in batches]
        )
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        left, right = np.argsort(hash_order)[node_indices].reshape(2, -1)

        parent = np.arange(len(nodes))
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            left, right = parent[left], parent[right]
        yield pa.RecordBatch.from_arrays(
            [nodes, nodes.take(parent)], ["node", "leader"]
        )

    partitioned = (
        edges.coalesce(1) if num_tasks == 1 else edges.repartition(num_tasks, "a", "b")
    )
    hashed = partitioned.withColumns(
        {f"{col}_hash": xxhash64(lit(seed), col) for col in "ab"}
    )
    node_type = dict(edges.dtypes)["a"]
    candidates = hashed.mapInArrow(
        find_local_components, f"node {node_type}, leader {node_type}"
    )
    if num_tasks == 1:
        return candidates
    min_hash_leader = F.min(struct(xxhash64(lit(seed), "leader"), "leader"))["leader"]
    return candidates.groupBy("node").agg(min_hash_leader.alias("leader"))
