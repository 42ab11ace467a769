"""Flattening and traversal of parent-child hierarchies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxmart.operators.joins import join_skewed, lookup
from rxmart.operators.projection import drop_null_rows, filter_equals
from rxmart.scratch import stage_and_observe


def flatten_hierarchy(nodes: DataFrame, levels: Mapping[str, str]) -> DataFrame:
    """Return each leaf with the code and name of its ancestor at every level.

    ``nodes`` has the columns ``code``, ``name``, ``level`` and ``parent``. ``levels`` maps each
    level, from leaf to root, to the prefix of its ``_code`` and ``_name`` columns. Parents are
    looked up only in the next level up. An unmatched parent code is preserved, but its name and
    all higher levels are null. Duplicate nodes cause join fan-out.
    """
    prefixes = list(levels.values())
    flat_df = None
    for (level, prefix), parent_prefix in zip(levels.items(), [*prefixes[1:], None]):
        columns = [
            col("code").alias(f"{prefix}_code"),
            col("name").alias(f"{prefix}_name"),
        ]
        if parent_prefix:
            columns.append(col("parent").alias(f"{parent_prefix}_code"))
        level_df = filter_equals(nodes, "level", level).select(*columns)
        flat_df = (
            level_df if flat_df is None else lookup(flat_df, level_df, f"{prefix}_code")
        )
    return flat_df


def ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure: each ``code``, ``ancestor`` and their shortest ``distance``.

    ``edges`` has the columns ``code`` and ``parent``. Multiple parents and cycles are allowed.
    Each iteration doubles the search depth by extending shortest paths of exactly ``depth`` edges
    with the paths found so far, so a depth of one million takes 20 iterations.
    """
    candidates = drop_null_rows(edges, ["code", "parent"]).select(
        "code", col("parent").alias("ancestor"), lit(1).alias("distance")
    )
    depth = 1
    while True:
        shortest = candidates.groupBy("code", "ancestor").agg(
            F.min("distance").alias("distance")
        )
        paths, max_distance = stage_and_observe(
            shortest, "ancestors", F.max("distance")
        )
        if max_distance != depth:
            return paths
        frontier = filter_equals(paths, "distance", depth).selectExpr(
            "code", "ancestor AS via"
        )
        outgoing_paths = paths.withColumnRenamed("code", "via")
        extended_paths = join_skewed(frontier, outgoing_paths, ["via"], "inner").select(
            "code", "ancestor", (col("distance") + depth).alias("distance")
        )
        candidates = paths.unionByName(extended_paths)
        depth *= 2
