"""Checks for sales hierarchy defects that drop or double-count sales in district results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit

from rxmart.operators.aggregation import row_count
from rxmart.operators.hierarchy import ancestors
from rxmart.operators.joins import lookup
from rxmart.silver import rules

_HEIGHT = "array_position(array({}), geo_level)".format(
    ", ".join(map(repr, rules.GEO_LEVELS))
)
_HAS_LEVEL_ABOVE = f"height < {len(rules.GEO_LEVELS)}"

# Maps each defect to the SQL predicate that matches the affected rows.
_DEFECTS = {
    "no_parent": f"{_HAS_LEVEL_ABOVE} and parent is null",
    "unknown_parent": f"{_HAS_LEVEL_ABOVE} and parent is not null and parent_heights is null",
    "wrong_level": f"{_HAS_LEVEL_ABOVE} and not array_contains(parent_heights, height + 1)",
    "childless": "height > 1 and is_used is null",
    "no_zip": "height = 1 and is_used is null",
}


def find_geography_defects(
    geography: DataFrame, zip_territories: DataFrame
) -> DataFrame:
    """Return one row per node and defect, with the number of affected rows.

    A node is ``repeated`` if it has several rows. Below the top level, a row may have
    ``no_parent``, an ``unknown_parent`` or a parent on the ``wrong_level``. A node that is not
    referenced from the level below is ``childless`` or, if it is a territory, has ``no_zip``.
    """
    nodes = geography.selectExpr(
        "geo_level", "geo_code", f"{_HEIGHT} AS height", "parent_geo_code AS parent"
    )
    parent_heights = nodes.groupBy(col("geo_code").alias("parent")).agg(
        collect_set("height").alias("parent_heights")
    )
    references = nodes.selectExpr("parent AS geo_code", "height + 1 AS height").union(
        zip_territories.selectExpr("territory_code", "1")
    )
    referenced_nodes = references.distinct().withColumn("is_used", lit(True))
    enriched = lookup(
        row_count(nodes, nodes.columns, "copies"), parent_heights, "parent"
    )
    enriched = lookup(enriched, referenced_nodes, ["geo_code", "height"])

    counts = enriched.groupBy("geo_level", "geo_code").agg(
        expr("nullif(sum(copies), 1)").alias("repeated"),
        *[
            expr(f"sum(if({predicate}, copies, 0))").alias(name)
            for name, predicate in _DEFECTS.items()
        ],
    )
    defects = counts.unpivot(["geo_level", "geo_code"], None, "defect", "row_count")
    return defects.where("row_count > 0")


def find_geography_ancestors(raw_geography: DataFrame) -> DataFrame:
    """Return all ancestors of every raw node at any depth, with the shortest distance to each.

    Levels are ignored, so the result includes those that cleaning drops. A node in a cycle is its
    own ancestor.
    """
    clean_cols = rules.GEOGRAPHY.expressions()
    edges = raw_geography.select(
        clean_cols["geo_code"].alias("code"),
        clean_cols["parent_geo_code"].alias("parent"),
    )
    return ancestors(edges).toDF("geo_code", "ancestor_code", "distance")
