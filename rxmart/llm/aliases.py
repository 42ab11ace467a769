"""Group URL aliases by redirects and canonical links, using only Spark's built-in functions.

Connected components are found by graph contraction: each node picks as its leader the node with the
lowest hash among itself and its neighbours, and the edges between leaders form the next, smaller
graph. This takes a logarithmic number of iterations for chains of any length, and never collects a
node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from rxmart.functions.text import ColumnOrName
from rxmart.operators.joins import join_skewed
from rxmart.scratch import stage, stage_and_observe

# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid|msclkid)=[^&]*&?"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_ALIAS_TAG_PATTERN = (
    r"""(?i)<link\b[^<>]*\srel\s*=\s*["']?canonical\b[^<>]*>"""
    r"""|<meta\b[^<>]*\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
)
_TAG_TARGET_PATTERN = r"""(?i)[\s;,](?:href|url)\s*=\s*["']?\s*([^\s"'>]+)"""

_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, lower-casing only A-Z; empty if there is no host.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, if any.
    """
    host = translate(
        regexp_extract(url, _URL_PARTS_PATTERN, 1), _LETTERS.upper(), _LETTERS
    )
    return coalesce(host, lit(""))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, without the query string or fragment; empty if there is no host."""
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit(""))


def page_key(url: ColumnOrName) -> Column:
    """Normalize a URL by dropping its scheme, tracking parameters and fragment; null if no host."""
    query = regexp_replace(
        regexp_extract(url, _URL_PARTS_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
    )
    path = regexp_replace(url_path(url), r"\A\z", "/")
    key = concat(lit("://"), url_host(url), path, regexp_replace(query, r"[?&]\z", ""))
    return when(url_host(url) != "", key)


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html``, as ``url`` and ``target``.

    Relative targets are resolved against the page's ``url``. Comments and scripts are ignored.
    """
    tags = regexp_extract_all(
        regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, ""),
        lit(_ALIAS_TAG_PATTERN),
        0,
    )
    raw_target = replace(
        regexp_extract("tag", _TAG_TARGET_PATTERN, 1), lit("&amp;"), lit("&")
    )
    return (
        pages.select("url", explode(tags).alias("tag"))
        .select("url", raw_target.alias("target"))
        .where("target != ''")
        .select("url", _resolve_url(col("url"), col("target")).alias("target"))
    )


def _resolve_url(base: Column, target: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    scheme = concat(substring_index(base, "://", 1), lit(":"))
    origin = concat(scheme, lit("//"), url_host(base))
    base_segments = split(regexp_replace(url_path(base), r"/[^/]*\z", ""), "/")
    resolved_path = array_join(
        aggregate(
            split(target, "/"), base_segments.cast("array<string>"), apply_segment
        ),
        "/",
    )
    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(scheme, target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.rlike("^[?#]"), concat(origin, url_path(base), target))
        .otherwise(concat(origin, resolved_path))
    )


def alias_components(aliases: DataFrame) -> DataFrame:
    """Find the connected components of the graph of ``url``-``target`` links.

    Returns each linked page key as ``node``, with its component's representative as ``leader``.
    """
    edges = aliases.select(page_key("url").alias("a"), page_key("target").alias("b"))
    levels = []
    while True:
        edges = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, edge_count = stage_and_observe(edges.distinct(), "links", count("*"))
        if not edge_count:
            break
        # Two passes with the same seed collapse a star; reseeding then avoids a bad hash order.
        leaders = stage(_min_neighbours(edges, seed=len(levels) // 2), "leaders")
        levels.append(leaders)
        edges = _relabel_nodes(
            stage(_relabel_nodes(edges, "a", leaders), "links"), "b", leaders
        )

    components = levels.pop() if levels else edges.toDF("node", "leader")
    for leaders in reversed(levels):
        components = stage(_relabel_nodes(leaders, "leader", components), "leaders")
    return components


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed = [
        struct(xxhash64(lit(seed), side), col(side).alias("node")) for side in "ab"
    ]
    nodes = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed).alias("least")
    )
    return nodes.groupBy("node").agg(F.min("least")["node"].alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = join_skewed(df, leaders.toDF(column, "next"), [column])
    return joined.withColumn(column, coalesce("next", column)).select(df.columns)
