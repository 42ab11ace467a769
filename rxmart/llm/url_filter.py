"""Allowlist and blocklist filtering of pages by their URLs and URL aliases."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    substr,
    when,
)

from rxmart.llm.aliases import alias_components, page_key, url_host, url_path
from rxmart.operators.joins import join_skewed, join_summary
from rxmart.scratch import stage


class Rule(NamedTuple):
    """An allow or block ``verdict`` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build a DataFrame from a short list of rules. Large rule sets can be read from a table."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(inline(typed_rows))


def filter_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Label each ``(page_id, url)`` row as allowed or blocked, using only built-in Spark functions.

    ``rules`` has the columns of ``Rule``. ``aliases`` has ``url`` and ``target``, from crawler
    redirects or from ``extract_aliases``; neither URL has to appear in ``pages``.

    A page's ``rule`` is the longest one matching its ``host`` and ``path``, with allow winning
    ties, and determines the ``verdict``. A page with no matching rule is blocked if any URL in its
    connected component of aliases is, and ``blocked_alias`` is the first such URL in sort order. An
    allow rule therefore exempts the pages it matches but not their aliases, so a page cannot bypass
    a block by pointing to an allowed site.

    All rows are returned, including duplicates. A URL that is null or lacks ``://`` has an empty
    host and path and is allowed. Aliases with such a URL and rules containing a null are ignored.
    """
    rules = rules.select("verdict", "host", "path").dropna()
    components = alias_components(aliases)
    members = _with_matching_rule(components.withColumnRenamed("node", "url"), rules)
    blocked = members.where("verdict = 'block'").groupBy("leader")
    blocked = blocked.agg(
        substr(F.min("url"), lit(len("://") + 1)).alias("blocked_alias")
    )
    blocked_nodes = stage(
        join_summary(components, blocked, ["leader"]).drop("leader"), "blocked"
    )

    with_rules = _with_matching_rule(pages.select("page_id", "url"), rules).withColumn(
        "node", page_key("url")
    )
    blocked_alias = when(col("verdict").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "verdict", when(blocked_alias.isNull(), "allow").otherwise("block")
    )
    verdict_cols = verdict.alias("verdict"), blocked_alias.alias("blocked_alias")
    joined = join_skewed(with_rules, blocked_nodes, ["node"])
    return joined.select("page_id", "host", "path", "rule", *verdict_cols)


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the best-matching ``rule`` and ``verdict``.

    Each distinct host and path is expanded to its domain suffixes, with one path prefix per prefix
    length in that domain's rules. The lookups are equi-joins, so the cost does not grow with the
    number of rules, even for a single domain.
    """
    df = df.withColumns({"host": url_host("url"), "path": url_path("url")})
    rules = rules.select(
        url_host(concat(lit("://"), "host")).alias("domain"),
        col("path").alias("start"),
        "verdict",
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("start")).alias("lengths")
    )
    depths = sequence(lit(1), size(split("host", r"\.")))
    domains = (
        stage(df.select("host", "path").distinct(), "addresses")
        .withColumn("depth", explode(depths))
        .selectExpr("host", "path", "substring_index(host, '.', -depth) AS domain")
    )
    prefixes = (
        join_skewed(domains, stage(prefix_lengths, "rules"), ["domain"], "inner")
        .withColumn("length", explode("lengths"))
        .selectExpr("host", "path", "domain", "left(path, length) AS start")
    )
    rule = concat("domain", "start")
    precedence = struct(
        length(rule), col("verdict") == "allow", rule.alias("rule"), "verdict"
    )
    best_matches = (
        join_skewed(prefixes, rules, ["domain", "start"], "inner")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    return join_skewed(df, stage(best_matches, "winners"), ["host", "path"])
