"""Fuzzy matching of duplicate prescriber ids, which split one person's sales in the rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit

from rxmart.operators.aggregation import row_count
from rxmart.operators.joins import join_skewed, join_summary
from rxmart.operators.skew import rows_per_task, shuffle_partitions
from rxmart.scratch import materialize, stage
from rxmart.silver.routes import prescriber_zips

_BLOCKING_KEYS = ("zip_code", "first_name")
_NAME_PAIR_KEYS = (*_BLOCKING_KEYS, "last_name_a", "last_name_b")

# Hash the blocking keys with the last name's prefix and suffix, for every split that skips zero or
# one character. Two different names share a split if and only if their edit distance is 1.
_EDIT_SIGNATURES_SQL = f"""
    transform(
        sequence(0, 2 * length(last_name)),
        i -> xxhash64(
            {", ".join(_BLOCKING_KEYS)}, left(last_name, int(i / 2)), substr(last_name, int((i + 3) / 2))
        )
    )
"""


def find_probable_duplicate_prescribers(
    prescribers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return id pairs with the same ZIP code and first name, and last names within one edit.

    Avoids an all-pairs comparison within each block. Distinct last names are matched by an
    equi-join that finds only names one edit apart, so the cost scales with the result size.
    """
    candidates = _find_duplicate_candidates(prescribers, addresses)
    pairs = _expand_to_id_pairs(_find_similar_name_pairs(candidates), candidates)
    is_unique_pair = "last_name_a != last_name_b or id_a < id_b"
    return pairs.where(is_unique_pair).selectExpr(
        "least(id_a, id_b) AS prescriber_id_a",
        "greatest(id_a, id_b) AS prescriber_id_b",
        "zip_code",
        "int(last_name_a != last_name_b) AS edit_distance",
    )


def build_duplicate_edges(prescribers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return sparse edges ``(a, b)`` with the same connected components as all duplicate pairs.

    Ids with the same name in a block link to their minimum id. Only those ids link across names.
    """
    candidates = _find_duplicate_candidates(prescribers, addresses)
    min_ids = candidates.groupBy(*_BLOCKING_KEYS, "last_name").agg(
        F.min("prescriber_id").alias("b")
    )
    exact_matches = join_summary(candidates, min_ids, [*_BLOCKING_KEYS, "last_name"])
    fuzzy_matches = _find_similar_name_pairs(candidates).select("first_a", "first_b")
    return exact_matches.selectExpr("prescriber_id AS a", "b").union(fuzzy_matches)


def _find_duplicate_candidates(
    prescribers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return prescribers with non-empty names who share a ZIP code and first name with another."""
    with_names = prescribers.where("first_name != '' and last_name != ''")
    with_zips = with_names.join(prescriber_zips(addresses), "prescriber_id")
    records = materialize(
        with_zips.select("prescriber_id", *_BLOCKING_KEYS, "last_name")
    )
    shared_blocks = (
        row_count(records, _BLOCKING_KEYS)
        .where("row_count > 1")
        .select(*_BLOCKING_KEYS)
    )
    return stage(
        join_skewed(records, shared_blocks, _BLOCKING_KEYS, "left_semi"), "suspects"
    )


def _find_similar_name_pairs(candidates: DataFrame) -> DataFrame:
    """Return each block's last name pairs within one edit. ``pair_count`` counts their id pairs."""
    names = candidates.groupBy(*_BLOCKING_KEYS, "last_name").agg(
        count("*").alias("bearers"), F.min("prescriber_id").alias("name_id")
    )
    # The signature join shuffles only a hash and an id, regardless of name length. It must not be a
    # broadcast join, since Spark's size estimate ignores that each name explodes into many rows.
    signatures = names.selectExpr("name_id", f"explode({_EDIT_SIGNATURES_SQL})").hint(
        "merge"
    )
    pairs = signatures.toDF("id_a", "gap").join(signatures.toDF("id_b", "gap"), "gap")
    pairs = pairs.where("id_a < id_b").drop("gap").distinct()
    for side in "ab":
        details = names.selectExpr(f"name_id AS id_{side}", f"struct(*) AS {side}")
        pairs = pairs.join(details, f"id_{side}")

    same_block = " and ".join(f"a.{column} = b.{column}" for column in _BLOCKING_KEYS)
    confirmed = pairs.where(
        f"{same_block} and levenshtein(a.last_name, b.last_name, 1) = 1"
    )
    fuzzy_matches = confirmed.selectExpr(
        *[f"a.{column}" for column in _BLOCKING_KEYS],
        "a.last_name AS last_name_a",
        "b.last_name AS last_name_b",
        "a.bearers * b.bearers AS pair_count",
        "id_a AS first_a",
        "id_b AS first_b",
    )
    exact_matches = names.where("bearers > 1")
    self_pair_exprs = [
        "last_name",
        "last_name",
        "bearers * bearers",
        "name_id",
        "name_id",
    ]
    return fuzzy_matches.union(
        exact_matches.selectExpr(*_BLOCKING_KEYS, *self_pair_exprs)
    )


def _expand_to_id_pairs(name_pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Expand name pairs into id pairs, salting the join for frequent names to limit skew."""
    spark = candidates.sparkSession
    num_partitions = shuffle_partitions(spark)
    num_salts = least(
        ceil(col("pair_count") / rows_per_task(spark)), lit(num_partitions)
    )
    name_pairs = stage(name_pairs.withColumn("tiles", num_salts), "names")

    def salt_join_side(side: str, salt_expr: str) -> DataFrame:
        name_col = f"last_name_{side}"
        renamed = candidates.withColumnsRenamed(
            {"prescriber_id": f"id_{side}", "last_name": name_col}
        )
        paired = join_skewed(renamed, name_pairs, [*_BLOCKING_KEYS, name_col], "inner")
        salted = paired.selectExpr(
            *_NAME_PAIR_KEYS, f"id_{side}", f"{salt_expr} AS tile"
        )
        return salted.repartition(num_partitions, *_NAME_PAIR_KEYS, "tile")

    salted_side = salt_join_side("a", "pmod(xxhash64(id_a), tiles)")
    replicated_side = salt_join_side("b", "explode(sequence(0, tiles - 1))")
    return salted_side.join(replicated_side, [*_NAME_PAIR_KEYS, "tile"])
