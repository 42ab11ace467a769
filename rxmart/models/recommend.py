"""Recommend new brands to each prescriber using item-based collaborative filtering.

The weight from brand A to brand B measures how much more often A's prescribers prescribe B than
prescribers overall do. Weights are stored as a table with one row per positively associated pair
and summed to give a prescriber's scores. All brands are used, and nothing is collected to the
driver.

The score matrix has roughly prescribers x brands entries, so it is never materialized as rows. Each
prescriber block is cogrouped with the weights for a tile of brands, and the task emits only the top
few candidates per prescriber.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    transform,
)

from rxmart.analytics.co_prescribing import get_prescribed_brands
from rxmart.functions.periods import MONTHS
from rxmart.models.series import FORECAST_ORIGIN
from rxmart.operators.aggregation import row_count, sum_by
from rxmart.operators.cooccurrence import cooccurrence_counts
from rxmart.operators.joins import join_skewed
from rxmart.operators.ordered import number_rows
from rxmart.operators.ranking import top_n_per_group
from rxmart.operators.skew import rows_per_task
from rxmart.scratch import stage, stage_and_observe

# Fixed-point scale for the weights, so that their sums don't depend on row order.
_SCORE_UNIT = 1e-12

# Pseudocount added to each brand's prescriber count to down-weight chance co-occurrences.
_SHRINKAGE = 20

# Popularity (a brand's share of all prescribers) ranks candidates that have no other evidence.
_POPULARITY_WEIGHT = 0.001

# Maximum brands per tile, and maximum prescribers or signals that a task sums at once.
_TILE_SIZE = 512


def recommend_brands(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Return each prescriber's top ``n`` brands that only others prescribed in months 1 to 9.

    Ties are broken by brand name. Among brands with no association to the prescriber's own, only
    the ``n`` most popular can reach the top ``n``, so only those are scored.
    """
    prescribed = get_prescribed_brands(sales, products, MONTHS[:FORECAST_ORIGIN])
    writers, n_writers = stage_and_observe(prescribed, "writers", count("*"))
    pairs = writers.select("prescriber_id", explode("brands").alias("brand_name"))
    brands = row_count(pairs, ["brand_name"], "writers")
    brands = stage(
        number_rows(brands, [-col("writers"), "brand_name"], "brand"), "brands"
    )

    # Brand IDs follow descending popularity. Signal -1 - b makes brand b a zero-weight candidate.
    brand_ids = collect_list("brand")
    popular = F.slice(
        array_except(sequence(lit(0), size(brand_ids) + n), brand_ids), 1, n
    )
    signals = (
        join_skewed(pairs, brands, ["brand_name"], "inner")
        .groupBy("prescriber_id")
        .agg(
            concat(brand_ids, transform(popular, lambda brand: -1 - brand)).alias(
                "signals"
            )
        )
    )
    signals = stage(signals, "signals")
    signals = signals.select("prescriber_id", explode("signals").alias("signal"))

    scores = _top_n_per_tile(
        signals, _compute_signal_weights(writers, brands, max(n_writers, 1)), n
    )
    order = [desc("score"), "brand_name"]
    ranked = top_n_per_group(scores, ["prescriber_id"], order, n, "brand_rank")
    return ranked.select("prescriber_id", "brand_rank", "brand_name", "score")


def _compute_signal_weights(
    writers: DataFrame, brands: DataFrame, n_writers: int
) -> DataFrame:
    """Compute the ``weight`` of each (signal, brand) pair and the brand's ``baseline`` score."""
    counts = cooccurrence_counts(writers, "brands").where("item_a != item_b")
    symmetric_counts = counts.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (signal_name, brand_name)",
        "baskets",
    )
    signal_brands = brands.selectExpr(
        "brand_name signal_name", "brand signal", "writers signal_writers"
    )
    expected_count = col("signal_writers") / n_writers * col("writers")
    weight = (col("baskets") - expected_count) / (col("signal_writers") + _SHRINKAGE)
    learned = symmetric_counts.join(signal_brands, "signal_name").join(
        brands, "brand_name"
    )
    learned = learned.select(*brands.columns, "signal", weight.alias("weight")).where(
        "weight > 0"
    )
    zero_weights = brands.selectExpr(
        "*", "explode(array(brand, -1 - brand)) AS signal", "0d AS weight"
    )

    score_terms = {
        "weight": col("weight"),
        "baseline": _POPULARITY_WEIGHT * col("writers") / n_writers,
    }
    fixed_point = {
        name: (term / _SCORE_UNIT).cast("long") for name, term in score_terms.items()
    }
    return learned.unionByName(zero_weights).withColumns(fixed_point).drop("writers")


def _top_n_per_tile(signals: DataFrame, weights: DataFrame, n: int) -> DataFrame:
    """Return each prescriber's top ``n`` candidates in every brand tile matched by their signals.

    A tile holds at most about ``spark.rxmart.rowsPerTask`` weights, and a block as many signals, so
    replicating a tile to each of its blocks shuffles no more data than the signals do.
    """
    limit = rows_per_task(signals.sparkSession)
    n_tiles_expr = expr(
        f"greatest(count(*) div {limit}, max(brand) div {_TILE_SIZE}) + 1"
    )
    weights, n_tiles = stage_and_observe(weights, "weights", n_tiles_expr)
    weights = weights.withColumn("tile", col("brand") % n_tiles)

    tile_map = weights.select("signal", "tile").distinct()
    load = sum_by(
        row_count(signals, ["signal"]).join(tile_map, "signal"), ["tile"], ["row_count"]
    )
    blocks = stage(
        load.selectExpr("tile", f"ceil(row_count / {limit}) AS blocks"), "blocks"
    )
    routes = stage(tile_map.join(blocks, "tile"), "routes")

    salted = join_skewed(signals, routes, ["signal"], "inner").selectExpr(
        *signals.columns, "tile", "pmod(xxhash64(prescriber_id), blocks) AS block"
    )
    replicated = weights.join(blocks, "tile").selectExpr(
        *weights.columns, "explode(sequence(0L, blocks - 1)) AS block"
    )
    grouped = salted.groupBy("tile", "block").cogroup(
        replicated.groupBy("tile", "block")
    )
    return grouped.applyInArrow(
        lambda block, tile: _score_block(block, tile, n),
        "prescriber_id string, brand_name string, score double",
    )


def _score_block(signals: pa.Table, weights: pa.Table, n: int) -> pa.Table:
    """Sum one tile's weights over one block's signals and return each prescriber's top ``n``."""
    signals = signals.sort_by("prescriber_id")
    weights = weights.sort_by("signal")
    ids = signals["prescriber_id"].unique()
    names = weights["brand_name"].unique().sort()
    row_idx = pc.index_in(signals["prescriber_id"], ids).to_numpy()
    column_idx = pc.index_in(weights["brand_name"], names).to_numpy()
    signal = weights["signal"].to_numpy()
    weight = weights["weight"].to_numpy()
    is_self_pair = signal == weights["brand"].to_numpy()
    baseline = np.zeros(len(names), np.int64)
    baseline[column_idx] = weights["baseline"].to_numpy()
    starts = signal.searchsorted(signals["signal"].to_numpy())
    counts = signal.searchsorted(signals["signal"].to_numpy(), "right") - starts

    top_shape = len(ids), min(n, len(names))
    top_brands = np.empty(top_shape, np.int32)
    top_scores = np.empty(top_shape)
    for offset in range(0, len(ids), _TILE_SIZE):
        rows = np.arange(min(_TILE_SIZE, len(ids) - offset))
        sums = np.tile(baseline, len(rows))
        is_candidate, is_prescribed = np.zeros((2, len(sums)), bool)
        low, high = row_idx.searchsorted(
            np.array([offset, offset + _TILE_SIZE], row_idx.dtype)
        )
        for chunk in (
            slice(i, min(i + _TILE_SIZE, high)) for i in range(low, high, _TILE_SIZE)
        ):
            sizes = counts[chunk]
            idx = np.arange(sizes.sum()) + np.repeat(
                starts[chunk] + sizes - sizes.cumsum(), sizes
            )
            flat_idx = (
                np.repeat(row_idx[chunk] - offset, sizes) * len(names) + column_idx[idx]
            )
            np.add.at(sums, flat_idx, weight[idx])
            is_candidate[flat_idx] = is_prescribed[flat_idx[is_self_pair[idx]]] = True
        scores = np.where(is_candidate & ~is_prescribed, sums * _SCORE_UNIT, -np.inf)
        scores = scores.reshape(len(rows), len(names))
        for rank in range(top_shape[1]):
            # Columns are sorted by brand name, so argmax breaks ties by name.
            top_brands[offset + rows, rank] = columns = scores.argmax(axis=1)
            top_scores[offset + rows, rank] = scores[rows, columns]
            scores[rows, columns] = -np.inf

    valid_idx = np.nonzero(np.isfinite(top_scores))
    arrays = [
        ids.take(valid_idx[0]),
        names.take(top_brands[valid_idx]),
        top_scores[valid_idx],
    ]
    return pa.table(arrays, ["prescriber_id", "brand_name", "score"])
