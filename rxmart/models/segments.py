"""Cluster prescribers by market mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from rxmart.operators.joins import join_skewed
from rxmart.operators.ordered import number_rows
from rxmart.scratch import stage, stage_and_observe
from rxmart.silver.totals import Total, sum_sales, join_pack_attributes


def prescriber_segments(
    sales: DataFrame, products: DataFrame, n_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each prescriber's k-means ``segment`` and their ``distance`` to its centroid.

    The feature vector is the market mix: each market's share of the prescriber's units, over
    markets with positive units. It is sparse, so its storage is independent of the market count.
    """
    markets = number_rows(
        products.select("market_code").dropna().distinct(), ["market_code"], "place"
    )
    markets, n_markets = stage_and_observe(markets, "markets", count("*"))
    market_sales = join_pack_attributes(sales, products, ["market_code"])
    units = sum_sales(market_sales, ["prescriber_id", "market_code"], {"unit": Total()})
    indexed = join_skewed(
        stage(units.where("unit > 0"), "units"), markets, ["market_code"], "inner"
    )
    profiles = indexed.groupBy("prescriber_id").agg(
        F.sum("unit").alias("trx_unit"),
        sort_array(collect_list(struct("place", "unit"))).alias("units"),
    )
    mixes = profiles.selectExpr(
        "prescriber_id",
        "trx_unit",
        "cast(units.place AS array<int>) AS places",
        "transform(units.unit, unit -> unit / trx_unit) AS shares",
    )
    mixes = stage(
        mixes.withColumn("mix", _sparse_vector(n_markets, "places", "shares")), "mixes"
    )
    if mixes.isEmpty():
        return mixes.selectExpr(
            "prescriber_id", "trx_unit", "0 AS segment", "0d AS distance"
        )

    estimator = KMeans(
        featuresCol="mix",
        predictionCol="segment",
        k=n_segments,
        seed=seed,
        maxIter=100,
        tol=2e-3,
    )
    assigned = estimator.fit(mixes).transform(mixes)

    mean = vector_to_array(Summarizer.mean(col("mix"))).alias("mean")
    means = assigned.groupBy("segment").agg(mean)
    means = means.withColumn(
        "squares", expr("aggregate(mean, 0d, (sum, m) -> sum + m * m)")
    )
    diffs = "zip_with(places, shares, (p, share) -> share - mean[p])"
    active_sq_dist = f"aggregate({diffs}, 0d, (sum, gap) -> sum + gap * gap)"
    inactive_sq_dist = (
        "squares - aggregate(places, 0d, (sum, p) -> sum + mean[p] * mean[p])"
    )
    distance = f"sqrt({active_sq_dist} + greatest({inactive_sq_dist}, 0)) AS distance"
    # ``means`` has one row per segment, the same size as the centroids k-means already broadcasts.
    return assigned.join(broadcast(means), "segment").selectExpr(
        "prescriber_id", "trx_unit", "segment", distance
    )


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector column via JSON, since Spark has no function to construct one."""
    struct_sql = (
        f"struct(0 AS type, {size} AS size, {indices} AS indices, {values} AS values)"
    )
    vector_json = expr(f"to_json(struct({struct_sql} AS vector))")
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
