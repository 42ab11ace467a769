"""Predict a prescriber's specialty from the markets of the packs they prescribe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from rxmart.operators.aggregation import row_count
from rxmart.operators.joins import join_skewed, lookup
from rxmart.operators.ranking import top_k
from rxmart.scratch import stage
from rxmart.silver.conform import SALES_KEYS
from rxmart.silver.totals import join_pack_attributes


def predict_specialty(
    sales: DataFrame, prescribers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the known and predicted specialty of every prescriber with sales.

    The multinomial naive Bayes model is a count table applied with a join, so it scales to any
    size. A prescriber's candidates are the specialties of other prescribers who share one of their
    markets. With no candidates, the prediction falls back to the most common specialty.

    Predictions for labelled prescribers are leave-one-out: subtracting their own counts gives
    exactly the model trained on everyone else. Agreement between the two columns is therefore a
    fair estimate of how accurately missing specialties are imputed.
    """
    prescribed = join_pack_attributes(
        sales.select(*SALES_KEYS), products, optional=["market_code"]
    ).distinct()
    entry = when(col("market_code").isNotNull(), struct("market_code", "packs"))
    # Each list has one entry per market, so its length is bounded by the product master.
    per_prescriber = (
        row_count(prescribed, ["prescriber_id", "market_code"], "packs")
        .groupBy("prescriber_id")
        .agg(
            collect_list(entry).alias("markets"),
            F.sum(entry["packs"]).alias("all_packs"),
        )
    )
    profiles = lookup(per_prescriber, prescribers, "prescriber_id").selectExpr(
        "prescriber_id",
        "nullif(specialty, '') AS known_specialty",
        "markets",
        "all_packs",
    )
    profiles = stage(profiles, "profiles")

    labelled = profiles.withColumnRenamed("known_specialty", "specialty").dropna(
        subset="specialty"
    )
    specialties = labelled.groupBy("specialty").agg(
        F.count("*").alias("members"), F.sum("all_packs").alias("all_tallies")
    )
    specialties = stage(specialties, "specialties")
    predicted = coalesce("likeliest", _leave_one_out_mode(specialties))
    return lookup(
        profiles, _predict_most_likely(profiles, labelled, specialties), "prescriber_id"
    ).select("prescriber_id", "known_specialty", predicted.alias("predicted_specialty"))


def _predict_most_likely(
    profiles: DataFrame, labelled: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Return the highest-scoring specialty for each prescriber.

    With Laplace smoothing, unseen (specialty, market) pairs add log(1) = 0 and can be skipped.
    """
    n_markets = profiles.select(explode("markets.market_code")).distinct().count()
    grouped = labelled.select("specialty", inline("markets")).groupBy(
        "specialty", "market_code"
    )
    model = stage(
        grouped.agg(F.sum("packs").alias("tally")).join(specialties, "specialty"),
        "model",
    )

    entries = (
        profiles.repartition("prescriber_id")
        .select("*", inline("markets"))
        .drop("markets")
    )
    is_own_label = col("specialty").eqNullSafe(col("known_specialty")).cast("int")
    leave_one_out_counts = {
        "tally": col("tally") - is_own_label * col("packs"),
        "all_tallies": col("all_tallies") - is_own_label * col("all_packs"),
        "members": col("members") - is_own_label,
    }
    feature_term = F.sum((col("packs") * log1p("tally")).cast("decimal(18, 6)"))
    class_term = F.max(
        log("members") - col("all_packs") * log(col("all_tallies") + n_markets)
    )
    return (
        join_skewed(entries, model, ["market_code"], "inner")
        .withColumns(leave_one_out_counts)
        .where("tally > 0")
        .groupBy("prescriber_id", "specialty")
        .agg((feature_term + class_term).alias("score"))
        .groupBy("prescriber_id")
        .agg(expr("min(struct(-score, specialty)).specialty").alias("likeliest"))
    )


def _leave_one_out_mode(specialties: DataFrame) -> Column:
    """Return the most common specialty, excluding the prescriber's own label.

    Removing one label can only promote the runner-up, so only the top two are collected.
    """
    top_two = top_k(specialties, [desc("members"), "specialty"], 2).collect()
    counts = {row["specialty"]: row["members"] for row in top_two}

    def get_mode(held_out: str | None) -> Column:
        adjusted = [
            (-(count - (name == held_out)), name) for name, count in counts.items()
        ]
        return lit(
            min((pair for pair in adjusted if pair[0]), default=(0, None))[1]
        ).cast("string")

    mode = next(iter(counts), None)
    return when(col("known_specialty") == mode, get_mode(mode)).otherwise(
        get_mode(None)
    )
