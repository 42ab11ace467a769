"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rxmart.functions.measures import row_sum_sql
from rxmart.functions.periods import QUARTERS
from rxmart.operators.joins import lookup
from rxmart.silver.conform import is_monthly
from rxmart.silver.routes import prescriber_zips
from rxmart.silver.rules import GEO_LEVELS
from rxmart.silver.totals import PositiveTotal, sum_sales, join_pack_attributes, yearly
from rxmart.sources.database import Database

REACH_TABLE = "territory_reach_sketches"

# 2^13 HyperLogLog registers: about 8 kB per sketch, for a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13


def _prescriber_sketch(condition: Column) -> Column:
    """Aggregate the prescriber ids of rows matching ``condition`` into an HLL sketch."""
    # Hash the id first because the sketch ignores empty strings.
    return hll_sketch_agg(when(condition, xxhash64("prescriber_id")), _HLL_LG_CONFIG_K)


def approx_brand_writers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum positive units and estimate distinct writers by brand, per quarter and for the year.

    A single pass builds one sketch per brand and quarter. The yearly sketch is their union.
    """
    monthly = is_monthly(sales)
    measures = {
        quarter: PositiveTotal(months=months) for quarter, months in QUARTERS.items()
    }
    per_brand = (
        join_pack_attributes(sales, products, ["brand_name"])
        .groupBy("brand_name")
        .agg(
            *[
                measure.aggregate(monthly).alias(quarter)
                for quarter, measure in measures.items()
            ],
            *[
                _prescriber_sketch(measure.counts_row(monthly)).alias(
                    f"writers_{quarter}"
                )
                for quarter, measure in measures.items()
            ],
        )
    )
    quarters_by_period = {name: [name] for name in QUARTERS} | {"YEAR": list(QUARTERS)}
    period_structs = [
        struct(
            lit(period).alias("period"),
            expr(row_sum_sql(quarters)).alias("trx_unit"),
            hll_sketch_estimate(
                reduce(hll_union, [f"writers_{quarter}" for quarter in quarters])
            ).alias("approx_writers"),
        )
        for period, quarters in quarters_by_period.items()
    ]
    return per_brand.select("brand_name", inline(array(*period_structs))).where(
        "trx_unit > 0"
    )


def store_territory_reach(
    sales: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    database: Database,
) -> DataFrame:
    """Store an HLL sketch of each territory's active prescribers (positive units in any month)."""
    is_active = PositiveTotal().counts_row(is_monthly(sales))
    active_prescribers = sales.where(is_active).select("prescriber_id").distinct()
    with_zips = active_prescribers.join(prescriber_zips(addresses), "prescriber_id")
    per_zip = with_zips.groupBy("zip_code").agg(
        _prescriber_sketch(lit(True)).alias("sketch")
    )
    sketches = (
        per_zip.join(zip_territories, "zip_code")
        .groupBy("territory_code")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    return database.store(
        sketches, REACH_TABLE, "A sketch of each territory's active prescribers"
    )


def approx_geography_reach(sketches: DataFrame, territories: DataFrame) -> DataFrame:
    """Estimate active prescribers for every hierarchy node by merging the territory sketches.

    A prescriber in multiple territories counts once per node.
    """
    stack_args = ", ".join(
        f"'{level}', {prefix}_code" for level, prefix in GEO_LEVELS.items()
    )
    territory_nodes = territories.selectExpr(
        "territory_code",
        f"stack({len(GEO_LEVELS)}, {stack_args}) AS (geo_level, geo_code)",
    )
    node_sketches = (
        territory_nodes.where("geo_code is not null")
        .distinct()
        .join(sketches, "territory_code")
    )
    return node_sketches.groupBy("geo_level", "geo_code").agg(
        count("*").alias("territory_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_prescribers"),
    )


def approx_prescriber_quantiles(
    sales: DataFrame,
    prescribers: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of yearly dollars per prescriber in each specialty.

    The rank error is at most 0.1%.
    """
    totals = sum_sales(sales, ["prescriber_id"], yearly("trx_dollar"))
    with_profiles = lookup(
        totals.where("trx_dollar is not null"), prescribers, "prescriber_id"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = with_profiles.groupBy("specialty").agg(
        count("*").alias("prescriber_count"),
        percentile_approx(col("trx_dollar").cast("double"), fractions, 1000).alias(
            "dollars"
        ),
    )
    return summaries.select("*", posexplode("dollars")).select(
        "specialty",
        get(lit(list(percentiles)), "pos").alias("percentile"),
        "prescriber_count",
        col("col").alias("approx_dollar"),
    )
