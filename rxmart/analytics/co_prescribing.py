"""Co-prescribing analysis: brands that have prescribers in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, sort_array

from rxmart.functions.periods import MONTHS
from rxmart.operators.cooccurrence import cooccurrence_counts
from rxmart.scratch import stage, stage_and_observe
from rxmart.silver.totals import Total, sum_sales, join_pack_attributes


def get_prescribed_brands(
    sales: DataFrame, products: DataFrame, months: tuple[int, ...] = MONTHS
) -> DataFrame:
    """Collect each prescriber's brands with positive total units in ``months`` into ``brands``.

    The array is collected after aggregation, so its size is bounded by the number of brands in the
    product master.
    """
    brand_units = sum_sales(
        join_pack_attributes(sales, products, ["brand_name"]),
        ["prescriber_id", "brand_name"],
        {"unit": Total(months=months)},
    )
    by_prescriber = brand_units.where("unit > 0").groupBy("prescriber_id")
    return by_prescriber.agg(sort_array(collect_list("brand_name")).alias("brands"))


def brand_co_prescribing(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count shared writers for each pair of brands that has any.

    ``lift`` is the ratio of that count to the count expected if the brands were independent.
    """
    writer_brands = get_prescribed_brands(sales, products).select("brands")
    writer_brands, total_writers = stage_and_observe(
        writer_brands, "writers", count("*")
    )
    pair_counts = stage(cooccurrence_counts(writer_brands, "brands"), "brand-pairs")

    brand_counts = pair_counts.where("item_a = item_b").drop("item_b")
    pairs = (
        pair_counts.toDF("brand_a", "brand_b", "both_count")
        .where("brand_a != brand_b")
        .join(brand_counts.toDF("brand_a", "a_count"), "brand_a")
        .join(brand_counts.toDF("brand_b", "b_count"), "brand_b")
    )
    lift_sql = (
        f"double(both_count) * {total_writers} / (double(a_count) * b_count) AS lift"
    )
    return pairs.selectExpr(
        "brand_a", "brand_b", "both_count", "a_count", "b_count", lift_sql
    )
