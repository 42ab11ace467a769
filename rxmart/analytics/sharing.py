"""Anonymized brand sales for external sharing, aggregated to a minimum group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rxmart.functions.measures import dollars_to_double, or_zero
from rxmart.operators.aggregation import sum_by
from rxmart.operators.joins import lookup
from rxmart.operators.reshape import union_by_name
from rxmart.scratch import stage
from rxmart.silver.totals import sum_sales, join_pack_attributes, yearly
from rxmart.sources.versions import export

EXTRACT_FOLDER = "shareable_sales"

# Each generalization level drops one more of these columns, starting from the last.
_QUASI_IDENTIFIERS = ("specialty", "state", "city")
_TOTALS = yearly("trx_unit", "trx_dollar")


def shareable_sales(
    sales: DataFrame,
    products: DataFrame,
    prescribers: DataFrame,
    addresses: DataFrame,
    least_prescribers: int = 5,
) -> DataFrame:
    """Aggregate sales by brand, specialty, state and city, enforcing a minimum group size.

    Groups smaller than ``least_prescribers`` are generalized by dropping city, then state, then
    specialty; ``coarse_level`` counts the dropped columns. Groups that are still too small are
    suppressed. A prescriber's sales of a brand appear at most once, to prevent differencing attacks.
    """
    brand_sales = join_pack_attributes(sales, products, ["brand_name"])
    totals = sum_sales(brand_sales, ["prescriber_id", "brand_name"], _TOTALS).where(
        "trx_unit > 0"
    )
    enriched = lookup(
        lookup(totals, prescribers, "prescriber_id"), addresses, "prescriber_id"
    )
    groups = enriched.groupBy("brand_name", *_QUASI_IDENTIFIERS).agg(
        count("*").alias("prescriber_count"),
        *[or_zero(F.sum(name)).alias(name) for name in _TOTALS],
    )
    groups = stage(groups, "groups")

    meets_min_size = col("prescriber_count") >= least_prescribers
    released = []
    for level in range(len(_QUASI_IDENTIFIERS) + 1):
        if level:
            group_keys = ["brand_name", *_QUASI_IDENTIFIERS[:-level]]
            groups = sum_by(
                groups.where(~meets_min_size),
                group_keys,
                ["prescriber_count", *_TOTALS],
            )
        released.append(
            groups.where(meets_min_size).select(lit(level).alias("coarse_level"), "*")
        )
    return dollars_to_double(union_by_name(released, fill_missing=True))


def export_shareable_sales(groups: DataFrame, output_dir: str) -> DataFrame:
    """Write the groups as the current extract under ``output_dir``, and read them back."""
    export_path = export(groups, f"{output_dir}/{EXTRACT_FOLDER}")
    return groups.sparkSession.read.schema(groups.schema).parquet(export_path)
