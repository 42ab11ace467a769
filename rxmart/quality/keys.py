"""Referential integrity and duplicate key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rxmart.functions.measures import or_zero
from rxmart.functions.periods import MONTHS
from rxmart.operators.aggregation import row_count
from rxmart.operators.projection import drop_null_rows
from rxmart.operators.reshape import union_by_name
from rxmart.silver.conform import SALES_KEYS, conform_wide_sales, is_monthly
from rxmart.silver.totals import Total
from rxmart.sources.feeds import MONTH_COLUMN_TYPES


def find_orphans(
    relationship: str, child_keys: DataFrame, parent_keys: DataFrame, weight: int = 1
) -> DataFrame:
    """Anti-join two single-column DataFrames and return each orphan's row count times ``weight``."""
    key = "key_value"
    key_counts = row_count(drop_null_rows(child_keys.toDF(key), [key]), [key])
    unmatched = key_counts.join(parent_keys.toDF(key), key, "anti")
    return unmatched.select(
        lit(relationship).alias("link"),
        key,
        (col("row_count") * weight).alias("row_count"),
    )


def find_orphan_keys(
    sales: DataFrame,
    products: DataFrame,
    markets: DataFrame,
    prescribers: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Return orphans for all six silver foreign keys. Sales are counted at monthly grain."""
    months_per_row = 1 if is_monthly(sales) else len(MONTHS)
    sales_prescribers = sales.select("prescriber_id")
    mapped_territories = zip_territories.select("territory_code")
    relationships = [
        (
            "sales_product",
            sales.select("product_id"),
            products.select("prd_pack_id"),
            months_per_row,
        ),
        (
            "sales_prescriber",
            sales_prescribers,
            prescribers.select("prescriber_id"),
            months_per_row,
        ),
        (
            "sales_address",
            sales_prescribers,
            addresses.select("prescriber_id"),
            months_per_row,
        ),
        (
            "address_zip",
            addresses.select("zip_code"),
            zip_territories.select("zip_code"),
        ),
        ("zip_territory", mapped_territories, territories.select("territory_code")),
        (
            "product_market",
            products.select("market_code"),
            markets.select("market_code"),
        ),
    ]
    return union_by_name(find_orphans(*relationship) for relationship in relationships)


def find_duplicate_sales_keys(raw_sales: DataFrame) -> DataFrame:
    """Return the (prescriber, pack) keys that occur more than once in the sales feed.

    ``version_count`` counts a key's distinct sets of measures, and ``copied_trx_unit`` is the units
    added by exact duplicates. A 128-bit fingerprint is shuffled instead of the 108 measure
    columns. Each measure is preceded by its null flag, since the hash function skips nulls.
    """
    hash_inputs = ", ".join(f"{name} is null, {name}" for name in MONTH_COLUMN_TYPES)
    fingerprint = [
        expr(f"xxhash64({seed}, {hash_inputs})").alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    versions = (
        conform_wide_sales(raw_sales)
        .groupBy(*SALES_KEYS, *fingerprint)
        .agg(
            count("*").alias("copies"),
            or_zero(Total().aggregate(monthly=False)).alias("unit"),
        )
    )
    key_stats = versions.groupBy(*SALES_KEYS).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.sum("unit").alias("trx_unit"),
        expr("sum(unit - unit div copies)").alias("copied_trx_unit"),
    )
    return key_stats.where("row_count > 1")
