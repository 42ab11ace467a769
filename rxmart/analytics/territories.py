"""Territory sales analytics based only on the ZIP mapping, without the territory hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, substring

from rxmart.functions.measures import unrounded_percent
from rxmart.operators.aggregation import row_count, sum_by
from rxmart.operators.components import assign_group_ids, with_group_totals
from rxmart.operators.joins import lookup
from rxmart.operators.projection import filter_equals
from rxmart.operators.ranking import top_n_per_group
from rxmart.scratch import materialize
from rxmart.silver.routes import prescriber_zips, zip_totals
from rxmart.silver.totals import (
    Total,
    sum_sales,
    sum_sales_across_prescribers,
    join_pack_attributes,
    yearly,
)

_POSTAL_AREA_DIGITS = 3


def with_territory_count(zip_territories: DataFrame) -> DataFrame:
    """Add ``sharers``, the number of territories that each ZIP code maps to."""
    return zip_territories.join(
        row_count(zip_territories, ["zip_code"], "sharers"), "zip_code"
    )


def territory_sales_allocated(
    sales: DataFrame, addresses: DataFrame, zip_territories: DataFrame
) -> DataFrame:
    """Allocate sales to territories so that the territory totals add up to overall sales.

    Sales in a shared ZIP code are split evenly, and unmapped sales get a null territory code.
    """
    totals = yearly("trx_unit", "trx_dollar")
    per_zip = zip_totals(sales, addresses, totals, "left")
    mapped = lookup(per_zip, with_territory_count(zip_territories), "zip_code").fillna(
        1, ["sharers"]
    )
    subtotals = sum_by(
        mapped, ["territory_code", "sharers"], ["prescriber_count", *totals]
    ).fillna(0)

    def sum_allocations(name: str) -> Column:
        """Sum a territory's few allocations in sorted order, so the result is deterministic."""
        allocations = f"sort_array(collect_list(double({name}) / sharers))"
        return expr(
            f"aggregate({allocations}, 0d, (total, portion) -> total + portion) AS {name}"
        )

    return subtotals.groupBy("territory_code").agg(
        F.sum("prescriber_count").alias("prescriber_count"),
        *map(sum_allocations, totals),
    )


def _with_is_own_flag(products: DataFrame, manufacturer: str) -> DataFrame:
    return products.withColumn("is_own", col("prod_mnf").eqNullSafe(manufacturer))


def territory_market_share(
    sales: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    manufacturer: str,
) -> DataFrame:
    """Compute a manufacturer's unit share of each market, per territory and overall.

    The overall share counts every sale once, whether or not it has a territory.
    """
    ownership_totals = sum_sales_across_prescribers(
        join_pack_attributes(
            sales,
            _with_is_own_flag(products, manufacturer),
            ["market_code"],
            ["is_own"],
        ),
        prescriber_zips(addresses),
        ["zip_code", "market_code", "is_own"],
        {"unit": Total()},
        "left",
    )
    unit_columns = {"own_unit": expr("if(is_own, unit, 0)"), "market_unit": col("unit")}
    per_zip = materialize(ownership_totals.fillna(0, ["unit"])).withColumns(
        unit_columns
    )

    share = unrounded_percent("own_unit", "market_unit")
    overall_shares = sum_by(per_zip, ["market_code"], unit_columns).select(
        "market_code", share.alias("overall_share_pct")
    )
    mapped = per_zip.join(zip_territories, "zip_code")
    per_territory = sum_by(mapped, ["territory_code", "market_code"], unit_columns)
    return per_territory.join(overall_shares, "market_code").select(
        *per_territory.columns, share.alias("share_pct"), "overall_share_pct"
    )


def territory_target_list(
    sales: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    manufacturer: str,
    n: int = 10,
) -> DataFrame:
    """Return each territory's top ``n`` competitor-only prescribers in a manufacturer's markets.

    A prescriber in a territory's top ``n`` by units is also in the top ``n`` of their ZIP code, so
    only those rows are joined to the ZIP mapping.
    """
    own_markets = filter_equals(products, "prod_mnf", manufacturer).select(
        "market_code"
    )
    market_products = _with_is_own_flag(products, manufacturer).join(
        own_markets, "market_code", "semi"
    )
    ownership_totals = sum_sales(
        join_pack_attributes(sales, market_products, ["is_own"]),
        ["prescriber_id", "is_own"],
        {"unit": Total()},
    )
    per_prescriber = ownership_totals.groupBy("prescriber_id").agg(
        expr("sum(unit) filter (where is_own)").alias("own_unit"),
        expr("sum(unit) filter (where not is_own)").alias("rival_unit"),
    )
    targets = per_prescriber.where("rival_unit > 0 and coalesce(own_unit, 0) <= 0")
    targets_with_zip = targets.join(prescriber_zips(addresses), "prescriber_id")

    order_by = [desc("rival_unit"), "prescriber_id"]
    top_per_zip = top_n_per_group(
        targets_with_zip, ["zip_code"], order_by, n, "target_rank"
    )
    candidates = top_per_zip.join(zip_territories, "zip_code")
    ranked = top_n_per_group(candidates, ["territory_code"], order_by, n, "target_rank")
    return ranked.select("territory_code", "prescriber_id", "rival_unit", "target_rank")


def suggest_zip_territories(
    sales: DataFrame, addresses: DataFrame, zip_territories: DataFrame
) -> DataFrame:
    """Suggest a territory for each unmapped ZIP code that has sales.

    Picks the territory with the most ZIP codes in the same postal area (the first three digits),
    breaking ties by territory code. The suggestion is null if the area has no mapped ZIP codes.
    """
    zip_prefix = substring("zip_code", 1, _POSTAL_AREA_DIGITS)
    mapped_zips = zip_territories.withColumn("area", zip_prefix)
    zip_counts = row_count(mapped_zips, ["area", "territory_code"], "nearby_zip_count")
    order_by = [desc("nearby_zip_count"), "territory_code"]
    top_per_area = top_n_per_group(zip_counts, ["area"], order_by, 1, "rank").drop(
        "rank"
    )

    per_zip = zip_totals(sales, addresses, yearly("trx_unit"))
    unmapped = per_zip.join(zip_territories, "zip_code", "anti").withColumn(
        "area", zip_prefix
    )
    suggestions = lookup(unmapped, top_per_area, "area").drop("area")
    return suggestions.withColumnRenamed("territory_code", "suggested_territory")


def territory_overlap_groups(zip_territories: DataFrame) -> DataFrame:
    """Find connected components of territories that share ZIP codes, and therefore sales credit."""
    zip_territories = materialize(zip_territories)
    memberships = zip_territories.selectExpr(
        "territory_code AS member", "zip_code AS shared"
    )
    shared_zip_counts = (
        with_territory_count(zip_territories)
        .groupBy("territory_code")
        .agg(expr("count_if(sharers > 1)").alias("shared_zip_count"))
    )
    components = with_group_totals(assign_group_ids(memberships)).selectExpr(
        "member AS territory_code", "group_id AS group_code", "group_size"
    )
    return components.join(shared_zip_counts, "territory_code")
