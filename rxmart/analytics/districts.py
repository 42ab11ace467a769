"""Sales rollups over the geography hierarchy, using the routes from ``rxmart.silver.routes``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, get, grouping_id, lit

from rxmart.functions.measures import dollars_to_double
from rxmart.gold.answers import district_order
from rxmart.operators.aggregation import sum_by
from rxmart.operators.ordered import rank_descending
from rxmart.operators.projection import drop_null_rows
from rxmart.operators.ranking import top_n_per_group
from rxmart.scratch import materialize
from rxmart.silver.routes import align_territories, zip_totals
from rxmart.silver.rules import GEO_LEVELS
from rxmart.silver.totals import yearly

_TOTALS = yearly("trx_unit", "trx_dollar")


def geography_rollup(
    sales: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Roll up sales and exact prescriber counts by territory, district, region, nation and overall.

    Sales count once per route, so every level has the same total. Prescribers count once per node:
    the rollup is first done within each ZIP code, whose prescribers all share the same routes.
    """
    aligned = align_territories(
        zip_totals(sales, addresses, _TOTALS), zip_territories, territories
    )
    geo_columns = [f"{prefix}_code" for prefix in reversed(GEO_LEVELS.values())]
    grouping_sets = [
        ["zip_code", *geo_columns[:depth]] for depth in range(len(geo_columns) + 1)
    ]
    zip_rollup = aligned.groupingSets(grouping_sets, "zip_code", *geo_columns).agg(
        get(lit([*GEO_LEVELS, "ALL"]), bit_count(grouping_id())).alias("geo_level"),
        F.max("prescriber_count").alias("prescriber_count"),
        *[F.sum(name).alias(name) for name in _TOTALS],
    )
    totals = sum_by(
        zip_rollup, ["geo_level", *geo_columns], ["prescriber_count", *_TOTALS]
    )
    return dollars_to_double(totals)


def district_ranking(
    sales: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Rank districts by yearly units, counting each sale once per district. Ties share a rank."""
    assigned_territories = drop_null_rows(territories, ["district_code"])
    aligned = align_territories(
        zip_totals(sales, addresses, _TOTALS), zip_territories, assigned_territories
    )
    deduped = aligned.select("district_code", "zip_code", *_TOTALS).distinct()
    names = assigned_territories.groupBy("district_code").agg(
        F.min("district_name").alias("district_name")
    )
    totals = names.join(sum_by(deduped, ["district_code"], _TOTALS), "district_code")
    return rank_descending(
        materialize(dollars_to_double(totals)), "trx_unit", "district_rank"
    )


def top_districts_per_manufacturer(district_sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows of ``rxmart.gold.answers.district_sales`` per manufacturer."""
    order = district_order()
    return top_n_per_group(
        district_sales, ["prod_mnf"], order, n, "rank_in_manufacturer"
    )
