"""Reconcile each gold table's units against the silver sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from rxmart.concurrency import map_concurrently
from rxmart.functions.measures import dollars_to_double
from rxmart.gold import answers
from rxmart.operators.aggregation import row_count, sum_by
from rxmart.operators.joins import lookup
from rxmart.operators.projection import drop_null_rows
from rxmart.operators.reshape import create_literal_df, union_by_name
from rxmart.scratch import stage
from rxmart.silver.conform import MONTHLY_COLUMNS, SALES_KEYS
from rxmart.silver.totals import Total, sum_sales, join_pack_attributes


def reconcile_gold(
    sales: DataFrame,
    products: DataFrame,
    prescribers: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Return one row per gold result, where silver - dropped + extra - cut = gold, in TRx units.

    ``dropped_unit`` has no join match, ``extra_unit`` comes from ZIP-to-district join fan-out, and
    ``cut_unit`` falls below a top-ten or top-five cutoff. The first two are computed independently
    of the gold code that produces the rest, so a row that doesn't balance indicates a bug.
    """
    inputs = [
        _collapse_to_single_month(sales),
        products,
        prescribers,
        addresses,
        zip_territories,
        territories,
    ]
    sales, products, prescribers, addresses, zip_territories, territories = (
        map_concurrently(
            sales.sparkSession, lambda df: stage(df, "reconciliation"), inputs
        )
    )
    breakdown = _build_unit_breakdown(
        sales,
        products,
        prescribers,
        addresses,
        _count_routes_per_zip(zip_territories, territories),
    )
    district_totals = answers.district_sales(
        sales, products, addresses, zip_territories, territories
    )
    prescriber_totals = answers.prescriber_totals(sales)
    totals_with_city = prescriber_totals.join(
        drop_null_rows(addresses, ["city"]), "prescriber_id", "semi"
    )
    gold_units = {
        "market_share": _select_gold_units(
            answers.market_share(sales, products), "product_trx_unit"
        ),
        "brand_quarter_trend": _select_gold_units(
            answers.brand_quarter_trend(sales, products), "trx_unit"
        ),
        "sales_by_specialty": _select_gold_units(
            answers.sales_by_specialty(sales, prescribers, products)
        ),
        "top_districts": _gold_and_cut_units(
            answers.top_districts_from_totals(district_totals), district_totals
        ),
        "top_prescribers_by_city": _gold_and_cut_units(
            answers.top_prescribers_from_totals(
                prescriber_totals, prescribers, addresses
            ),
            totals_with_city,
        ),
    }
    unit_dfs = [
        create_literal_df(sales.sparkSession, zip(gold_units), "query_name string"),
        breakdown,
    ]
    unit_dfs += [
        df.withColumn("query_name", lit(name)) for name, df in gold_units.items()
    ]
    unit_cols = ("silver_unit", "dropped_unit", "extra_unit", "cut_unit", "gold_unit")
    return sum_by(
        union_by_name(unit_dfs, fill_missing=True), ["query_name"], unit_cols
    ).fillna(0)


def _collapse_to_single_month(sales: DataFrame) -> DataFrame:
    """Aggregate each (prescriber, pack) key's sales into a single month, preserving yearly totals.

    The sales are scanned only once, since the six downstream passes read these narrow rows.
    """
    totals = {
        MONTHLY_COLUMNS[measure]: Total(measure)
        for measure in ("trx_unit", "trx_dollar")
    }
    yearly_sales = dollars_to_double(sum_sales(sales, SALES_KEYS, totals))
    return yearly_sales.selectExpr("*", "1 AS month_num", "int(null) AS t_rx_vol")


def _select_gold_units(gold_df: DataFrame, column: str = "total_trx_unit") -> DataFrame:
    return gold_df.selectExpr(f"{column} AS gold_unit")


def _gold_and_cut_units(gold_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return rows whose ``cut_unit`` sums to the candidate units minus the gold units."""
    gold_units = _select_gold_units(gold_df).withColumn("cut_unit", -col("gold_unit"))
    candidate_units = candidates.selectExpr("total_trx_unit AS cut_unit")
    return union_by_name([gold_units, candidate_units], fill_missing=True)


def _count_routes_per_zip(
    zip_territories: DataFrame, territories: DataFrame
) -> DataFrame:
    with_district = drop_null_rows(territories, ["district_code"])
    return row_count(
        zip_territories.join(with_district, "territory_code"), ["zip_code"], "routes"
    )


def _build_unit_breakdown(
    sales: DataFrame,
    products: DataFrame,
    prescribers: DataFrame,
    addresses: DataFrame,
    route_counts: DataFrame,
) -> DataFrame:
    """Derive each gold result's silver, dropped and extra units from which lookups match."""
    flagged = join_pack_attributes(
        sales, products, optional=["brand_name", "product_name"]
    ).withColumns(
        {"has_brand": isnotnull("brand_name"), "has_name": isnotnull("product_name")}
    )
    units = sum_sales(
        flagged, ["prescriber_id", "has_brand", "has_name"], {"unit": Total()}
    )
    enriched = lookup(
        lookup(units, prescribers, "prescriber_id"), addresses, "prescriber_id"
    )
    units_by_zip = enriched.groupBy(
        "zip_code",
        "has_brand",
        expr("has_name and specialty is not null").alias("has_name_and_specialty"),
        isnotnull("city").alias("has_city"),
    ).agg(F.sum("unit").alias("unit"))
    return lookup(units_by_zip, route_counts, "zip_code").selectExpr(
        "unit AS silver_unit",
        """stack(5,
            'market_share', 0L, 0L,
            'brand_quarter_trend', if(has_brand, 0, unit), 0L,
            'sales_by_specialty', if(has_name_and_specialty, 0, unit), 0L,
            'top_districts', if(routes is null, unit, 0), (routes - 1) * unit,
            'top_prescribers_by_city', if(has_city, 0, unit), 0L
        ) AS (query_name, dropped_unit, extra_unit)""",
    )
