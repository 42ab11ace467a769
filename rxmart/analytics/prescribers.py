"""Prescriber-level analytics for sales call planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, desc, expr, struct, upper, when

from rxmart.functions.measures import dollars_to_double, or_zero, row_sum_sql
from rxmart.functions.periods import QUARTERS
from rxmart.operators.aggregation import row_count
from rxmart.operators.components import assign_group_ids, with_group_totals
from rxmart.operators.joins import join_summary, lookup
from rxmart.operators.reshape import union_by_name
from rxmart.scratch import materialize
from rxmart.silver import rules
from rxmart.silver.conform import SALES_KEYS
from rxmart.silver.totals import Total, sum_sales, join_pack_attributes, yearly


def prescriber_scorecard(
    sales: DataFrame, prescribers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return quarterly units, yearly dollars and top pack per prescriber with sales or a profile.

    A pack counts as prescribed if its yearly units are positive. Ties for the top pack are broken
    by product id.
    """
    quarterly_measures = {
        f"{name.lower()}_unit": Total(months=months)
        for name, months in QUARTERS.items()
    }
    measures = {**quarterly_measures, **yearly("trx_dollar")}
    per_pack = sum_sales(sales, SALES_KEYS, measures)
    yearly_units = expr(row_sum_sql(list(quarterly_measures)))
    top_pack = F.min(when(yearly_units > 0, struct(-yearly_units, "product_id")))

    # Union the profiles into the aggregation input. Unlike a full outer join, this leaves the
    # result partitioned by prescriber, ready for the join with addresses.
    combined = union_by_name(
        [per_pack, prescribers.select("prescriber_id", "specialty")], True
    )
    scorecards = combined.groupBy("prescriber_id").agg(
        F.max("specialty").alias("specialty"),
        *[F.sum(name).alias(name) for name in measures],
        count_if(yearly_units > 0).alias("product_count"),
        top_pack["product_id"].alias("top_product_id"),
    )
    with_addresses = lookup(scorecards, addresses, "prescriber_id").select(
        "prescriber_id",
        "specialty",
        "city",
        "state",
        *measures,
        "product_count",
        "top_product_id",
    )
    return dollars_to_double(with_addresses)


def prescriber_deciles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Assign each market's writers to deciles of roughly equal unit volume, from 10 (top) to 1.

    The running total is computed over a market's distinct unit totals, not its prescribers. As
    distinct positive integers, they number fewer than ``sqrt(2 * market_unit)``.
    """
    market_sales = join_pack_attributes(sales, products, ["market_code"])
    totals = sum_sales(
        market_sales, ["market_code", "prescriber_id"], yearly("trx_unit")
    )
    writers = materialize(totals.where("trx_unit > 0"))

    join_keys = ["market_code", "trx_unit"]
    market_window = Window.partitionBy("market_code")
    units = col("trx_unit") * col("row_count")
    running_totals = row_count(writers, join_keys).select(
        *join_keys,
        (F.sum(units).over(market_window.orderBy(desc("trx_unit"))) - units).alias(
            "unit_ahead"
        ),
        F.sum(units).over(market_window).alias("market_unit"),
    )
    return join_summary(writers, running_totals, join_keys).selectExpr(
        *writers.columns,
        "unit_ahead",
        "int(10 - 10 * unit_ahead div market_unit) AS decile",
    )


def practice_groups(sales: DataFrame, raw_addresses: DataFrame) -> DataFrame:
    """Group prescribers connected by shared sites into accounts, and sum each account's units.

    A site is keyed by ZIP code and case-insensitive street line. All of a prescriber's addresses
    are used.
    """
    site_key = when(col("address_1") != "", concat("zip_code", upper("address_1")))
    addresses = rules.ADDRESSES.cleaned(raw_addresses).where("prescriber_id != ''")
    memberships = addresses.select(
        col("prescriber_id").alias("member"), site_key.alias("shared")
    )
    groups = assign_group_ids(memberships).withColumnRenamed("member", "prescriber_id")
    prescriber_units = sum_sales(sales, ["prescriber_id"], yearly("trx_unit"))
    accounts = with_group_totals(
        lookup(groups, prescriber_units, "prescriber_id"),
        group_trx_unit=or_zero(F.sum("trx_unit")),
    )
    return accounts.select("prescriber_id", "group_id", "group_size", "group_trx_unit")
