"""Fourth-quarter goal allocation and attainment by territory for a manufacturer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from rxmart.functions.measures import unrounded_percent
from rxmart.functions.periods import MONTHS, QUARTERS
from rxmart.operators.aggregation import sum_by
from rxmart.operators.ordered import number_rows, rank_descending
from rxmart.operators.projection import filter_equals
from rxmart.scratch import stage, stage_and_observe
from rxmart.silver.routes import prescriber_zips
from rxmart.silver.totals import (
    Total,
    sum_sales_across_prescribers,
    join_pack_attributes,
)

_TOTALS = {
    "base_unit": Total(months=MONTHS[:9]),
    "actual_unit": Total(months=QUARTERS["Q4"]),
}
_BASE_QUARTERS = 3


def territory_goal_attainment(
    sales: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    manufacturer: str,
) -> DataFrame:
    """Set each territory's goal from its first nine months, and rank territories by attainment.

    The overall goal is the average quarterly total of the territories with positive base units. It
    is allocated proportionally in whole units by the largest remainder method, with ties broken by
    territory code. A sale counts in full for each territory of its ZIP code. Attainment and rank
    are null when the goal is zero.
    """
    own_sales = join_pack_attributes(
        sales, filter_equals(products, "prod_mnf", manufacturer), ["prod_mnf"]
    )
    per_zip = sum_sales_across_prescribers(
        own_sales, prescriber_zips(addresses), ["zip_code"], _TOTALS
    )
    totals = sum_by(
        per_zip.join(zip_territories, "zip_code"), ["territory_code"], _TOTALS
    )
    positive_units = expr("sum(greatest(base_unit, 0))")
    totals, base_units = stage_and_observe(
        totals.fillna(0), "territories", positive_units
    )

    total_goal = (base_units or 0) // _BASE_QUARTERS
    divisor = base_units or 1
    numerator_sql = f"cast(greatest(base_unit, 0) as decimal(19)) * {total_goal}"
    allocations = totals.selectExpr(
        "*",
        f"{numerator_sql} div {divisor} AS whole",
        f"{numerator_sql} % {divisor} AS rest",
    )
    unallocated = total_goal - (allocations.agg(F.sum("whole")).first()[0] or 0)
    goals = number_rows(allocations, [-col("rest"), "territory_code"], "place")
    goals = goals.withColumn(
        "goal_unit", col("whole") + (col("place") < unallocated).cast("int")
    )

    attainment = stage(
        goals.withColumn("ratio", try_divide("actual_unit", "goal_unit")), "goals"
    )
    return rank_descending(attainment, "ratio", "rank").select(
        "territory_code",
        "base_unit",
        "goal_unit",
        "actual_unit",
        unrounded_percent("actual_unit", "goal_unit").alias("attainment_pct"),
        when(col("goal_unit") > 0, col("rank")).alias("attainment_rank"),
    )
