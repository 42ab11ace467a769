"""Brand loyalty analytics: prescriber adoption, retention and switching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from rxmart.functions.measures import unrounded_percent
from rxmart.functions.periods import MONTHS
from rxmart.operators.aggregation import row_count
from rxmart.operators.projection import drop_null_rows
from rxmart.silver.totals import Total, sum_sales, join_pack_attributes

# SQL predicates that classify a brand's writers by activity this month, last month and any earlier.
_WRITER_COUNT_CONDITIONS = {
    "writer_count": "now",
    "new_count": "now and not earlier",
    "continuing_count": "now and last_month",
    "returning_count": "now and earlier and not last_month",
    "lapsed_count": "last_month and not now",
}


def _monthly_writer_activity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count prescribers per brand and monthly activity pattern, and explode each to twelve rows.

    A prescriber is active for a brand in a month if their total units across its packs are
    positive. Active months are encoded in the ``wrote`` bitmask, so only distinct patterns are
    exploded.
    """
    per_writer = sum_sales(
        join_pack_attributes(sales, products, ["brand_name"]),
        ["brand_name", "prescriber_id"],
        {f"unit_{month}": Total(months=(month,)) for month in MONTHS},
    )
    bitmask_sql = " + ".join(
        f"if(unit_{month} > 0, {1 << month}, 0)" for month in MONTHS
    )
    patterns = row_count(
        per_writer.withColumn("wrote", expr(bitmask_sql)), ["brand_name", "wrote"]
    )
    activity = patterns.withColumn("month_num", explode(lit(list(MONTHS))))
    return activity.withColumn("now", expr("bit_get(wrote, month_num) = 1"))


def brand_writer_flow(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count each brand's new, continuing, returning and lapsed writers by month."""
    activity = _monthly_writer_activity(sales, products).selectExpr(
        "*",
        "bit_get(wrote, month_num - 1) = 1 AS last_month",
        "(wrote & (shiftleft(1, month_num) - 1)) > 0 AS earlier",
    )
    return activity.groupBy("brand_name", "month_num").agg(
        *[
            expr(f"sum(if({condition}, row_count, 0)) AS {name}")
            for name, condition in _WRITER_COUNT_CONDITIONS.items()
        ]
    )


def writer_cohort_retention(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly retention of each brand's writers, in cohorts by first active month.

    The month 1 cohort also includes writers who started before the year began.
    """
    lowest_set_bit = expr("bit_count((wrote & -wrote) - 1)")
    activity = _monthly_writer_activity(sales, products).where("wrote > 0")
    cohort_activity = activity.withColumn("first_month", lowest_set_bit).where(
        "month_num >= first_month"
    )
    cohorts = cohort_activity.groupBy("brand_name", "first_month", "month_num").agg(
        F.sum("row_count").alias("cohort_size"),
        expr("sum(if(now, row_count, 0))").alias("writer_count"),
    )
    return cohorts.withColumn(
        "retained_pct", unrounded_percent("writer_count", "cohort_size")
    )


def brand_switching(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count prescribers' top-brand transitions from the first half of the year to the second.

    A prescriber's top brand in a market has the highest positive unit total. Ties are broken by
    brand name.
    """
    half_year_measures = {
        "from_brand": Total(months=MONTHS[:6]),
        "to_brand": Total(months=MONTHS[6:]),
    }
    per_brand = sum_sales(
        join_pack_attributes(sales, products, ["market_code", "brand_name"]),
        ["market_code", "prescriber_id", "brand_name"],
        half_year_measures,
    )
    top_brands = per_brand.groupBy("market_code", "prescriber_id").agg(
        *[
            expr(
                f"min(if({name} > 0, struct(-{name}, brand_name), null)).brand_name AS {name}"
            )
            for name in half_year_measures
        ]
    )
    active_in_both = drop_null_rows(top_brands, list(half_year_measures))
    transitions = row_count(
        active_in_both, ["market_code", *half_year_measures], "prescriber_count"
    )
    from_brand_total = F.sum("prescriber_count").over(
        Window.partitionBy("market_code", "from_brand")
    )
    return transitions.withColumn(
        "from_pct", unrounded_percent("prescriber_count", from_brand_total)
    )
