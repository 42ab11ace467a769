"""Territory impact of address changes. Prescribers count in full in every territory of their ZIP."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from rxmart.functions.measures import dollars_to_double, or_zero
from rxmart.functions.periods import BY_MONTH, MONTHS
from rxmart.operators.aggregation import sum_by
from rxmart.operators.joins import lookup
from rxmart.settings import SALES_YEAR
from rxmart.silver.totals import sum_sales, yearly


def territory_move_impact(
    sales: DataFrame,
    old_addresses: DataFrame,
    new_addresses: DataFrame,
    zip_territories: DataFrame,
) -> DataFrame:
    """Compute each territory's old and new yearly units, and its prescribers gained and lost."""
    per_prescriber = sum_sales(sales, ["prescriber_id"], yearly("trx_unit"))
    for zip_column, addresses in (
        ("old_zip", old_addresses),
        ("new_zip", new_addresses),
    ):
        zips = addresses.selectExpr("prescriber_id", f"zip_code AS {zip_column}")
        per_prescriber = lookup(per_prescriber, zips, "prescriber_id")
    zip_pairs = per_prescriber.groupBy("old_zip", "new_zip").agg(
        count("*").alias("prescribers"), or_zero(F.sum("trx_unit")).alias("unit")
    )
    unpivoted = zip_pairs.selectExpr(
        "*", "stack(2, old_zip, true, new_zip, false) AS (zip_code, is_old)"
    )
    memberships = (
        unpivoted.join(zip_territories, "zip_code")
        .groupBy("territory_code", *zip_pairs.columns)
        .agg(
            expr("any(is_old)").alias("was_in"), expr("any(not is_old)").alias("is_in")
        )
    )
    return memberships.groupBy("territory_code").agg(
        expr("sum(if(was_in, unit, 0))").alias("unit_before"),
        expr("sum(if(is_in, unit, 0))").alias("unit_after"),
        expr("sum(if(was_in, 0, prescribers))").alias("prescribers_gained"),
        expr("sum(if(is_in, 0, prescribers))").alias("prescribers_lost"),
    )


def territory_sales_as_of_month(
    sales: DataFrame,
    history: DataFrame,
    zip_territories: DataFrame,
    year: int = SALES_YEAR,
) -> DataFrame:
    """Compute monthly territory totals using each prescriber's address as of month start (UTC).

    Only address versions valid at the start of a month are joined to sales, which limits the join
    to twelve versions per prescriber regardless of how often they moved.
    """

    def count_month_starts_before(timestamp_column: str) -> str:
        month_starts = [
            f"timestamp'{year}-{month:02}-01 00:00:00Z'" for month in MONTHS
        ]
        return " + ".join(
            f"int({start} < {timestamp_column})" for start in month_starts
        )

    address_ranges = history.selectExpr(
        "prescriber_id",
        "zip_code",
        f"coalesce({count_month_starts_before('valid_from')}, 0) + 1 AS first_month",
        f"coalesce({count_month_starts_before('valid_to')}, {len(MONTHS)}) AS last_month",
    ).where("first_month <= last_month")

    totals = yearly("trx_unit", "trx_dollar")
    monthly = sum_sales(sales, ["prescriber_id"], totals, BY_MONTH)
    with_address = monthly.join(address_ranges, "prescriber_id").withColumn(
        "prescriber_count", lit(1)
    )
    measures = ["prescriber_count", *totals]
    as_of_sales = with_address.where("month_num between first_month and last_month")
    mapped = sum_by(as_of_sales, ["zip_code", "month_num"], measures).join(
        zip_territories, "zip_code"
    )
    return dollars_to_double(sum_by(mapped, ["territory_code", "month_num"], measures))
