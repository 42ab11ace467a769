"""Territory alignment: map prescriber ZIP codes to territories and their parent levels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rxmart.silver.totals import Total, sum_sales


def prescriber_zips(addresses: DataFrame) -> DataFrame:
    """Return each prescriber's ZIP code."""
    return addresses.select("prescriber_id", "zip_code")


def align_territories(
    df: DataFrame, zip_territories: DataFrame, territories: DataFrame
) -> DataFrame:
    """Inner join ``df`` to the territory hierarchy on ``zip_code``, returning one row per match.

    Rows fan out when a ZIP code maps to multiple territories, even in the same district, or when
    its territory is duplicated. Unmatched rows are dropped. Aggregate by ZIP code first to keep
    the join small regardless of the number of prescribers.
    """
    return df.join(zip_territories.join(territories, "territory_code"), "zip_code")


def zip_totals(
    sales: DataFrame,
    addresses: DataFrame,
    totals: Mapping[str, Total],
    how: str = "inner",
) -> DataFrame:
    """Aggregate sales totals and ``prescriber_count`` by ZIP code.

    Each prescriber has one ZIP code, so the counts are additive across ZIP codes. With
    ``how="left"``, prescribers without an address are grouped under a null ZIP code.
    """
    prescriber_totals = sum_sales(sales, ["prescriber_id"], totals)
    with_zip = prescriber_totals.join(prescriber_zips(addresses), "prescriber_id", how)
    return with_zip.groupBy("zip_code").agg(
        count("*").alias("prescriber_count"),
        *[F.sum(name).alias(name) for name in totals],
    )
