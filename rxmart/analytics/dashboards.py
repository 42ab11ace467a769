"""Dashboard tables: a denormalized sales mart and a pre-aggregated cube."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, grouping, grouping_id

from rxmart.functions.measures import dollars_to_double
from rxmart.functions.periods import BY_QUARTER, QUARTERS, quarter_label
from rxmart.gold.answers import TRX
from rxmart.operators.aggregation import sum_by
from rxmart.operators.joins import join_skewed, lookup
from rxmart.operators.reshape import union_by_name
from rxmart.silver.conform import CELL_KEYS, SALES_KEYS, is_monthly, to_monthly
from rxmart.silver.totals import (
    PositiveTotal,
    sum_sales_across_prescribers,
    join_pack_attributes,
    yearly,
)
from rxmart.sources.versions import export

MART_FOLDER = "sales_mart"

_CUBE_DIMENSIONS = ("specialty", "prod_mnf", "quarter")
_LOCATION_COLUMNS = ("city", "state", "zip_code")
_PRODUCT_COLUMNS = ("market_name", "brand_name", "prod_mnf")


def sales_mart(
    sales: DataFrame, prescribers: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich every monthly sales row with prescriber and pack attributes, null where unknown.

    Profiles and addresses are combined first, so that sales are joined by prescriber only once.
    Wide sales are unpivoted last, after the joins.
    """
    prescriber_dim = prescribers.select("prescriber_id", "specialty").join(
        addresses.select("prescriber_id", *_LOCATION_COLUMNS), "prescriber_id", "full"
    )
    with_prescribers = join_skewed(
        sales, prescriber_dim, ["prescriber_id"], salt_by=SALES_KEYS
    )
    enriched_sales = join_pack_attributes(
        with_prescribers, products, optional=_PRODUCT_COLUMNS
    )
    attributes = ["specialty", *_LOCATION_COLUMNS, *_PRODUCT_COLUMNS]
    quarter = quarter_label("month_num").alias("quarter")
    return to_monthly(enriched_sales, TRX, carry=attributes).select(
        *CELL_KEYS, quarter, *attributes, "t_rx_unit", "t_rx_vol", "t_rx_dollar"
    )


def export_sales_mart(
    mart: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the mart as the current export under ``output_dir``, and read it back."""
    export_path = export(mart, f"{output_dir}/{MART_FOLDER}", partition_by=partition_by)
    return (
        mart.sparkSession.read.schema(mart.schema)
        .parquet(export_path)
        .select(*mart.columns)
    )


def specialty_manufacturer_cube(
    sales: DataFrame, prescribers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of TRx and exact writer counts over specialty, manufacturer and quarter.

    ``rolled_up`` is the grouping id, a bitmask of the rolled-up dimensions (4, 2 and 1
    respectively). A plain cube would expand every monthly row eightfold, then double that for the
    distinct count. Instead, only pre-aggregated sums are cubed and writers are counted separately.
    """
    manufacturer_sales = join_pack_attributes(sales, products, optional=["prod_mnf"])
    specialties = prescribers.select("prescriber_id", "specialty")
    measures = yearly("trx_unit", "trx_dollar")
    base_totals = sum_sales_across_prescribers(
        manufacturer_sales,
        specialties,
        ["specialty", "prod_mnf"],
        measures,
        "left",
        BY_QUARTER,
    )
    cubed_totals = base_totals.cube(*_CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in measures],
    )
    partials = union_by_name(
        [cubed_totals, _partial_writer_counts(manufacturer_sales, specialties)],
        fill_missing=True,
    )
    cube = sum_by(
        partials, ["rolled_up", *_CUBE_DIMENSIONS], [*measures, "writer_count"]
    )
    return dollars_to_double(cube.fillna(0, ["writer_count"]))


def _partial_writer_counts(
    manufacturer_sales: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Compute partial writer counts for the cube.

    Each prescriber has one specialty, so the counts are additive across specialties.
    """
    writer_flags = {
        quarter: PositiveTotal(months=months)
        .aggregate(is_monthly(manufacturer_sales))
        .isNotNull()
        .alias(quarter)
        for quarter, months in QUARTERS.items()
    }
    per_writer = manufacturer_sales.groupingSets(
        [["prescriber_id", "prod_mnf"], ["prescriber_id"]], "prescriber_id", "prod_mnf"
    ).agg(grouping("prod_mnf").alias("all_makers"), *writer_flags.values())
    counts = (
        lookup(per_writer, specialties, "prescriber_id")
        .withColumn("year", greatest(*QUARTERS))
        .groupBy("specialty", "prod_mnf", "all_makers")
        .agg(*[count_if(period).alias(period) for period in (*QUARTERS, "year")])
        .unpivot(
            ["specialty", "prod_mnf", "all_makers"], None, "period", "writer_count"
        )
    )
    grouping_id_sql = "2 * all_makers + int(period = 'year')"
    return counts.selectExpr(
        f"stack(2, {grouping_id_sql}, specialty, 4 + {grouping_id_sql}, null) AS (rolled_up, specialty)",
        "prod_mnf",
        "nullif(period, 'year') AS quarter",
        "writer_count",
    )
