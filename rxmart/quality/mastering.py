"""Entity resolution that merges each person's prescriber ids into one master record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, when

from rxmart.functions.measures import dollars_to_double
from rxmart.gold.answers import (
    PRESCRIBER_TOTALS,
    prescriber_totals,
    top_prescribers_from_totals,
)
from rxmart.operators.components import connected_components
from rxmart.operators.joins import join_skewed, lookup
from rxmart.quality.duplicates import build_duplicate_edges
from rxmart.scratch import stage
from rxmart.silver import rules
from rxmart.sources.database import Database

ID_MAP_TABLE = "sl_prescriber_master_id"
MASTER_TABLE = "sl_prescriber_master"


def build_prescriber_master(
    sales: DataFrame, prescribers: DataFrame, addresses: DataFrame, database: Database
) -> DataFrame:
    """Write the id mapping and master tables, and return every id with its master record.

    Each connected component of probable duplicates is one person, with its lowest id as master id.
    Each name and the specialty come from the lowest id that has a value. Sales are summed over all
    ids, and ``rank_in_city`` is the top-five rank in the master id's city, if any.
    """
    totals = stage(prescriber_totals(sales), "totals")
    all_prescribers = stage(
        prescribers.join(totals, "prescriber_id", "full"), "prescribers"
    )
    components = connected_components(build_duplicate_edges(prescribers, addresses))
    id_map = lookup(
        all_prescribers,
        components.withColumnRenamed("node", "prescriber_id"),
        "prescriber_id",
    )
    id_map = id_map.select(
        "prescriber_id", coalesce("component", "prescriber_id").alias("master_id")
    )
    id_map = database.store(id_map, ID_MAP_TABLE, "The master id of each prescriber id")

    attributes = rules.PRESCRIBERS.attributes
    merged = (
        all_prescribers.join(id_map, "prescriber_id")
        .groupBy("master_id")
        .agg(
            count("*").alias("id_count"),
            *map(_first_non_empty, attributes),
            *[F.sum(name).alias(name) for name in PRESCRIBER_TOTALS],
        )
    )
    merged = stage(merged, "persons").withColumnRenamed("master_id", "prescriber_id")
    ids_with_sales = (
        id_map.join(totals, "prescriber_id")
        .selectExpr("master_id AS prescriber_id")
        .distinct()
    )
    master_totals = merged.join(ids_with_sales, "prescriber_id").select(
        "prescriber_id", *PRESCRIBER_TOTALS
    )
    ranks = top_prescribers_from_totals(master_totals, prescribers, addresses)
    masters = lookup(
        merged, ranks.select("prescriber_id", "rank_in_city"), "prescriber_id"
    )
    masters = masters.selectExpr(
        "prescriber_id AS master_id",
        "id_count",
        *attributes,
        "total_trx_unit AS trx_unit",
        "total_trx_dollar AS trx_dollar",
        "rank_in_city",
    )
    masters = database.store(
        dollars_to_double(masters), MASTER_TABLE, "One record per person"
    )
    return join_skewed(id_map, masters, ["master_id"]).select(
        "prescriber_id", *masters.columns
    )


def _first_non_empty(name: str) -> Column:
    return min_by(name, when(col(name) != "", col("prescriber_id"))).alias(name)
