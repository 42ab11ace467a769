"""Propose a ZIP map that balances each district's territories while reassigning few prescribers.

Spark aggregates sales and prescriber counts per ZIP code. Each district is then balanced in its own
task, which receives one row per ZIP code and territory regardless of the size of the sales data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rxmart.analytics.territories import with_territory_count
from rxmart.operators.joins import lookup
from rxmart.silver.routes import prescriber_zips
from rxmart.silver.totals import sum_sales, yearly

_PROPOSAL_SCHEMA = (
    "district_code string, zip_code string, current_territory string, proposed_territory string, "
    "moved boolean, prescriber_count bigint, trx_unit double, "
    "territory_unit_before double, territory_unit_after double"
)


def rebalance_territories(
    sales: DataFrame,
    addresses: DataFrame,
    zip_territories: DataFrame,
    territories: DataFrame,
    tolerance: float = 0.1,
    move_budget: float = 0.25,
) -> DataFrame:
    """Return every row of the ZIP map with a ``proposed_territory`` in the same district.

    ``trx_unit`` is the row's share of its ZIP code's yearly units, split evenly among the code's
    territories. ``territory_unit_before`` is the current territory's load before rebalancing, and
    ``territory_unit_after`` is the proposed territory's load afterwards.

    Each greedy step picks the move that most reduces the sum of squared loads per prescriber moved.
    The search stops when all loads are within ``tolerance`` of the district mean, or no improving
    move fits within ``move_budget``, a fraction of the district's prescribers. A row moves at most
    once, and never if its territory has no district. A territory in multiple districts is assigned
    to the one with the lowest code.
    """

    def balance_district(pdf: pd.DataFrame) -> pd.DataFrame:
        territory_codes = np.unique(pdf["current_territory"])
        pdf = pdf.dropna(subset="zip_code").sort_values(
            ["zip_code", "current_territory"]
        )
        initial_idx = np.searchsorted(territory_codes, pdf["current_territory"])
        zip_idx, zip_codes = pd.factorize(pdf["zip_code"])
        units = pdf["trx_unit"].to_numpy()
        prescriber_counts = pdf["prescriber_count"].to_numpy()

        assigned_idx = initial_idx.copy()
        initial_loads = np.bincount(initial_idx, units, len(territory_codes)).astype(
            float
        )
        loads = initial_loads.copy()
        coverage = np.zeros((len(zip_codes), len(territory_codes)), bool)
        coverage[zip_idx, initial_idx] = True
        budget = move_budget * prescriber_counts.sum()
        while np.abs(loads - loads.mean()).max() > tolerance * abs(loads.mean()):
            candidates = np.flatnonzero(
                (assigned_idx == initial_idx)
                & (prescriber_counts <= budget)
                & (units > 0)
            )
            # Each row's target is the least-loaded territory that doesn't cover its ZIP code yet.
            target_idx = assigned_idx.copy()
            pending = candidates
            for territory_idx in np.argsort(loads, kind="stable"):
                is_covered = coverage[zip_idx[pending], territory_idx]
                target_idx[pending[~is_covered]] = territory_idx
                pending = pending[is_covered]
                if not len(pending):
                    break
            gains = ((loads[assigned_idx] - loads[target_idx] - units) * units)[
                candidates
            ]
            if not (gains > 0).any():
                break
            best_row = candidates[np.argmax(gains / prescriber_counts[candidates])]
            from_idx = assigned_idx[best_row]
            to_idx = target_idx[best_row]
            assigned_idx[best_row] = to_idx
            loads[[from_idx, to_idx]] += (-units[best_row], units[best_row])
            coverage[zip_idx[best_row], [from_idx, to_idx]] = (False, True)
            budget -= prescriber_counts[best_row]
        return pdf.drop(columns="pool").assign(
            proposed_territory=territory_codes[assigned_idx],
            moved=assigned_idx != initial_idx,
            territory_unit_before=initial_loads[initial_idx],
            territory_unit_after=loads[assigned_idx],
        )

    districts = territories.groupBy("territory_code").agg(
        F.min("district_code").alias("district_code")
    )
    # The outer join includes territories with no ZIP codes yet, so they can be assigned some.
    workloads = _zip_workloads(sales, addresses, zip_territories).join(
        districts, "territory_code", "full"
    )
    fallback_key = when(col("district_code").isNull(), col("current_territory"))
    keyed_workloads = workloads.withColumnRenamed(
        "territory_code", "current_territory"
    ).withColumn("pool", fallback_key)
    return keyed_workloads.groupBy("district_code", "pool").applyInPandas(
        balance_district, _PROPOSAL_SCHEMA
    )


def _zip_workloads(
    sales: DataFrame, addresses: DataFrame, zip_territories: DataFrame
) -> DataFrame:
    """Return each ZIP map row with the code's full prescriber count and its share of the units."""
    prescriber_units = sum_sales(sales, ["prescriber_id"], yearly("trx_unit"))
    per_zip = (
        lookup(prescriber_zips(addresses), prescriber_units, "prescriber_id")
        .groupBy("zip_code")
        .agg(count("*").alias("prescriber_count"), F.sum("trx_unit").alias("trx_unit"))
    )
    return (
        lookup(with_territory_count(zip_territories), per_zip, "zip_code")
        .fillna(0)
        .selectExpr(
            "zip_code",
            "territory_code",
            "prescriber_count",
            "trx_unit / sharers AS trx_unit",
        )
    )
