"""Tests for the accuracy of approximate aggregates and the objectives of territory rebalancing."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from rxmart.analytics import jobs
from rxmart.analytics.estimates import approx_brand_writers
from rxmart.analytics.rebalance import rebalance_territories
from rxmart.definitions import definition_sql
from tests.support import (
    data_dir,
    create_df,
    collect_rows,
    run_sql,
    sales_row,
    wide_sales,
)


@pytest.fixture(params=["ordinary", "awkward"])
def folder(request, odd_dir):
    return odd_dir if request.param == "awkward" else data_dir("sf0.1")


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.approx_brand_writers, "exact_brand_writers"),
        (jobs.approx_geography_reach, "exact_geography_reach"),
    ],
)
def test_approx_distinct_counts_are_within_tolerance(spark, folder, job, definition):
    estimates = {row[:-1]: row[-1] for row in collect_rows(job(spark, folder))}
    exact_rows = [
        tuple(row.values())
        for row in run_sql(definition_sql(definition), folder).to_pylist()
    ]
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact_rows}, rel=0.05
    )


def test_writer_estimates_are_accurate_when_cardinality_exceeds_sketch_size(spark):
    monthly_sales = spark.range(600_000).selectExpr(
        "string(id div 2) AS prescriber_id",
        "'1' AS product_id",
        "int(id % 2 * 3 + 1) AS month_num",
        "1 AS t_rx_unit",
    )
    products = create_df(spark, "prd_pack_id string, brand_name string", ("1", "A"))
    estimates = approx_brand_writers(monthly_sales, products)
    writers = dict(collect_rows(estimates, "period", "approx_writers"))
    assert writers == pytest.approx(
        dict.fromkeys(["Q1", "Q2", "YEAR"], 300_000), rel=0.05
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    dollars_by_specialty = dict(
        zip(*run_sql(definition_sql("specialty_dollars"), folder).to_pydict().values())
    )
    rows = collect_rows(jobs.approx_prescriber_quantiles(spark, folder))
    assert len({row[:2] for row in rows}) == len(rows) == 5 * len(dollars_by_specialty)
    for specialty, percentile, count, estimate in rows:
        dollars = dollars_by_specialty[specialty]
        min_rank = bisect_left(dollars, estimate) + 1
        max_rank = bisect_right(dollars, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(dollars) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_rebalancing_reduces_district_imbalance_within_move_budget(
    spark, folder, odd_dir
):
    proposal = jobs.rebalance_territories(spark, folder).toPandas()
    zip_map = run_sql(definition_sql("conform_zip_territories"), folder).to_pandas()
    territories = run_sql(definition_sql("resolve_geography"), folder).to_pandas()
    assigned_territories = territories.dropna(subset="district_code")
    district_by_territory = assigned_territories.groupby(
        "territory_code"
    ).district_code.min()

    assert sorted(zip(proposal.zip_code, proposal.current_territory)) == sorted(
        zip(zip_map.zip_code, zip_map.territory_code)
    )
    assert not proposal.duplicated(["zip_code", "proposed_territory"]).any()
    moves = proposal[proposal.moved]
    assert (
        moves.proposed_territory.map(district_by_territory) == moves.district_code
    ).all()
    new_loads = proposal.groupby("proposed_territory").trx_unit.transform("sum")
    assert np.allclose(new_loads, proposal.territory_unit_after)

    load_stddevs = []
    for district, rows in proposal.groupby("district_code"):
        territory_codes = district_by_territory.index[district_by_territory == district]
        before, after = (
            rows.groupby(column).trx_unit.sum().reindex(territory_codes, fill_value=0)
            for column in ("current_territory", "proposed_territory")
        )
        load_stddevs.append((before.std(ddof=0), after.std(ddof=0)))
        remaining_budget = (
            0.25 * rows.prescriber_count.sum() - rows.prescriber_count[rows.moved].sum()
        )
        assert remaining_budget >= 0
        if (after - after.mean()).abs().max() > 0.1 * abs(after.mean()):
            for row in rows[
                ~rows.moved & (rows.prescriber_count <= remaining_budget)
            ].itertuples():
                candidate_loads = after.drop(
                    rows.proposed_territory[rows.zip_code == row.zip_code]
                )
                load_gap = after[row.current_territory] - candidate_loads.min()
                assert (
                    not 0 < row.trx_unit < load_gap - 1e-6
                ), "a helpful move was left undone"

    before, after = np.transpose(load_stddevs)
    assert (after <= before + 1e-9).all()
    if folder != odd_dir:
        assert after.sum() < 0.6 * before.sum()


def test_rebalancing_moves_zip_with_fewest_prescribers(spark):
    prescribers = {"big": ("1", 40), **{f"small{i}": ("2", 10) for i in range(4)}}
    sales = wide_sales(
        spark,
        *[sales_row(name, 1, {1: units}) for name, (_, units) in prescribers.items()],
    )
    addresses = [
        (name.upper(), zip_code) for name, (zip_code, _) in prescribers.items()
    ]
    zip_map = [("1", "BUSY"), ("2", "BUSY"), ("3", "UNLISTED")]
    territories = [("BUSY", "D1"), ("IDLE", "D1"), ("FAR", "D2")]
    proposal = rebalance_territories(
        sales,
        create_df(spark, "prescriber_id string, zip_code string", *addresses),
        create_df(spark, "zip_code string, territory_code string", *zip_map),
        create_df(spark, "territory_code string, district_code string", *territories),
    )
    result = collect_rows(
        proposal, "zip_code", "proposed_territory", "territory_unit_after"
    )
    assert sorted(result) == [
        ("1", "IDLE", 40),
        ("2", "BUSY", 40),
        ("3", "UNLISTED", 0),
    ]
