"""Evaluate the models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rxmart.definitions import definition_sql
from rxmart.models import jobs
from rxmart.models.forecast import forecast_quarter_units
from rxmart.models.lapse import writer_lapse_risk
from rxmart.models.recommend import recommend_brands
from rxmart.models.segments import prescriber_segments
from rxmart.models.specialty import predict_specialty
from rxmart.operators.skew import ROWS_PER_TASK_SETTING
from rxmart.silver.extract import Extract
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    data_dir,
    create_df,
    max_plan_metric,
    collect_rows,
    run_sql,
    sales_row,
    settings,
    wide_sales,
)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def monthly(folder):
    return run_sql(definition_sql("pack_sales"), folder).to_pandas()


def small_products(spark):
    schema = "prd_pack_id string, market_code string, brand_name string"
    return create_df(
        spark, schema, ("1", "HEART", "A"), ("2", "SKIN", "B"), ("3", "SKIN", "C")
    )


def test_forecast_beats_previous_quarter_baseline(spark, folder, monthly):
    result = jobs.forecast_quarter_units(spark, folder).toPandas()
    holdout = monthly[monthly.month_num >= 10]
    actual = holdout.groupby(["prescriber_id", "product_id"]).t_rx_unit.sum()

    assert result.set_index(
        ["prescriber_id", "product_id"]
    ).actual_unit.to_dict() == dict(actual)
    assert np.isfinite(result.forecast_unit).all() and (result.forecast_unit >= 0).all()
    mae = (result.actual_unit - result.forecast_unit).abs().mean()
    assert mae < (result.actual_unit - result.previous_unit).abs().mean()


def test_lapse_risk_meets_auc_and_calibration_thresholds(spark, folder):
    result = jobs.writer_lapse_risk(spark, folder).toPandas()
    num_lapsed = result.lapsed.sum()
    num_retained = (~result.lapsed).sum()
    u_statistic = (
        result.risk.rank()[result.lapsed].sum() - num_lapsed * (num_lapsed + 1) / 2
    )

    assert result.risk.between(0, 1).all() and (result.previous_unit > 0).all()
    assert u_statistic / (num_lapsed * num_retained) > 0.8
    assert abs(result.risk.mean() - result.lapsed.mean()) < 0.05


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (
            lambda sales, _: forecast_quarter_units(sales),
            ("product_id", "forecast_unit"),
        ),
        (lambda sales, _: writer_lapse_risk(sales), ("product_id", "risk")),
        (recommend_brands, ("brand_rank", "brand_name", "score")),
    ],
    ids=["forecast", "lapse", "recommend"],
)
def test_holdout_quarter_does_not_leak_into_predictions(spark, model, columns):
    extract = Extract(spark, data_dir("sf0.001"))
    noise = {
        f"month_{m}_trx_unit": F.hash("product_id", lit(m)) % 50 for m in (10, 11, 12)
    }
    results = [
        sorted(collect_rows(model(sales, extract.packs), "prescriber_id", *columns))
        for sales in (extract.sales, extract.sales.withColumns(noise))
    ]
    assert results[0] and results[0] == results[1]


def test_segments_are_compact_and_converged(spark, folder, monthly):
    result = (
        jobs.prescriber_segments(spark, folder).toPandas().set_index("prescriber_id")
    )
    units = monthly.groupby(["prescriber_id", "market_code"]).t_rx_unit.sum()
    units = units[units > 0].unstack(fill_value=0)
    assert dict(result.trx_unit) == dict(units.sum(axis=1))

    market_mix = units.div(units.sum(axis=1), axis=0).loc[result.index]
    centroids = market_mix.groupby(result.segment).mean()
    distances = np.linalg.norm(
        market_mix.to_numpy()[:, None] - centroids.to_numpy()[None], axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert np.allclose(
        distances[np.arange(len(result)), result.segment], result.distance
    )
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.99
    assert (result.distance**2).sum() < 0.7 * (
        (market_mix - market_mix.mean()) ** 2
    ).to_numpy().sum()


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    rows = [
        sales_row("a", 1, {1: 2}),
        sales_row("b", 1, {5: 9}),
        sales_row("c", 2, {1: 1}),
    ]
    rows += [sales_row("returns", 1, {1: -4}), sales_row("unknown", 9, {1: 4})]
    result = prescriber_segments(wide_sales(spark, *rows), small_products(spark))
    assignments = {
        row.prescriber_id: (row.segment, row.distance) for row in result.collect()
    }
    assert set(assignments) == {"A", "B", "C"}
    assert assignments["A"] == assignments["B"] != assignments["C"]


def test_specialty_prediction_beats_majority_class_baseline(spark, folder, monthly):
    result = jobs.predict_specialty(spark, folder).toPandas()
    labelled = result.dropna(subset="known_specialty")

    assert sorted(result.prescriber_id) == sorted(set(monthly.prescriber_id))
    assert set(result.predicted_specialty) <= set(labelled.known_specialty)
    accuracy = (labelled.known_specialty == labelled.predicted_specialty).mean()
    assert accuracy > labelled.known_specialty.value_counts(normalize=True).max() + 0.4


def test_own_label_does_not_leak_into_specialty_prediction(spark):
    sales = wide_sales(
        spark, *[sales_row(name, 1) for name in "abx"], sales_row("c", 2)
    )

    def get_predictions(*profiles):
        prescribers = create_df(
            spark, "prescriber_id string, specialty string", *profiles
        )
        result = predict_specialty(sales, prescribers, small_products(spark))
        return dict(collect_rows(result, "prescriber_id", "predicted_specialty"))

    other_profiles = [("A", "CARDIOLOGY"), ("B", "CARDIOLOGY"), ("C", "DERMATOLOGY")]
    for own_label in ("CARDIOLOGY", "DERMATOLOGY", "UNIQUE", "", None):
        assert get_predictions(*other_profiles, ("X", own_label))["X"] == "CARDIOLOGY"
    assert get_predictions(("X", "ONLY")) == {
        "A": "ONLY",
        "B": "ONLY",
        "C": "ONLY",
        "X": None,
    }
    assert set(get_predictions().values()) == {None}


def test_recommendations_predict_adoptions_better_than_random(spark, folder, monthly):
    extract = Extract(spark, folder)
    result = recommend_brands(extract.sales, extract.packs).toPandas()

    def get_prescribed_pairs(sales):
        units = sales.groupby(["prescriber_id", "brand_name"]).t_rx_unit.sum()
        return set(units[units > 0].index)

    train_pairs = get_prescribed_pairs(monthly[monthly.month_num <= 9])
    holdout_pairs = get_prescribed_pairs(monthly[monthly.month_num > 9])
    brands = {brand for _, brand in train_pairs}
    candidate_counts = (
        len(brands)
        - pd.Series([prescriber for prescriber, _ in train_pairs]).value_counts()
    )
    adoptions = {
        pair
        for pair in holdout_pairs - train_pairs
        if pair[0] in candidate_counts and pair[1] in brands
    }
    recommended = set(zip(result.prescriber_id, result.brand_name))

    assert (
        len(recommended) == len(result) == 5 * len(candidate_counts)
        and not recommended & train_pairs
    )
    ranked = result.sort_values(["score", "brand_name"], ascending=[False, True])
    assert (ranked.groupby("prescriber_id").cumcount() + 1 == ranked.brand_rank).all()
    expected_random_hits = sum(
        5 / candidate_counts[prescriber] for prescriber, _ in adoptions
    )
    assert len(recommended & adoptions) > 8 * expected_random_hits


def test_recommendations_handle_fewer_candidates_than_top_k(spark):
    rows = [sales_row("all", pack, {1: 1}) for pack in (1, 2, 3)] + [
        sales_row("one", 1, {9: 1})
    ]
    rows += [sales_row("late", 1, {10: 1}), sales_row("returned", 1, {1: 2, 2: -2})]
    result = recommend_brands(wide_sales(spark, *rows), small_products(spark))
    assert_rows(result.drop("score"), ("ONE", 1, "B"), ("ONE", 2, "C"))


def make_random_sales(spark, num_prescribers, num_brands):
    """Return sales and product DataFrames with up to eight pseudo-random brands per prescriber."""
    sales = spark.range(8 * num_prescribers).selectExpr(
        "string(id div 8) prescriber_id",
        f"string(pmod(hash(id), {num_brands})) product_id",
    )
    products = spark.range(num_brands).selectExpr(
        "string(id) prd_pack_id", "string(id) brand_name"
    )
    return sales.selectExpr("*", "1 AS month_num", "1 AS t_rx_unit"), products


def test_recommendations_avoid_prescriber_brand_cross_join(spark):
    result = recommend_brands(*make_random_sales(spark, 2_000, 100))
    assert 5 * 2_000 <= max_plan_metric(result, "numOutputRows") < 20 * 2_000


@pytest.mark.parametrize(
    "limits", [{}, {**LARGE_DATA_SETTINGS, ROWS_PER_TASK_SETTING: 500}]
)
def test_recommendations_match_brute_force_top_k(spark, limits):
    sales, products = make_random_sales(spark, 700, 60)
    sales_pdf = sales.toPandas()
    interactions = pd.crosstab(sales_pdf.prescriber_id, sales_pdf.product_id).clip(
        upper=1
    )
    prescriber_counts = interactions.sum().to_numpy()
    lift = (
        interactions.T @ interactions
        - prescriber_counts[:, None] / 700 * prescriber_counts
    ) / (prescriber_counts[:, None] + 20)
    weights = (lift.clip(lower=0) / 1e-12).astype("int64")
    scores = (
        interactions @ weights
        + (0.001 * prescriber_counts / 700 / 1e-12).astype("int64")
    ) * 1e-12
    expected = [
        (prescriber, rank, *candidate)
        for prescriber, candidate_scores in scores.where(interactions == 0).iterrows()
        for rank, candidate in enumerate(candidate_scores.nlargest(5).items(), 1)
    ]
    with settings(spark, limits):
        assert_rows(recommend_brands(sales, products), *expected)


def test_models_handle_high_cardinality_brands_markets_and_specialties(spark):
    """Prescriber n prescribes only pack n // 3; pack 12,000 is rarer than all lower-numbered packs."""
    packs = spark.range(12_002).selectExpr("string(id) AS prd_pack_id")
    products = packs.selectExpr(
        "*", "prd_pack_id AS brand_name", "prd_pack_id AS market_code"
    )
    common_sales = spark.range(36_000).selectExpr(
        "string(id) prescriber_id", "string(id div 3) product_id"
    )
    rare_sales = create_df(
        spark,
        common_sales.schema,
        ("both", "12000"),
        ("both", "12001"),
        ("one", "12000"),
    )
    sales = common_sales.union(rare_sales).selectExpr(
        "*", "1 AS month_num", "1 AS t_rx_unit"
    )

    recommendations = recommend_brands(sales, products).where("prescriber_id = 'one'")
    expected = [(1, "12001"), (2, "0"), (3, "1"), (4, "10"), (5, "100")]
    assert_rows(recommendations.select("brand_rank", "brand_name"), *expected)
    predictions = predict_specialty(
        sales, common_sales.toDF("prescriber_id", "specialty"), products
    )
    assert predictions.where("known_specialty = predicted_specialty").count() == 36_000
    assert prescriber_segments(sales, products).count() == 36_002
