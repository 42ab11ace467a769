"""Predict the probability that a current writer of a pack stops prescribing it next quarter."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from rxmart.models.series import (
    FORECAST_ORIGIN,
    LAGS,
    TRAINING_ORIGIN,
    lag_features_as_of,
    unit_series,
)
from rxmart.operators.aggregation import row_count
from rxmart.operators.reshape import create_literal_df
from rxmart.scratch import materialize
from rxmart.silver.conform import SALES_KEYS

# Discretize recent activity into three small integers to keep feature cardinality low.
_BASE_FEATURES = {
    "idle_months": "case when lag_1 > 0 then 0 when lag_2 > 0 then 1 else 2 end",
    "active_months": " + ".join(f"int({lag} > 0)" for lag in LAGS),
    "volume": f"int(4 * log2(({' + '.join(LAGS)}) / active_months))",
}

# Include interaction terms: inactivity is a stronger signal for high-volume writers.
_FEATURES = (
    "active_months",
    "volume",
    "int(idle_months = 1)",
    "int(idle_months = 2)",
    "int(idle_months = 1) * volume",
    "int(idle_months = 2) * volume",
)


def _current_writers(series: DataFrame, origin: int) -> DataFrame:
    writers = lag_features_as_of(series, origin).where("previous_unit > 0")
    features = [f"{sql} AS {name}" for name, sql in _BASE_FEATURES.items()]
    return writers.selectExpr(
        *SALES_KEYS, "previous_unit", "actual_unit <= 0 AS lapsed", *features
    )


def _fit_risk_model(writers: DataFrame) -> Column:
    """Fit a logistic regression and return the risk as an expression over the base features.

    One aggregation counts writers per feature combination and label, giving under 5,000 rows for
    any input. The optimizer then iterates on those counts, sorted to make training deterministic.
    """
    counts = row_count(writers, [*_BASE_FEATURES, "lapsed"])
    priors = create_literal_df(
        writers.sparkSession,
        [(0, 1, 0, lapsed, 1) for lapsed in (False, True)],
        counts.schema,
    )
    examples = (
        counts.union(priors)
        .repartition(1)
        .sortWithinPartitions(*counts.columns)
        .select(
            array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias("features"),
            col("lapsed").cast("double").alias("label"),
            "row_count",
        )
    )
    estimator = LogisticRegression(weightCol="row_count", regParam=1e-3, tol=1e-4)
    model = estimator.fit(materialize(examples))
    terms = [
        expr(sql) * float(weight) for sql, weight in zip(_FEATURES, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def writer_lapse_risk(sales: DataFrame) -> DataFrame:
    """Return ``risk`` and the ``lapsed`` label per prescriber-pack pair active in months 7 to 9."""
    series = unit_series(sales)
    risk = _fit_risk_model(_current_writers(series, TRAINING_ORIGIN))
    return (
        _current_writers(series, FORECAST_ORIGIN)
        .withColumn("risk", risk)
        .drop(*_BASE_FEATURES)
    )
