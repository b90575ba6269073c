"""Tests for least-squares summary statistics, standalone and as Spark aggregates."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pytest import approx

from market_series.functions.least_squares import Summary
from market_series.operators import same_day
from market_series.parameters import FEATURES
from market_series.sources.market import Market


def fit(*columns):
    model = Summary.of(np.column_stack(columns).astype(float)).fit()
    return [*model.coefficients, model.intercept]


def test_collinear_features_get_minimum_norm_coefficients():
    x = np.arange(5)
    assert fit(x, 2 * x, 5 * x + 1) == approx([1, 2, 1])


def test_numerically_constant_feature_gets_zero_coefficient():
    near_constant = [0.3, 0.1 + 0.2, 0.3, 0.1 + 0.2]
    assert fit(near_constant, [1, 2, 3, 4], [1, 3, 2, 4]) == [
        0,
        approx(0.8),
        approx(0.5),
    ]


def test_constant_label_is_fitted_exactly():
    assert fit(np.arange(7) ** 2, [0.1] * 7) == [0, 0.1]


def test_no_valid_rows_fit_zero_model_and_single_row_fits_intercept_only():
    assert fit([3], [np.nan]) == [0, 0]
    assert fit([3, 4], [12, np.nan]) == [0, 12]


def test_fit_is_numerically_stable_across_feature_scales():
    rng = np.random.default_rng(0)
    price = 1e-4 + 1e-6 * rng.random(100)
    volume = 1e12 * rng.random(100)
    label = 3 * price + 2e-18 * volume + 5e-4
    assert fit(price, volume, label) == approx([3, 2e-18, 5e-4], rel=1e-9, abs=0)


@settings(database=None, derandomize=True)
@given(st.lists(st.integers(0, 40), max_size=6), st.sampled_from([0.0, 0.01]))
def test_merged_partial_summaries_match_full_fit(split_indices, penalty):
    rows = 1000 + np.random.default_rng(1).normal(size=(40, 4)).cumsum(axis=0)
    merged = Summary.merge(
        [Summary.of(chunk) for chunk in np.split(rows, sorted(split_indices))]
    )
    model = merged.fit(penalty)

    assert model.coefficients == approx(
        Summary.of(rows).fit(penalty).coefficients, rel=1e-9
    )
    errors = rows[:, :-1] @ model.coefficients + model.intercept - rows[:, -1]
    assert merged.squared_error(model) == approx(errors @ errors, rel=1e-9)


def test_r2_can_be_negative_and_is_null_for_constant_labels(spark):
    rows = [("A", 1.0, 2.0), ("A", 2.0, 3.0), ("A", 3.0, 4.0), *[("B", 0.1, 2.1)] * 3]
    predictions = spark.createDataFrame(
        rows, "symbol string, label double, prediction double"
    )
    metrics = sorted(map(tuple, same_day.compute_metrics(predictions).collect()))
    assert metrics == [("A", 3, 1, approx(-0.5)), ("B", 3, approx(2), None)]


def test_same_day_model_matches_mllib(spark, awkward_dir):
    enriched_df = Market(spark, awkward_dir).enriched().filter("symbol = 'BUSY'")
    features_df = same_day.split(enriched_df).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    mllib_model = LinearRegression().fit(features_df.filter("is_train"))
    predictions = mllib_model.transform(features_df.filter("NOT is_train"))

    model = same_day.fit(enriched_df).first()
    metrics = same_day.compute_metrics(same_day.score(enriched_df)).first()
    assert [*model.coefficients, model.intercept] == approx(
        [*mllib_model.coefficients, mllib_model.intercept]
    )
    for name in ("rmse", "r2"):
        assert metrics[name] == approx(
            RegressionEvaluator(metricName=name).evaluate(predictions)
        )
