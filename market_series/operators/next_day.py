"""The next-day model: predict the next bar's close from the current bar's features.

All operators expect the output of `indicators.add_indicators`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from market_series.functions import regression
from market_series.functions.recurrence import series_tail_type, compute_series_tails
from market_series.functions.series import DAILY, Series
from market_series.functions.series_batches import (
    cast_to_doubles,
    batch_to_matrix,
    aggregate_series,
)
from market_series.operators import models
from market_series.operators.selection import RMSE_TOLERANCE, flag_best_trial
from market_series.parameters import BAR_VALUE_COLUMNS, MIN_TRAINING_ROWS

PENALTY_EXPONENTS = (-4, -3, -2, -1, 0)
LABEL = "target_next_close"


def build_training_set(enriched_df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add `target_date` and `target_next_close` from the next bar; drop each series' last bar."""
    return _with_target(enriched_df, series).filter("target_date IS NOT NULL")


def fit(
    enriched_df: DataFrame,
    series: Series = DAILY,
    *extra_aggs: Column,
    penalty: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Fit one model per series. A single-bar series has no training rows and gets the zero model.

    `carried` names columns that are constant within a series and pass through to the model table.
    """
    labeled_df = _with_target(enriched_df, series)
    return models.fit(
        labeled_df, (*series.keys, *carried), LABEL, *extra_aggs, penalty=penalty
    )


def fit_with_origin(enriched_df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Like `fit`, but process many series per batch and add each series' tail as `origin`."""
    features = models.get_available_features(enriched_df)
    value_cols = [name for name in BAR_VALUE_COLUMNS if name in enriched_df.columns]

    def fit_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> list[pa.Array]:
        observations = batch_to_matrix(batch, [*features, "close"])
        observations[:-1, -1] = observations[1:, -1]
        observations[bounds[1:] - 1, -1] = np.nan
        tails = compute_series_tails(batch.select(["date", *value_cols]), bounds)
        return [tails, regression.fit_per_group(observations, bounds)]

    schema = (
        StructType()
        .add("origin", series_tail_type(value_cols))
        .add("model", regression.MODEL_TYPE)
    )
    inputs = {"date": F.col("date"), **cast_to_doubles(*value_cols, *features)}
    return models.unpack_model(
        aggregate_series(enriched_df, fit_batch, schema, series, **inputs), features
    )


def fit_pooled(enriched_df: DataFrame) -> DataFrame:
    """Fit one model across all symbols and return a single-row model table.

    The model uses the features from `normalize_features` and predicts the ratio of the next close
    to the current close.
    """
    training_df = normalize_features(
        build_training_set(enriched_df).filter("close > 0")
    )
    # An all-null row is ignored by the fit, but guarantees a model row when the input is empty.
    placeholder_df = enriched_df.sparkSession.range(1, numPartitions=1).select()
    pooled_df = training_df.unionByName(
        placeholder_df, allowMissingColumns=True
    ).withColumn("pool", F.lit(0))
    return models.fit_distributed(pooled_df, "pool", f"{LABEL} / close").drop("pool")


def predict_pooled(enriched_df: DataFrame, pooled_model_df: DataFrame) -> DataFrame:
    """Predict each bar's next close with the `fit_pooled` model; null unless `close` > 0."""
    model = pooled_model_df.select(F.struct("coefficients", "intercept")).scalar()
    scoring_df = (
        normalize_features(enriched_df)
        .withColumn("model", model)
        .select("*", "model.*")
    )
    prediction = (
        f"close * {models.fitted_prediction_sql(enriched_df)} AS predicted_close"
    )
    return scoring_df.selectExpr(
        "symbol", "date AS based_on", "close AS last_close", prediction
    )


def normalize_features(enriched_df: DataFrame) -> DataFrame:
    """Divide price features by the close (null unless it is positive) and log-transform volume."""
    non_price_exprs = {"volume": "ln(1 + greatest(volume, 0))", "rsi": "rsi"}
    scaled_cols = {
        name: F.expr(non_price_exprs.get(name, f"{name} / IF(close > 0, close, NULL)"))
        for name in models.get_available_features(enriched_df)
    }
    return enriched_df.withColumns(scaled_cols)


def evaluate_walk_forward(enriched_df: DataFrame) -> DataFrame:
    """Retrain at the start of each month and compare its RMSE with the no-change baseline."""
    observations = regression.build_observation(
        models.get_available_features(enriched_df), LABEL
    )
    errors_df = (
        build_training_set(enriched_df)
        .selectExpr("*", "trunc(target_date, 'month') AS month")
        .groupBy("symbol")
        .agg(
            regression.walk_forward_errors(observations, "month", "close").alias(
                "months"
            )
        )
        .select("symbol", F.inline("months"))
    )
    return errors_df.filter(f"n_train >= {MIN_TRAINING_ROWS}").selectExpr(
        "symbol",
        "start AS month_start",
        "n_train",
        "n_test",
        "sqrt(try_divide(sse, n_test)) AS rmse",
        "sqrt(try_divide(baseline_sse, n_test)) AS no_change_rmse",
    )


def tune_ridge_penalty(enriched_df: DataFrame) -> DataFrame:
    """Evaluate ridge penalties per symbol on a chronological 80/20 train/validation split.

    Ties go to the strongest penalty.
    """
    trials_df = (
        _split_for_tuning(enriched_df)
        .groupBy("symbol")
        .agg(_validation_errors(enriched_df).alias("trials"))
        .selectExpr("symbol", "posexplode(trials) AS (i, trial)")
        .filter(f"trial.n_train >= {MIN_TRAINING_ROWS}")
        .selectExpr(
            "symbol",
            f"array{PENALTY_EXPONENTS}[i] AS penalty_exponent",
            "sqrt(try_divide(trial.sse, trial.n_test)) AS rmse",
        )
    )
    return flag_best_trial(trials_df, preference="-penalty_exponent")


def with_best_penalty(enriched_df: DataFrame) -> DataFrame:
    """Add the `penalty` that `tune_ridge_penalty` selects, or the strongest for short histories."""
    trials = _validation_errors(enriched_df).over(Window.partitionBy("symbol"))
    rmse_exprs = {
        exponent: f"sqrt(try_divide(trials[{i}].sse, trials[{i}].n_test))"
        for i, exponent in enumerate(PENALTY_EXPONENTS)
    }
    candidates = (
        f"IF({rmse} <= lowest + {RMSE_TOLERANCE}, {e}, NULL)"
        for e, rmse in rmse_exprs.items()
    )
    best_exponent = f"IF(trials[0].n_train >= {MIN_TRAINING_ROWS}, greatest({', '.join(candidates)}), NULL)"
    return (
        _split_for_tuning(enriched_df)
        .withColumn("trials", trials)
        .selectExpr("*", f"least({', '.join(rmse_exprs.values())}) AS lowest")
        .selectExpr(
            *enriched_df.columns,
            f"pow(10, coalesce({best_exponent}, {max(rmse_exprs)})) AS penalty",
        )
    )


def _split_for_tuning(enriched_df: DataFrame) -> DataFrame:
    is_train = f"row_number() OVER {DAILY.ordered} <= (count(*) OVER {DAILY.whole} - 1) * 4 DIV 5"
    return _with_target(enriched_df.selectExpr("*", f"{is_train} AS is_train"), DAILY)


def _validation_errors(enriched_df: DataFrame) -> Column:
    observations = regression.build_observation(
        models.get_available_features(enriched_df), LABEL
    )
    penalties = [10.0**exponent for exponent in PENALTY_EXPONENTS]
    return regression.holdout_errors(observations, "is_train", penalties)


def _with_target(enriched_df: DataFrame, series: Series) -> DataFrame:
    return enriched_df.selectExpr(
        "*",
        f"lead(date) OVER {series.ordered} AS target_date",
        f"lead(close) OVER {series.ordered} AS {LABEL}",
    )
