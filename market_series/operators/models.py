"""Fit and apply linear models, one per key.

A model table has key columns, `features`, `coefficients` and `intercept`; fitted models also have
`n_train` and `train_rmse`. Each model includes its feature names, so it can be stored and applied
later, and callers can supply their own models with the same schema.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from market_series.functions import regression
from market_series.functions.series import Series
from market_series.functions.series_batches import (
    cast_to_doubles,
    batch_to_matrix,
    transform_series,
)
from market_series.parameters import ENRICHED_VALUE_COLUMNS, FEATURES

MODEL_COLUMNS = ("features", "coefficients", "intercept", "n_train", "train_rmse")

# SQL predicate that checks whether a model table row can be used for prediction.
IS_VALID_MODEL = """coalesce(
    array_size(features) = array_size(coefficients)
    AND forall(features, name -> name IS NOT NULL)
    AND forall(array_append(coefficients, intercept), x -> x IS NOT NULL AND NOT isnan(x)),
    false)"""


def get_available_features(df: DataFrame) -> list[str]:
    """Return the standard features present in `df`, in `FEATURES` order."""
    return [name for name in FEATURES if name in df.columns]


def fit(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    *extra_aggs: Column,
    penalty: str | None = None,
) -> DataFrame:
    """Regress `label` on the available features and return a model table, for bounded-size groups.

    `extra_aggs` are additional Arrow aggregates to compute in the same pass. `penalty` optionally
    names a column with each group's ridge penalty.
    """
    features = get_available_features(df)
    model = regression.least_squares_agg(
        regression.build_observation(features, label), penalty
    )
    return unpack_model(
        df.groupBy(*keys).agg(*extra_aggs, model.alias("model")), features
    )


def with_fitted_model(df: DataFrame, series: Series, label: str) -> DataFrame:
    """Like `fit`, but add the model columns to every row of the series.

    Joining the model table back would recompute `df`.
    """
    features = get_available_features(df)

    def fit_and_repeat_models(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.Array:
        models = regression.fit_per_group(
            batch_to_matrix(batch, [*features, "label"]), bounds
        )
        return models.take(np.repeat(np.arange(len(models)), np.diff(bounds)))

    if series.position:
        inputs = cast_to_doubles(*features) | {"label": F.expr(f"DOUBLE({label})")}
        model = transform_series(
            fit_and_repeat_models, regression.MODEL_TYPE, series, **inputs
        )
    else:
        observation = regression.build_observation(features, label)
        model = regression.least_squares_agg(observation).over(
            Window.partitionBy(*series.keys)
        )
    return unpack_model(df.withColumn("model", model), features)


def unpack_model(fitted_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Flatten the `model` struct, fitted on `features`, into model table columns."""
    return fitted_df.selectExpr(
        "* EXCEPT (model)", f"{_string_array_sql(features)} AS features", "model.*"
    )


def fit_distributed(
    df: DataFrame, key: str, label: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Fit one model per group and return a model table, for groups of any size.

    Each task pre-aggregates its rows into one summary per group, so only summaries are shuffled.
    With `order_by`, the result also includes the features of each group's last row for prediction.
    """
    features = get_available_features(df)
    observation = regression.build_observation(features, label)
    observations_df = df.select(key, *order_by, observation.alias("observation"))
    summaries_df = observations_df.sortWithinPartitions(key, *order_by).mapInArrow(
        partial(regression.summarise_runs, key=key),
        StructType(
            [*observations_df.schema, StructField("summary", regression.SUMMARY_TYPE)]
        ),
    )
    fitted_df = summaries_df.groupBy(key).agg(
        regression.fit_from_summaries(F.collect_list("summary")).alias("model"),
        F.max_by("observation", F.struct(key, *order_by)).alias("last"),
    )
    last_features = (
        (f"last[{i}] AS {name}" for i, name in enumerate(features)) if order_by else ()
    )
    return fitted_df.selectExpr(
        key, f"{_string_array_sql(features)} AS features", "model.*", *last_features
    )


def fitted_prediction_sql(df: DataFrame) -> str:
    """Build SQL to apply each row's model, which must have been fitted on the columns of `df`."""
    terms = (
        f"coefficients[{i}] * {name}"
        for i, name in enumerate(get_available_features(df))
    )
    return f"({' + '.join(['intercept', *terms])})"


def prediction_by_name_sql(df: DataFrame) -> str:
    """Build SQL to apply any valid model by feature name. Unknown features are treated as 0."""
    cases = " ".join(
        f"WHEN '{c}' THEN {c}" for c in ENRICHED_VALUE_COLUMNS if c in df.columns
    )
    terms = f"zip_with(features, coefficients, (name, x) -> x * CASE name {cases} ELSE 0D END)"
    return f"aggregate({terms}, intercept, (total, term) -> total + term)"


def explode_terms(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode a fitted model table into one row per `term`: each feature and the intercept."""
    term_map = """map_from_arrays(
        array_append(features, 'intercept'), array_append(coefficients, intercept))"""
    return models_df.selectExpr(
        *keys, f"explode({term_map}) AS (term, coefficient)", "n_train"
    )


def _string_array_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, columns))})"
