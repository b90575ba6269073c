"""Same-day model: regress each day's close on that day's features.

The indicators are derived from the close being predicted (target leakage), so the metrics measure
goodness of fit, not forecast accuracy. See `backtests` for forecast accuracy.

All operators take the output of `indicators.add_indicators`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_series.functions import regression
from market_series.functions.expressions import named_exprs
from market_series.functions.series import DAILY, Series
from market_series.operators import models
from market_series.parameters import SAMPLE_ROWS, SPLIT_SEED, TRAIN_FRACTION

HASH_RANGE = 2**32
NUM_FOLDS = 5


def assemble_features(enriched: DataFrame) -> DataFrame:
    """Return each bar's label and an array of its available features for `array_to_vector`."""
    feature_cols = ", ".join(models.get_available_features(enriched))
    return enriched.selectExpr(
        "symbol", "date", f"array({feature_cols}) AS features", "close AS label"
    )


def split(enriched: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add `label`, a pseudo-random `draw` and an `is_train` flag for an 80/20 train/test split.

    `draw` is a hash of the seed, symbol and date. Unlike with `randomSplit`, a row's assignment
    does not depend on the partitioning or on other rows.
    """
    digest = f"md5(concat_ws('|', '{seed}', symbol, STRING(date)))"
    hash_value = f"BIGINT(conv(left({digest}, 8), 16, 10))"
    hashed = enriched.selectExpr("*", "close AS label", f"{hash_value} AS draw")
    return hashed.selectExpr("*", f"draw < {TRAIN_FRACTION * HASH_RANGE}D AS is_train")


def fit(enriched: DataFrame, series: Series = DAILY) -> DataFrame:
    """Fit a model for each series that has training rows and return the model table."""
    return models.fit(split(enriched).filter("is_train"), series.keys, "label")


def score(enriched: DataFrame, series: Series = DAILY) -> DataFrame:
    """Fit each series on its training rows and return a `prediction` for each test row."""
    fitted = models.with_fitted_model(
        split(enriched), series, "IF(is_train, label, NULL)"
    )
    return fitted.filter("NOT is_train AND n_train > 0").selectExpr(
        *series.keys,
        "date",
        "label",
        f"{models.fitted_prediction_sql(enriched)} AS prediction",
    )


def score_with_models(enriched: DataFrame, fitted_models: DataFrame) -> DataFrame:
    """Return the same predictions as `score`, using an existing model table from `fit`."""
    test_rows = split(enriched).filter("NOT is_train").join(fitted_models, "symbol")
    prediction_expr = f"{models.fitted_prediction_sql(enriched)} AS prediction"
    return test_rows.selectExpr("symbol", "date", "label", prediction_expr)


def compute_metrics(predictions: DataFrame, series: Series = DAILY) -> DataFrame:
    """Compute `rmse` and `r2` per series. `r2` can be negative, and is null for constant labels."""
    mean_squared_error = "avg(pow(label - prediction, 2))"
    unexplained_ratio = f"try_divide({mean_squared_error}, var_pop(label))"
    return predictions.groupBy(*series.keys).agg(
        *named_exprs(
            n_test="count(*)",
            rmse=f"sqrt({mean_squared_error})",
            r2=f"IF(min(label) < max(label), 1 - {unexplained_ratio}, NULL)",
        )
    )


def scores(split_df: DataFrame) -> Column:
    """Aggregate `split` output into holdout errors for `with_metrics`, without scoring each row."""
    observations = regression.build_observation(
        models.get_available_features(split_df), "label"
    )
    return regression.holdout_errors(observations, "is_train").alias("holdout")


def with_metrics(aggregated: DataFrame) -> DataFrame:
    """Derive `rmse` and `r2` from `scores`. Both are null if the training or test set is empty."""
    sse = "IF(holdout[0].n_train > 0, holdout[0].sse, NULL)"
    return aggregated.selectExpr(
        "* EXCEPT (holdout)",
        f"sqrt(try_divide({sse}, holdout[0].n_test)) AS rmse",
        f"1 - try_divide({sse}, holdout[0].sst) AS r2",
    )


def sample(
    predictions: DataFrame, series: Series = DAILY, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each series' earliest `size` predictions for inspection, numbered by `sample_no`."""
    row_number_expr = f"row_number() OVER {series.ordered} AS sample_no"
    numbered = predictions.selectExpr(
        *series.keys, row_number_expr, "date", "prediction", "label"
    )
    return numbered.filter(f"sample_no <= {size}")


def cross_validate(enriched: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Compute `rmse` and `r2` per symbol and held-out fold.

    With five folds, the last fold is the test set of `split`.
    """
    observations = regression.build_observation(
        models.get_available_features(enriched), "label"
    )
    fold_errors = (
        split(enriched)
        .selectExpr("*", f"INT(draw * {n_folds} DIV {HASH_RANGE}) AS fold")
        .groupBy("symbol")
        .agg(regression.cross_validation_errors(observations, "fold").alias("folds"))
        .select("symbol", F.inline("folds"))
    )
    metrics = named_exprs(
        rmse="sqrt(try_divide(sse, n_test))", r2="1 - try_divide(sse, sst)"
    )
    return fold_errors.select("symbol", "fold", "n_train", "n_test", *metrics)
