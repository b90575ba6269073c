"""Training, scoring and validation of the regression models."""

from pyspark.sql import DataFrame, SparkSession

from market_series.execution import cached, run_concurrently
from market_series.functions.expressions import named_exprs
from market_series.operators import models, next_day, same_day, supplied
from market_series.parameters import DEFAULT_PERIOD, FEATURES
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs


def train_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Train, evaluate and save each symbol's same-day and next-day models for the given period.

    Writes `enriched_bars`, `same_day_models`, `next_day_models`, `held_out_predictions` and
    `metrics`. Returns the metrics: one row per symbol, including the next close predicted by the
    saved model. Symbols with no bars in the period have status 'no_data'.
    """
    market = Market(spark, data_dir, period)
    outputs = Outputs(spark, output_dir)

    def fit_and_score(enriched: DataFrame) -> DataFrame:
        fitted_models = outputs.save("same_day_models", same_day.fit(enriched))
        return outputs.save(
            "held_out_predictions", same_day.score_with_models(enriched, fitted_models)
        )

    with cached(market.enriched()) as enriched:
        _, next_day_models, predictions = run_concurrently(
            spark,
            lambda: outputs.save("enriched_bars", enriched),
            lambda: outputs.save("next_day_models", next_day.fit(enriched)),
            lambda: fit_and_score(enriched),
        )
        symbols = market.table("daily_bars").select("symbol").distinct()
        report = _build_training_report(symbols, enriched, next_day_models, predictions)
        return outputs.save("metrics", report)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's nine-feature array and label, as input for other estimators."""
    return same_day.assemble_features(Market(spark, data_dir).enriched())


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-day features and labels with a deterministic 80/20 train/test split."""
    dataset = same_day.split(Market(spark, data_dir).enriched())
    return dataset.select("symbol", "date", *FEATURES, "label", "is_train")


def fit_same_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress each symbol's close on the same day's features. Writes `same_day_models`."""
    fitted_models = same_day.fit(Market(spark, data_dir).enriched())
    return models.explode_terms(
        Outputs(spark, output_dir).save("same_day_models", fitted_models), ["symbol"]
    )


def score_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the close for each test row with the same-day model."""
    return same_day.score(Market(spark, data_dir).enriched())


def same_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test set RMSE and R-squared of each symbol's same-day model."""
    return same_day.compute_metrics(score_same_day(spark, data_dir))


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's first 20 test predictions with the actual closes."""
    return same_day.sample(score_same_day(spark, data_dir))


def cross_validate_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each symbol's same-day model on five different 80/20 splits."""
    return same_day.cross_validate(Market(spark, data_dir).enriched())


def next_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-day training set: each bar's features labelled with the next bar's close."""
    training_set = next_day.build_training_set(Market(spark, data_dir).enriched())
    return training_set.select(
        "symbol", "date", *FEATURES, "target_date", next_day.LABEL
    )


def fit_next_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress each symbol's next close on the current bar's features. Writes `next_day_models`."""
    fitted_models = next_day.fit(Market(spark, data_dir).enriched())
    return models.explode_terms(
        Outputs(spark, output_dir).save("next_day_models", fitted_models), ["symbol"]
    )


def fit_pooled_next_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one next-day model on all symbols to support short histories. Writes `pooled_model`."""
    pooled_model = next_day.fit_pooled(Market(spark, data_dir).enriched())
    return models.explode_terms(
        Outputs(spark, output_dir).save("pooled_model", pooled_model), []
    )


def walk_forward_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly walk-forward errors, retraining the next-day model at each month start."""
    return next_day.evaluate_walk_forward(Market(spark, data_dir).enriched())


def tune_next_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of each ridge penalty and flag the best one per symbol."""
    return next_day.tune_ridge_penalty(Market(spark, data_dir).enriched())


def score_supplied_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate caller-supplied linear models and apply each to its symbol's latest bar."""
    market = Market(spark, data_dir)
    return supplied.score(market.table("supplied_models"), market.history())


def _build_training_report(
    symbols: DataFrame,
    enriched: DataFrame,
    next_day_models: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    latest_feature_exprs = {name: f"max_by({name}, date)" for name in FEATURES}
    symbol_summary = (
        same_day.split(enriched)
        .groupBy("symbol")
        .agg(
            *named_exprs(
                n_bars="count(*)", n_train="count_if(is_train)", **latest_feature_exprs
            )
        )
        .join(next_day_models.select("symbol", "coefficients", "intercept"), "symbol")
        .join(same_day.compute_metrics(predictions), "symbol", "left")
    )
    return symbols.join(symbol_summary, "symbol", "left").selectExpr(
        "symbol",
        "IF(n_bars > 0, 'ok', 'no_data') AS status",
        "coalesce(n_bars, 0) AS n_bars",
        "coalesce(n_train, 0) AS n_train",
        "coalesce(n_bars - n_train, 0) AS n_test",
        "rmse",
        "r2",
        f"{models.fitted_prediction_sql(symbol_summary)} AS next_close",
    )
