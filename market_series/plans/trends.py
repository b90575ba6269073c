"""Linear trend fitting, forecasting and backtesting."""

from pyspark.sql import DataFrame, SparkSession

from market_series.operators import backtests, trend
from market_series.parameters import DEFAULT_DAYS, FULL_HISTORY_PERIOD, validate_days
from market_series.sources.market import Market


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its time index `t`, the regressor for the trend line."""
    return trend.add_time_index(Market(spark, data_dir).closes())


def fit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of close on time index for each symbol with at least one close."""
    trends_df = trend.fit(time_index(spark, data_dir)).filter("n_train > 0")
    return trends_df.select("symbol", "n_bars", "n_train", "slope", "intercept")


def trend_forecast(
    spark: SparkSession,
    data_dir: str,
    days: int = DEFAULT_DAYS,
    period: str = FULL_HISTORY_PERIOD,
) -> DataFrame:
    """Extrapolate each symbol's trend line over the next `days` calendar days."""
    forecast_df = trend.forecast(Market(spark, data_dir, period).closes(), days)
    return forecast_df.select("symbol", "step", "date", "predicted_close", "rsi")


def trend_by_period(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Fit a trend for each symbol and history period, and predict the close `days` days ahead."""
    validate_days(days)
    market = Market(spark, data_dir)
    trends_df = trend.fit_every_period(market.closes(), market.as_of)
    predictions_df = trend.predict_at_step(trends_df.filter("n_train > 0"), str(days))
    return predictions_df.select(
        "symbol", "period", "n_bars", "slope", "intercept", "predicted_close"
    )


def choose_period(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Find each symbol's history period with the lowest trend error on its held-out latest bars."""
    market = Market(spark, data_dir)
    return backtests.select_best_period(market.closes(), market.as_of, days)


def walk_forward_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its prediction from a trend fitted on all preceding bars."""
    return trend.predict_walk_forward(Market(spark, data_dir).closes())


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly quantiles of the one-step-ahead trend errors across all symbols."""
    return trend.compute_error_quantiles(walk_forward_trend(spark, data_dir))
