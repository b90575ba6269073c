"""Recursive forecast queries and comparisons with the trend forecast."""

from pyspark.sql import DataFrame, SparkSession

from market_series.functions import expressions as sql
from market_series.operators import (
    backtests,
    forecast,
    indicators,
    next_day,
    supplied,
    versions,
)
from market_series.parameters import (
    BAR_VALUE_COLUMNS,
    DEFAULT_DAYS,
    MAX_DAYS,
    FULL_HISTORY_PERIOD,
)
from market_series.sources.market import Market

DEFAULT_TOP_N = 20


def predict_next_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's next bar from its predicted close."""
    bars = forecast.recursive(Market(spark, data_dir).history(), days=1)
    return bars.select("symbol", "date", *BAR_VALUE_COLUMNS)


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    days: int = DEFAULT_DAYS,
    period: str = FULL_HISTORY_PERIOD,
) -> DataFrame:
    """Forecast each symbol's closes, feeding each prediction into the next step's indicators."""
    bars = forecast.recursive(Market(spark, data_dir, period).history(), days)
    return bars.select("symbol", "step", "date", *forecast.FORECAST_VALUES)


def tuned_forecast(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Compute a more stable `recursive_forecast` by refitting with the best ridge penalties."""
    bars = forecast.roll_forward(
        forecast.tune_origin_models(Market(spark, data_dir).enriched()), days
    )
    return bars.select("symbol", "step", "date", *forecast.FORECAST_VALUES)


def pooled_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's next close with the pooled model; one bar per symbol is enough."""
    history = Market(spark, data_dir).history()
    model = next_day.fit_pooled(indicators.add_indicators(history))
    return next_day.predict_pooled(indicators.compute_latest_indicators(history), model)


def supplied_model_forecast(
    spark: SparkSession, data_dir: str, days: int = MAX_DAYS
) -> DataFrame:
    """Forecast bars with each caller-supplied model, over the maximum horizon by default."""
    market = Market(spark, data_dir)
    bars = supplied.forecast_supplied_models(
        market.table("supplied_models"), market.history(), days
    )
    value_columns = ("open", "high", "low", "close", "volume")
    return bars.select("model_id", "symbol", "step", "date", *value_columns)


def extend_series(
    spark: SparkSession,
    data_dir: str,
    days: int = DEFAULT_DAYS,
    period: str = FULL_HISTORY_PERIOD,
) -> DataFrame:
    """Combine history and forecast into one candlestick chart series with indicator overlays."""
    history = Market(spark, data_dir, period).history()
    forecasts = forecast.recursive(history, days)
    return forecast.append_forecast(indicators.forward_fill(history), forecasts)


def rank_forecast_returns(
    spark: SparkSession,
    data_dir: str,
    days: int = DEFAULT_DAYS,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top symbols by forecast return, among those that traded on the latest date."""
    market = Market(spark, data_dir)
    latest_bars = market.bars().filter(
        f"date = {sql.date_literal(market.as_of)} AND close > 0"
    )
    candidate_history = market.history().join(latest_bars, "symbol", "left_semi")
    final_steps = forecast.forecast_recursive_and_trend(candidate_history, days).filter(
        f"step = {days}"
    )
    return forecast.rank_returns(final_steps, places)


def published_forecast_accuracy(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Evaluate forecasts made from the stored history against the bars that arrived later."""
    market = Market(spark, data_dir)
    accepted_updates = versions.get_accepted_updates(market.table("bar_updates"))
    actuals = versions.get_latest_versions(
        accepted_updates, versions.UPDATE_VERSION_COLUMNS
    )
    return backtests.score_published_forecasts(market.history(), actuals, days)


def backtest_forecasts(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Backtest the recursive, trend and naive (no-change) forecasts on each symbol's last bars."""
    return backtests.compare_methods(Market(spark, data_dir).history(), days)
