"""Evaluate forecasts against held-out bars."""

import datetime

from pyspark.sql import DataFrame

from market_series.functions.expressions import named_exprs
from market_series.functions.series import DAILY, PER_PERIOD
from market_series.operators import forecast, trend
from market_series.operators.bars import explode_periods
from market_series.operators.selection import flag_best_trial
from market_series.parameters import DEFAULT_DAYS, PERIODS, validate_days


def compare_methods(bars: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Compute the errors of both forecasts and a naive baseline on each symbol's last bars."""
    predictions = forecast.forecast_all_methods(
        _hold_out_last_bars(bars, days), days, carried=["hidden"]
    )
    return _compute_error_metrics(_with_actual_close(predictions), "method")


def score_published_forecasts(
    bars: DataFrame, new_bars: DataFrame, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Evaluate each method's forecast from `bars` against the actual closes in `new_bars`."""
    actuals = new_bars.selectExpr("symbol", "date", "close AS actual")
    predictions = forecast.forecast_all_methods(bars, days)
    return _compute_error_metrics(
        predictions.join(actuals, ["symbol", "date"], "left"), "method"
    )


def select_best_period(
    bars: DataFrame, as_of: datetime.date | None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Compute the trend's holdout error per period and flag the best. Ties go to the shortest."""
    training_bars = explode_periods(
        trend.add_time_index(_hold_out_last_bars(bars, days)), as_of
    )
    trend_lines = trend.fit(training_bars, PER_PERIOD.split_by("hidden"))
    errors = _compute_error_metrics(
        _with_actual_close(trend.extrapolate(trend_lines, days)), "period"
    )
    period_rank = f"find_in_set(period, '{','.join(PERIODS)}')"
    return flag_best_trial(
        errors.select("symbol", "period", "rmse"), preference=period_rank
    )


def _hold_out_last_bars(bars: DataFrame, horizon: int) -> DataFrame:
    """Drop each symbol's last `horizon` bars and attach their closes as the array column `hidden`.

    A series is kept only if it has at least one training close and one held-out close.
    """
    validate_days(horizon)
    next_closes = ", ".join(
        f"lead(close, {step + 1}) OVER {DAILY.ordered}" for step in range(horizon)
    )
    return (
        bars.selectExpr(
            "*",
            f"array({next_closes}) AS ahead",
            f"lead(date, {horizon}) OVER {DAILY.ordered} AS later",
        )
        .filter("later IS NOT NULL")
        .selectExpr(
            *bars.columns,
            f"last(ahead) OVER {DAILY.whole} AS hidden",
            f"count(close) OVER {DAILY.whole} AS n_closes",
        )
        .filter("n_closes > 0 AND array_max(hidden) IS NOT NULL")
        .drop("n_closes")
    )


def _with_actual_close(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr("*", "hidden[step - 1] AS actual")


def _compute_error_metrics(predictions: DataFrame, group_column: str) -> DataFrame:
    return predictions.groupBy("symbol", group_column).agg(
        *named_exprs(
            n_scored="count(actual)",
            rmse="sqrt(avg(pow(predicted_close - actual, 2)))",
            mae="avg(abs(predicted_close - actual))",
        )
    )
