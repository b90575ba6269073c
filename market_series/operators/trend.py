"""Linear trend forecasting: fit a line to closing prices and extrapolate it."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.functions.series import DAILY, PER_PERIOD, Series
from market_series.operators.bars import explode_periods
from market_series.parameters import DEFAULT_DAYS, NEUTRAL_RSI

# Accuracy for `approx_percentile`: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def add_time_index(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add `t`, the bar's zero-based index in its series, ignoring gaps between dates."""
    return bars.selectExpr("*", f"row_number() OVER {series.ordered} - 1 AS t")


def fit(indexed_bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return each series' least-squares fit of close on `t`, with its last date and close.

    The intercept is evaluated at the series' first bar, so a history can be indexed once with
    `add_time_index` and then split into periods without sorting again.

    Bars with a null close keep their index but are excluded from the fit. A single close gives a
    zero slope, and a series with no closes gets `n_train` 0 and a null intercept.
    """
    slope_expr = "regr_slope(close, t)"
    return indexed_bars.groupBy(*series.keys).agg(
        *named_exprs(
            n_bars="count(*)",
            n_train="count(close)",
            slope=f"coalesce({slope_expr}, 0D)",
            intercept=f"coalesce(regr_intercept(close, t) + {slope_expr} * min(t), max(close))",
            last_date="max(date)",
            last_close=sql.latest_non_null("close"),
        )
    )


def with_trend_line(bars: DataFrame) -> DataFrame:
    """Add the symbol's trend (see `fit`) to each bar as `line`, to share a pass with another fit."""
    over_clause = f"OVER {DAILY.whole}"
    line_expr = f"""struct(
        count(*) {over_clause} AS n_bars,
        coalesce(regr_slope(close, t) {over_clause}, 0D) AS slope,
        coalesce(regr_intercept(close, t) {over_clause}, max(close) {over_clause}) AS intercept) AS line"""
    return add_time_index(bars).selectExpr("* EXCEPT (t)", line_expr)


def fit_every_period(bars: DataFrame, as_of: datetime.date | None) -> DataFrame:
    """Fit one trend line per symbol and lookback `period`."""
    return fit(explode_periods(add_time_index(bars), as_of), PER_PERIOD)


def predict_at_step(trend_lines: DataFrame, step: str) -> DataFrame:
    """Add the `date`, `predicted_close` and `rsi` for `step` calendar days after `last_date`.

    A linear trend does not model momentum, so the RSI is set to neutral.
    """
    return trend_lines.selectExpr(
        "*",
        f"date_add(last_date, {step}) AS date",
        f"intercept + slope * (n_bars - 1 + {step}) AS predicted_close",
        f"{NEUTRAL_RSI}D AS rsi",
    )


def extrapolate(trend_lines: DataFrame, days: int | Column = DEFAULT_DAYS) -> DataFrame:
    """Forecast one row per fitted line and `step`. `days` is an int or a column of valid horizons."""
    steps = F.explode(F.sequence(F.lit(1), sql.horizon_column(days)))
    return predict_at_step(
        trend_lines.filter("n_train > 0").withColumn("step", steps), "step"
    )


def forecast(bars: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Fit and extrapolate a trend line for each symbol."""
    return extrapolate(fit(add_time_index(bars)), days)


def predict_walk_forward(bars: DataFrame) -> DataFrame:
    """Predict each close from a trend line fitted on an expanding window of all earlier closes."""
    trend_lines = (
        add_time_index(bars)
        .filter("close IS NOT NULL")
        .selectExpr(
            "*",
            f"count(*) OVER {DAILY.before} AS n_train",
            f"regr_slope(close, t) OVER {DAILY.before} AS slope",
            f"regr_intercept(close, t) OVER {DAILY.before} AS intercept",
            f"first(close) OVER {DAILY.before} AS first_close",
        )
    )
    prediction_expr = "coalesce(intercept + slope * t, first_close) AS predicted_close"
    return trend_lines.filter("n_train > 0").selectExpr(
        "symbol", "date", "n_train", "close", prediction_expr
    )


def compute_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the relative error per month, across all symbols.

    `predictions` is the output of `predict_walk_forward`.
    """
    relative_error = "abs(predicted_close / close - 1)"
    quantiles_expr = f"approx_percentile({relative_error}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        predictions.filter("close > 0")
        .groupBy(*named_exprs(month_start="trunc(date, 'month')"))
        .agg(*named_exprs(n_forecasts="count(*)", q=quantiles_expr))
        .selectExpr(
            "month_start", "n_forecasts", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
