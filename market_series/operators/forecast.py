"""Recursive forecasting: apply a linear model to its own predictions, one day at a time.

No indicator looks back beyond the longest window, so each series is first reduced to its forecast
origin: one row with its last bar and trailing closes. This makes the cost of a forecast step
independent of the history length, and the query plan independent of the horizon.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_series.functions import expressions as sql
from market_series.functions.recurrence import future_bars, series_tail_agg
from market_series.functions.series import DAILY, Series
from market_series.operators import indicators, models, next_day, same_day, trend
from market_series.parameters import (
    BAR_VALUE_COLUMNS,
    DEFAULT_DAYS,
    ENRICHED_VALUE_COLUMNS,
    INDICATORS,
    PRICE_TOLERANCE,
)

# Output columns of a forecast bar, in addition to its date.
FORECAST_VALUES = ("predicted_close", "bb_upper", "bb_lower", "rsi")


def get_forecast_origins(filled_df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return the last forward-filled bar per series, with its trailing `closes`, oldest first."""
    return _flatten_origin(filled_df.groupBy(*series.keys).agg(_origin_agg(filled_df)))


def fit_origin_models(enriched_df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Fit a next-day model per series of enriched bars and return it with the forecast origin."""
    return _flatten_origin(next_day.fit_with_origin(enriched_df, series))


def fit_and_score_origin_models(
    enriched_df: DataFrame, series: Series = DAILY
) -> DataFrame:
    """Like `fit_origin_models`, but add the same-day model's `rmse` and `r2` in the same pass."""
    split_df = same_day.split(enriched_df)
    fitted_df = next_day.fit(
        split_df, series, _origin_agg(split_df), same_day.scores(split_df)
    )
    return same_day.with_metrics(_flatten_origin(fitted_df))


def tune_origin_models(enriched_df: DataFrame) -> DataFrame:
    """Like `fit_origin_models`, but regularize each symbol's model with its best ridge penalty."""
    df = next_day.with_best_penalty(enriched_df)
    return _flatten_origin(next_day.fit(df, DAILY, _origin_agg(df), penalty="penalty"))


def roll_forward(
    origin_models_df: DataFrame, days: int | Column = DEFAULT_DAYS
) -> DataFrame:
    """Return one predicted bar, with indicators, per forecast origin and `step`.

    Each origin must have the columns of a valid model. `days` is an integer or a column of valid
    horizons. Steps are calendar days, and predictions are not clamped. The origin's date and close
    become `based_on` and `last_close`, and columns that are not part of a bar pass through.
    """
    columns = origin_models_df.columns
    value_cols = [name for name in BAR_VALUE_COLUMNS if name in columns]
    bar_fields = (
        f"{name if name in value_cols else '0D'} AS {name}"
        for name in BAR_VALUE_COLUMNS
    )
    forecast_path = future_bars(
        bar=F.expr(f"struct({', '.join(bar_fields)})"),
        closes=F.col("closes"),
        model=F.struct("features", "coefficients", "intercept"),
        days=sql.horizon_column(days),
    )
    consumed_cols = {"date", "closes", *ENRICHED_VALUE_COLUMNS, *models.MODEL_COLUMNS}
    passthrough_cols = [name for name in columns if name not in consumed_cols]
    # With an inner explode, Spark would compute each path twice, once to check it is non-empty.
    explode_expr = "posexplode_outer(path) AS (i, bar)"
    return (
        origin_models_df.withColumn("path", forecast_path)
        .selectExpr(
            *passthrough_cols, "date AS based_on", "close AS last_close", explode_expr
        )
        .selectExpr(
            *passthrough_cols,
            "based_on",
            "last_close",
            "i + 1 AS step",
            "date_add(based_on, i + 1) AS date",
            *(f"bar.{name}" for name in (*value_cols, *INDICATORS)),
            "bar.close AS predicted_close",
        )
    )


def recursive(
    bars_df: DataFrame, days: int = DEFAULT_DAYS, series: Series = DAILY
) -> DataFrame:
    """Add indicators, fit the next-day model and forecast each series in a single pass."""
    return roll_forward(
        fit_origin_models(indicators.add_indicators(bars_df, series), series), days
    )


def forecast_all_methods(
    bars_df: DataFrame, days: int = DEFAULT_DAYS, carried: Sequence[str] = ()
) -> DataFrame:
    """Forecast every symbol with each `method` ('recursive', 'trend', 'no_change') in one pass.

    Symbols with no close get only the recursive forecast. See `next_day.fit` for `carried`.
    """
    enriched_df = indicators.add_indicators(trend.with_trend_line(bars_df))
    fitted_df = next_day.fit(
        enriched_df, DAILY, _origin_agg(enriched_df), carried=("line", *carried)
    )
    recursive_df = roll_forward(_flatten_origin(fitted_df), days).selectExpr(
        "symbol",
        *carried,
        "step",
        "last_close",
        "based_on AS last_date",
        "close",
        "line.*",
    )
    unpivot_expr = "stack(3, 'recursive', close, 'trend', predicted_close, 'no_change', last_close)"
    output_cols = ("step", "date", "last_close", "value AS predicted_close", *carried)
    return (
        trend.predict_at_step(recursive_df, "step")
        .selectExpr("*", f"{unpivot_expr} AS (method, value)")
        .filter("method = 'recursive' OR intercept IS NOT NULL")
        .selectExpr("symbol", "method", *output_cols)
    )


def forecast_recursive_and_trend(
    bars_df: DataFrame, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Return the recursive and trend forecasts for every symbol, labeled by `method`."""
    return forecast_all_methods(bars_df, days).filter("method != 'no_change'")


def append_forecast(
    filled_df: DataFrame, forecast_df: DataFrame, series: Series = DAILY
) -> DataFrame:
    """Union forward-filled bars and their forecast into one candle series with a `predicted` flag.

    Historical indicators are computed from forward-filled closes, as in the forecast, so that chart
    overlays are continuous across the boundary.
    """
    history_df = indicators.add_indicators(filled_df, series)
    value_cols = [name for name in ENRICHED_VALUE_COLUMNS if name in history_df.columns]
    actual_df = history_df.selectExpr(
        *series.keys, "date", "false AS predicted", *value_cols
    )
    predicted_df = forecast_df.selectExpr(
        *series.keys, "date", "true AS predicted", *value_cols
    )
    candle = sql.classify_candle(
        flat_within=f"{PRICE_TOLERANCE} * greatest(1, abs(open))"
    )
    return actual_df.unionByName(predicted_df).selectExpr("*", f"{candle} AS candle")


def rank_returns(forecast_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` symbols by expected return per method, given a single forecast step."""
    rank_window = (
        "(PARTITION BY method ORDER BY round(expected_return, 6) DESC, symbol)"
    )
    output_cols = ("symbol", "last_close", "predicted_close", "expected_return")
    return (
        forecast_df.selectExpr(
            "*", "try_divide(predicted_close, last_close) - 1 AS expected_return"
        )
        .selectExpr("method", f"row_number() OVER {rank_window} AS place", *output_cols)
        .filter(f"place <= {top_n}")
    )


def _origin_agg(filled_df: DataFrame) -> Column:
    return series_tail_agg(
        [name for name in BAR_VALUE_COLUMNS if name in filled_df.columns]
    ).alias("origin")


def _flatten_origin(aggregated_df: DataFrame) -> DataFrame:
    return aggregated_df.selectExpr("* EXCEPT (origin)", "origin.*")
