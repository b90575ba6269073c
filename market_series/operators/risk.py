"""One-day risk metrics for current holdings, computed by historical simulation."""

import datetime

from pyspark.sql import DataFrame

from market_series.functions.expressions import named_exprs
from market_series.functions.series import DAILY
from market_series.operators.bars import filter_period
from market_series.operators.skew import HotKeys

# The tail is the worst 1 / TAIL_DENOMINATOR of the scenarios, rounded up.
TAIL_DENOMINATOR = 20


def count_scenarios(bars: DataFrame, period: str, as_of: datetime.date | None) -> int:
    """Count the distinct bar dates in the period across all symbols. Triggers a Spark job."""
    return filter_period(bars, period, as_of).select("date").distinct().count()


def compute_daily_returns(
    closes: DataFrame, period: str, as_of: datetime.date | None
) -> DataFrame:
    """Collect each symbol's non-zero daily returns in the period into a `moves` array.

    Each return is relative to the previous positive close.
    """
    return_expr = f"close / lag(close) OVER {DAILY.ordered} - 1 AS change"
    returns = (
        closes.filter("close > 0")
        .selectExpr("symbol", "date", return_expr)
        .filter("change != 0")
    )
    period_returns = filter_period(returns, period, as_of)
    return period_returns.groupBy("symbol").agg(
        *named_exprs(moves="collect_list(struct(date, change))")
    )


def compute_one_day_risk(
    positions: DataFrame,
    returns: DataFrame,
    n_days: int,
    hot_symbols: HotKeys,
    hot_users: HotKeys,
) -> DataFrame:
    """Compute each user's P&L standard deviation, value at risk and expected shortfall.

    Uses `n_days` historical scenarios; a day without a return has zero P&L. Returns are joined to
    positions as a single array and only exploded just before aggregation. `hot_symbols` and
    `hot_users` identify the skewed keys to salt.
    """
    exposures = positions.selectExpr(
        "user_id", "symbol", "n_holdings", "shares * last_close AS value"
    )
    partitioned = hot_users.spread(
        hot_symbols.join(exposures, returns, ["symbol"], ["user_id"], "left"),
        ["symbol"],
    )
    # A sentinel 100% return with a null date lets the same sums total the holding counts and values.
    scenarios = "array_prepend(coalesce(moves, array()), struct(DATE(NULL) AS date, 1D AS change))"
    tail_gains = f"slice(gains, 1, {-(-n_days // TAIL_DENOMINATOR)})"
    mean_sql = "try_divide(aggregate({0}, 0D, (total, gain) -> total + gain), size({0}))".format
    sum_of_squares = (
        "aggregate(gains, 0D, (total, gain) -> total + pow(gain - mean, 2))"
    )
    return (
        partitioned.selectExpr("user_id", "n_holdings", "value", f"inline({scenarios})")
        .groupBy("user_id", "date")
        .agg(*named_exprs(n_holdings="sum(n_holdings)", gain="sum(value * change)"))
        .groupBy("user_id")
        .agg(
            *named_exprs(
                n_holdings="max(n_holdings)",
                current_value="max(gain) FILTER (WHERE date IS NULL)",
                gains="sort_array(concat(collect_list(gain) FILTER (WHERE date IS NOT NULL), "
                f"array_repeat(0D, INT({n_days} - count(date)))))",
            )
        )
        .selectExpr("*", f"{mean_sql('gains')} AS mean")
        .selectExpr(
            "user_id",
            "n_holdings",
            "current_value",
            f"{n_days}L AS n_days",
            # Referencing `mean` twice stops Spark from inlining it and recomputing it per element.
            f"nvl2(mean, sqrt(try_divide({sum_of_squares}, {n_days - 1})), NULL) AS gain_std",
            f"0 - array_max({tail_gains}) AS value_at_risk",
            f"0 - {mean_sql(tail_gains)} AS expected_shortfall",
        )
    )
