"""Trading signals and summary statistics derived from technical indicators."""

from pyspark.sql import DataFrame

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.functions.series import DAILY
from market_series.operators.indicators import (
    add_bollinger_bands,
    with_moving_averages,
    add_rsi,
)
from market_series.parameters import (
    DEFAULT_DAYS,
    DEFAULT_INVESTMENT,
    validate_investment,
)

# The standard RSI thresholds of 70 and 30, widened so that floating-point noise cannot trigger a
# signal for a value exactly on a threshold.
OVERBOUGHT_THRESHOLD = 70.000001
OVERSOLD_THRESHOLD = 29.999999


def find_ma_crossovers(bars: DataFrame) -> DataFrame:
    """Return the bars where `ma50` crosses above (golden cross) or below (death cross) `ma200`."""
    crossovers = _with_crossing(bars).filter("crossing IS NOT NULL")
    return crossovers.select("symbol", "date", "crossing", "close", "ma50", "ma200")


def backtest_crossovers(
    bars: DataFrame, investment: float = DEFAULT_INVESTMENT
) -> DataFrame:
    """Backtest buying on golden crosses and selling on death crosses against buy-and-hold.

    Trades execute only at positive closes. Every trade uses the full balance, so the growth factor
    is the product of the sell prices divided by the product of the buy prices.
    """
    validate_investment(investment)
    is_holding = f"coalesce(last(crossing = 'golden', true) OVER {DAILY.before}, false)"
    tradable_bars = (
        _with_crossing(bars)
        .filter("close > 0")
        .selectExpr("symbol", "date", "close", "crossing", f"{is_holding} AS holding")
    )
    is_buy = "crossing = 'golden' AND NOT holding"
    is_sell = "crossing = 'death' AND holding"
    totals = tradable_bars.groupBy("symbol").agg(
        *named_exprs(
            n_buys=f"count_if({is_buy})",
            n_sells=f"count_if({is_sell})",
            growth=f"sum(CASE WHEN {is_sell} THEN ln(close) WHEN {is_buy} THEN -ln(close) ELSE 0 END)",
            first_price="min_by(close, date)",
            final_price="max_by(close, date)",
        )
    )
    return totals.selectExpr(
        "symbol",
        "n_buys",
        f"{investment} * exp(growth + IF(n_buys > n_sells, ln(final_price), 0)) AS strategy_value",
        f"{investment} * final_price / first_price AS hold_value",
    )


def find_rsi_episodes(bars: DataFrame) -> DataFrame:
    """Return one row per symbol and run of consecutive overbought or oversold bars."""
    classified = add_rsi(bars).selectExpr(
        "symbol",
        "date",
        "rsi",
        f"CASE WHEN rsi > {OVERBOUGHT_THRESHOLD} THEN 1 WHEN rsi < {OVERSOLD_THRESHOLD} THEN -1 ELSE 0 END AS side",
    )
    episode_bars = (
        classified.selectExpr(
            "*",
            f"side != lag(side, 1, 0) OVER {DAILY.ordered} AS enters",
            f"lead(date) OVER {DAILY.ordered} IS NULL AS is_last",
        )
        .filter("side != 0")
        .selectExpr(
            "*", f"max(IF(enters, date, NULL)) OVER {DAILY.so_far} AS start_date"
        )
    )
    return episode_bars.groupBy("symbol", "start_date").agg(
        *named_exprs(
            end_date="max(date)",
            zone="IF(max(side) > 0, 'overbought', 'oversold')",
            n_bars="count(*)",
            extreme_rsi="IF(max(side) > 0, max(rsi), min(rsi))",
            ongoing="any(is_last)",
        )
    )


def find_band_breakouts(bars: DataFrame, bars_ahead: int = DEFAULT_DAYS) -> DataFrame:
    """Return closes outside the Bollinger bands, with the forward return over `bars_ahead` bars."""
    future_close = f"lead(close, {bars_ahead}) OVER {DAILY.ordered}"
    return (
        add_bollinger_bands(bars)
        .selectExpr(
            "symbol",
            "date",
            f"{sql.band_breach_side('close')} AS side",
            "close",
            "bb_upper",
            "bb_lower",
            f"try_divide({future_close}, close) - 1 AS forward_return",
        )
        .filter("side IS NOT NULL")
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count the priced symbols that rose, fell or closed above their moving averages each day."""
    priced_bars = add_rsi(with_moving_averages(bars)).filter("close IS NOT NULL")
    return priced_bars.groupBy("date").agg(
        *named_exprs(
            n_symbols="count(*)",
            n_up="count_if(delta > 0)",
            n_down="count_if(delta < 0)",
            n_above_ma50=f"count_if({sql.exceeds_with_tolerance('close', 'ma50', 'ma50')})",
            n_above_ma200=f"count_if({sql.exceeds_with_tolerance('close', 'ma200', 'ma200')})",
            mean_rsi="avg(rsi)",
        )
    )


def _with_crossing(bars: DataFrame) -> DataFrame:
    """Add `crossing` to every bar. `side` is null where the averages are equal within tolerance."""
    side_expr = f"""CASE WHEN {sql.exceeds_with_tolerance("ma50", "ma200", "ma200")} THEN 1
                    WHEN {sql.exceeds_with_tolerance("ma200", "ma50", "ma200")} THEN -1 END"""
    crossing_expr = f"""CASE WHEN side != last(side, true) OVER {DAILY.before}
                        THEN IF(side > 0, 'golden', 'death') END"""
    with_side = with_moving_averages(bars).selectExpr("*", f"{side_expr} AS side")
    return with_side.selectExpr("*", f"{crossing_expr} AS crossing")
