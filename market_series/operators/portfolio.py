"""Buy-and-hold portfolio valuation. Shares are fractional; fees and exchange rates are ignored.

`bars_df` contains raw bars. `hot_symbols` holds the skewed symbols in the holdings, and is passed
in so that a job with several joins detects them only once.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.functions.series import DAILY
from market_series.operators.as_of import get_closes_as_of
from market_series.operators.bars import clean_history
from market_series.operators.skew import HotKeys


def add_portfolio_value(forecast_df: DataFrame, investment: float | str) -> DataFrame:
    """Add the `shares` that `investment` (an amount or a column name) buys at `last_close`.

    Also add their `portfolio_value` at `predicted_close`. Both are null if the last close is 0.
    """
    shares = f"try_divide({investment}, last_close)"
    value = f"{shares} * predicted_close"
    return forecast_df.select("*", *named_exprs(shares=shares, portfolio_value=value))


def value_holdings(
    holdings_df: DataFrame, bars_df: DataFrame, hot_symbols: HotKeys
) -> DataFrame:
    """Add each holding's `purchase_close`, `shares`, `last_close` and `current_value`."""
    closes_df = get_closes_as_of(
        holdings_df.selectExpr("symbol", "bought_on AS date"), bars_df
    )
    # A struct join key is null-safe, so holdings with no purchase date still get a last close.
    prices_df = closes_df.selectExpr(
        "symbol",
        "struct(date AS bought_on) AS purchase",
        "close AS purchase_close",
        "last_close",
    )
    keyed_df = holdings_df.selectExpr("*", "struct(bought_on) AS purchase")
    shares = (
        "IF(investment > 0 AND purchase_close > 0, investment / purchase_close, NULL)"
    )
    return (
        hot_symbols.join(keyed_df, prices_df, ["symbol", "purchase"], ["holding_id"])
        .selectExpr(
            *holdings_df.columns, "purchase_close", f"{shares} AS shares", "last_close"
        )
        .selectExpr("*", "shares * last_close AS current_value")
    )


def positions(valued_holdings_df: DataFrame) -> DataFrame:
    """Aggregate valued holdings by user and symbol, excluding those with null `shares`."""
    return (
        valued_holdings_df.filter("shares IS NOT NULL")
        .groupBy("user_id", "symbol")
        .agg(
            *named_exprs(
                n_holdings="count(*)",
                shares="sum(shares)",
                last_close="max(last_close)",
            )
        )
    )


def forecast_positions(
    positions_df: DataFrame, forecast_df: DataFrame, hot_symbols: HotKeys
) -> DataFrame:
    """Return the current and forecast value of each user's positions per forecast `step`."""
    prices_df = forecast_df.select("symbol", "step", "predicted_close")
    return (
        hot_symbols.join(positions_df, prices_df, ["symbol"], ["user_id"])
        .groupBy("user_id", "step")
        .agg(
            *named_exprs(
                n_holdings="sum(n_holdings)",
                current_value="sum(shares * last_close)",
                forecast_value="sum(shares * predicted_close)",
            )
        )
    )


def value_live_positions(
    positions_df: DataFrame, quotes_df: DataFrame, hot_symbols: HotKeys
) -> DataFrame:
    """Value each user's positions at the quoted `price`, falling back to the last close."""
    return (
        hot_symbols.join(positions_df, quotes_df, ["symbol"], ["user_id"], "left")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                n_holdings="sum(n_holdings)",
                n_live="sum(IF(price IS NULL, 0, n_holdings))",
                portfolio_value="sum(shares * coalesce(price, last_close))",
                latest_ts="max(ts)",
            )
        )
    )


def history(
    holdings_df: DataFrame,
    bars_df: DataFrame,
    as_of: datetime.date | None,
    hot_symbols: HotKeys,
    hot_users: HotKeys,
) -> DataFrame:
    """Return each user's portfolio value on every trading day from the first purchase to `as_of`.

    Holdings are joined to prices by month, which shuffles about 1/20 of the rows of a daily join.
    Daily rows are exploded only in the task that aggregates them for the user. `hot_users` holds
    the skewed user keys.
    """
    end_date = sql.date_literal(as_of)
    holding_months_df = (
        value_holdings(holdings_df, bars_df, hot_symbols)
        .filter(f"shares IS NOT NULL AND bought_on <= {end_date}")
        .selectExpr(
            "*",
            f"explode(sequence({_month_index_sql('bought_on')}, {_month_index_sql(end_date)})) AS month",
        )
    )
    prices_df = _monthly_prices(holdings_df, bars_df, end_date)
    joined_df = hot_symbols.join(
        holding_months_df, prices_df, ["symbol", "month"], ["holding_id"]
    )
    return (
        hot_users.spread(joined_df, ["holding_id"])
        .selectExpr("user_id", "bought_on", "investment", "shares", "inline(days)")
        .filter("date >= bought_on")
        .groupBy("user_id", "date")
        .agg(
            *named_exprs(
                n_holdings="count(*)",
                invested="sum(DOUBLE(investment))",
                portfolio_value="sum(shares * close)",
            )
        )
    )


def _monthly_prices(
    holdings_df: DataFrame, bars_df: DataFrame, end_date: str
) -> DataFrame:
    """Collect each trading day's as-of close into a `days` array per held symbol and month."""
    first_purchases_df = holdings_df.groupBy("symbol").agg(
        *named_exprs(since="min(bought_on)")
    )
    # Safe to broadcast: at most one row per calendar day, regardless of the number of symbols.
    trading_days_df = F.broadcast(bars_df.select("date").distinct())
    valid_until = f"least(date_sub(lead(date) OVER {DAILY.ordered}, 1), {end_date})"
    return (
        clean_history(bars_df)
        .filter("close IS NOT NULL")
        .selectExpr("symbol", "date", "close", f"{valid_until} AS until")
        .join(first_purchases_df, "symbol")
        .filter("until >= since AND until >= date")
        .selectExpr(
            "symbol", "close", "explode(sequence(greatest(date, since), until)) AS date"
        )
        .join(trading_days_df, "date", "left_semi")
        .groupBy("symbol", *named_exprs(month=_month_index_sql("date")))
        .agg(*named_exprs(days="collect_list(struct(date, close))"))
    )


def _month_index_sql(date_expr: str) -> str:
    return f"year({date_expr}) * 12 + month({date_expr})"
