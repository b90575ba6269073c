"""Portfolio queries: current, historical and forecast valuations, and risk."""

from pyspark.sql import DataFrame, SparkSession

from market_series.operators import forecast, portfolio, risk
from market_series.operators.skew import HotKeys
from market_series.parameters import (
    DEFAULT_DAYS,
    DEFAULT_INVESTMENT,
    DEFAULT_PERIOD,
    FULL_HISTORY_PERIOD,
    validate_investment,
)
from market_series.sources.market import Market


def portfolio_path(
    spark: SparkSession,
    data_dir: str,
    days: int = DEFAULT_DAYS,
    investment: int = DEFAULT_INVESTMENT,
    period: str = FULL_HISTORY_PERIOD,
) -> DataFrame:
    """Project the value of an investment in each symbol using the recursive and trend forecasts."""
    validate_investment(investment)
    forecasts = forecast.forecast_recursive_and_trend(
        Market(spark, data_dir, period).history(), days
    )
    return portfolio.add_portfolio_value(forecasts, investment).drop("last_close")


def value_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each holding at the latest close."""
    market = Market(spark, data_dir)
    holdings = market.table("holdings")
    holding_values = portfolio.value_holdings(
        holdings, market.table("daily_bars"), HotKeys.find(holdings)
    )
    return holding_values.drop("bought_on", "investment")


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's portfolio value on every trading day since their first purchase."""
    market = Market(spark, data_dir)
    holdings = market.table("holdings")
    bars = market.table("daily_bars")
    hot_symbols = HotKeys.find(holdings)
    hot_users = HotKeys.find(holdings, ["user_id"])
    return portfolio.history(holdings, bars, market.as_of, hot_symbols, hot_users)


def portfolio_risk(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate each user's one-day portfolio risk by historical simulation over `period`."""
    market = Market(spark, data_dir)
    holdings = market.table("holdings")
    bars = market.table("daily_bars")
    hot_symbols = HotKeys.find(holdings)
    hot_users = HotKeys.find(holdings, ["user_id"])
    positions = portfolio.positions(
        portfolio.value_holdings(holdings, bars, hot_symbols)
    )
    daily_returns = risk.compute_daily_returns(market.closes(), period, market.as_of)
    n_days = risk.count_scenarios(bars, period, market.as_of)
    return risk.compute_one_day_risk(
        positions, daily_returns, n_days, hot_symbols, hot_users
    )


def user_portfolio_forecast(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Project each user's portfolio value using the recursive forecasts of their symbols."""
    market = Market(spark, data_dir)
    holdings = market.table("holdings")
    hot_symbols = HotKeys.find(holdings)
    holding_values = portfolio.value_holdings(
        holdings, market.table("daily_bars"), hot_symbols
    )
    held_symbol_history = market.history().join(
        holdings.select("symbol").distinct(), "symbol", "left_semi"
    )
    forecasts = forecast.recursive(held_symbol_history, days)
    return portfolio.forecast_positions(
        portfolio.positions(holding_values), forecasts, hot_symbols
    )
