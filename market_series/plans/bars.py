"""Queries over the stored daily bars."""

from pyspark.sql import DataFrame, SparkSession

from market_series.operators import bars, requests
from market_series.parameters import BAR_VALUE_COLUMNS, DEFAULT_PERIOD
from market_series.sources.market import Market


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars for each symbol and trailing period with a valid request."""
    market = Market(spark, data_dir)
    requested_series = requests.get_requested_series(
        requests.check_parameters(market.table("analysis_requests"))
    )
    history = bars.get_requested_history(
        market.table("daily_bars"), requested_series, market.as_of
    )
    period_bars = bars.filter_requested_periods(history, requested_series, market.as_of)
    return period_bars.select("symbol", "period", "date", *BAR_VALUE_COLUMNS)


def filter_period(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return all bars in the trailing period that ends on the latest date."""
    market = Market(spark, data_dir)
    return bars.filter_period(market.bars(), period, market.as_of)


def last_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar and the bar count for each symbol."""
    return bars.get_latest_bars(Market(spark, data_dir).bars())


def audit_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per symbol: duplicates, gaps, invalid prices and staleness."""
    market = Market(spark, data_dir)
    return bars.audit(market.table("daily_bars"), market.as_of)


def candle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the historical candlestick chart."""
    return bars.build_candles(Market(spark, data_dir).bars())
