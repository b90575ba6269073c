"""Technical indicator queries over the daily bars."""

from pyspark.sql import DataFrame, SparkSession

from market_series.functions.series import WEEKLY
from market_series.operators import bars, indicators
from market_series.parameters import RSI_WINDOW, FULL_HISTORY_PERIOD
from market_series.sources.market import Market


def add_indicators(
    spark: SparkSession, data_dir: str, period: str = FULL_HISTORY_PERIOD
) -> DataFrame:
    """Return bars with moving averages, RSI and Bollinger bands, forward-filling missing values."""
    return Market(spark, data_dir, period).enriched()


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-bar and 200-bar moving averages of the close."""
    return indicators.with_moving_averages(Market(spark, data_dir).closes())


def relative_strength(
    spark: SparkSession, data_dir: str, length: int = RSI_WINDOW
) -> DataFrame:
    """Compute the RSI over `length` bars, including price changes, gains, losses and averages."""
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length!r}")
    closes = Market(spark, data_dir).closes()
    return indicators.add_rsi(closes, length=length).drop("close")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar mean and standard deviation of the close, and the two-sigma bands."""
    return indicators.add_bollinger_bands(Market(spark, data_dir).closes()).drop(
        "close"
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with missing prices and volume forward-filled."""
    return indicators.forward_fill(Market(spark, data_dir).history())


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close and indicators for market screening."""
    return indicators.compute_latest_indicators(Market(spark, data_dir).closes())


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly bars for long-range charts and add indicators with windows in weeks."""
    weekly_bars = bars.resample_weekly(Market(spark, data_dir).history())
    return indicators.add_indicators(weekly_bars, WEEKLY).drop("bb_mid", "bb_std")
