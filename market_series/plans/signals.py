"""Trading signals and market summaries derived from the indicators."""

from pyspark.sql import DataFrame, SparkSession

from market_series.operators import signals
from market_series.parameters import DEFAULT_INVESTMENT
from market_series.sources.market import Market


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a symbol's 50-bar and 200-bar moving averages cross."""
    return signals.find_ma_crossovers(Market(spark, data_dir).closes())


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive overbought or oversold bars for each symbol."""
    return signals.find_rsi_episodes(Market(spark, data_dir).closes())


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes outside the Bollinger bands, with their seven-bar forward returns."""
    return signals.find_band_breakouts(Market(spark, data_dir).closes())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, symbols above their moving averages and mean RSI."""
    return signals.compute_market_breadth(Market(spark, data_dir).closes())


def crossover_backtest(
    spark: SparkSession, data_dir: str, investment: int = DEFAULT_INVESTMENT
) -> DataFrame:
    """Backtest the moving average crossover strategy against buy-and-hold for each symbol."""
    return signals.backtest_crossovers(Market(spark, data_dir).closes(), investment)
