"""Batch jobs over the tick feed."""

from pyspark.sql import DataFrame, SparkSession

from market_series.operators import tick_series, ticks
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs


def tick_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its previous tick and the direction of the price change."""
    return tick_series.direction(Market(spark, data_dir).table("ticks"))


def recent_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 ticks for each symbol."""
    return ticks.get_recent_ticks(Market(spark, data_dir).table("ticks"))


def tick_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's ticks into runs of consecutive moves in the same direction."""
    return tick_series.find_direction_runs(Market(spark, data_dir).table("ticks"))


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, RSI and Bollinger bands for each tick."""
    return tick_series.indicators(Market(spark, data_dir).table("ticks"))


def tick_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily price range and median using quantiles robust to outliers."""
    return ticks.compute_price_quantiles(Market(spark, data_dir).table("ticks"))


def ticks_to_daily_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ticks into daily bars, overwriting only the date partitions present in the feed.

    Writes `daily_bars.parquet`, so `output_dir` can be used as `data_dir` for the bar jobs.
    """
    bars_df = ticks.daily_bars(Market(spark, data_dir).table("ticks"))
    outputs = Outputs(spark, output_dir)
    return outputs.save(
        "daily_bars.parquet", bars_df, ["date"], keep_other_partitions=True
    )


def fit_next_tick(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model per symbol on tick indicators to predict the next price. Writes `tick_models`."""
    models_df = tick_series.fit_next_tick(Market(spark, data_dir).table("ticks"))
    stored_df = Outputs(spark, output_dir).save("tick_models", models_df)
    return stored_df.select("symbol", "n_train", "train_rmse", "predicted_price")


def quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price as of each request, and the shares its investment would buy."""
    market = Market(spark, data_dir)
    return tick_series.quote_requests(
        market.table("analysis_requests"), market.table("ticks")
    )


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tick feed with the stored daily bars by symbol and date."""
    market = Market(spark, data_dir)
    return ticks.reconcile_with_bars(market.table("ticks"), market.bars())
