"""Validate and replay analysis requests, and report on ticker demand."""

from pyspark.sql import DataFrame, SparkSession

from market_series.operators import replay, requests
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply defaults to each request and set its status to 'ok' or the rejection reason.

    Writes `requests/outcome=accepted` and `requests/outcome=refused`.
    """
    market = Market(spark, data_dir)
    requests_df = requests.check_parameters(market.table("analysis_requests"))
    validated_df = requests.validate(
        requests_df, market.table("daily_bars"), market.as_of
    )
    outcomes_df = validated_df.selectExpr(
        "*", "IF(status = 'ok', 'accepted', 'refused') AS outcome"
    )
    return (
        Outputs(spark, output_dir)
        .save("requests", outcomes_df, ["outcome"])
        .drop("outcome")
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's point-in-time trend forecast from the bars known at request time."""
    market = Market(spark, data_dir)
    requests_df = market.table("analysis_requests")
    updates_df = market.table("bar_updates")
    return replay.replay(requests_df, market.bars(), updates_df)


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested tickers that have no daily bars."""
    market = Market(spark, data_dir)
    return requests.find_missing_symbols(
        market.table("analysis_requests"), market.table("daily_bars")
    )


def ticker_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per ticker, to help choose which forecasts to precompute."""
    return requests.estimate_users_per_symbol(
        Market(spark, data_dir).table("analysis_requests")
    )
