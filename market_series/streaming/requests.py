"""Streaming job that serves analysis requests."""

from pyspark.sql import DataFrame, SparkSession

from market_series.operators import portfolio, requests, trend
from market_series.sources.keyed_table import Clustering
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs
from market_series.streaming.runner import AVAILABLE_NOW, Pace, run_stream

RESPONSES_SCHEMA = (
    "request_id bigint, symbol string, status string, "
    "end_date date, predicted_close double, portfolio_value double"
)


def stream_analysis_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write one response per request to `answers`: its final trend forecast or rejection reason.

    All trend lines are fitted at startup and saved to `trend_lines`, so a request needs one lookup.
    """
    market = Market(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.table(
        "answers", RESPONSES_SCHEMA, ["request_id"], Clustering("request_id")
    )
    trend_lines_df = outputs.save(
        "trend_lines", trend.fit_every_period(market.closes(), market.as_of)
    )

    def process_batch(batch_df: DataFrame) -> None:
        validated_df = requests.with_trend_lines(
            requests.check_parameters(batch_df), trend_lines_df
        )
        forecast_df = trend.predict_at_step(
            validated_df, "IF(status = 'ok', forecast_days, NULL)"
        )
        responses_df = portfolio.add_portfolio_value(
            forecast_df, "investment"
        ).withColumnRenamed("date", "end_date")
        existing_df = table.read_matching(batch_df.select("request_id"))
        table.upsert(responses_df.join(existing_df, "request_id", "left_anti"))

    request_stream = market.stream("analysis_requests", pace.files_per_batch)
    run_stream("answers", request_stream, process_batch, outputs, pace)
    return table.read()
