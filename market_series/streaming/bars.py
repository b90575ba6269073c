"""Streaming jobs for new and corrected daily bars."""

from pyspark.sql import DataFrame, SparkSession

from market_series.functions.series import DAILY
from market_series.operators import bars, indicators
from market_series.parameters import DEFAULT_DAYS, INDICATORS
from market_series.plans.refresh import BarStore, ForecastStore
from market_series.sources import schemas
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs
from market_series.streaming.runner import AVAILABLE_NOW, Pace, run_stream

LATEST_INDICATORS_SCHEMA = (
    f"symbol string, date date, close double, {schemas.double_fields(INDICATORS)}, "
    "tail array<struct<date: date, close: double>>"
)


def stream_bar_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert bar updates into the stored history as they arrive.

    Maintains the `bars` and `rejected_updates` tables.
    """
    market = Market(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    store = BarStore(spark, outputs)
    store.seed(market)
    run_stream(
        "bars",
        market.stream("bar_updates", pace.files_per_batch),
        store.absorb,
        outputs,
        pace,
    )
    return store.bars.read()


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Retrain a symbol's model and republish its forecast whenever an update for it arrives.

    Maintains `next_day_models` and `forecasts` in addition to the `stream_bar_upserts` tables.
    """
    market = Market(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    store = ForecastStore(spark, outputs, days)
    store.seed(market)
    update_stream = market.stream("bar_updates", pace.files_per_batch)
    run_stream("forecasts", update_stream, store.absorb, outputs, pace)
    return store.forecasts.read().filter("refreshed").drop("based_on", "refreshed")


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each symbol's latest indicators in `latest_indicators` as bars arrive.

    Each row also stores its lookback window in `tail`: up to 201 closes, before gap filling. A late
    bar either falls within that window or cannot affect the result.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.table("latest_indicators", LATEST_INDICATORS_SCHEMA, ["symbol"])

    def process_batch(batch_df: DataFrame) -> None:
        stored_df = table.read_matching(batch_df.select("symbol")).selectExpr(
            "symbol", "inline(tail)"
        )
        merged_df = bars.clean_history(
            stored_df.unionByName(batch_df.select(*stored_df.columns))
        )
        table.upsert(_latest_with_tail(merged_df))

    bar_stream = Market(spark, data_dir).stream("daily_bars", pace.files_per_batch)
    run_stream("latest_indicators", bar_stream, process_batch, outputs, pace)
    return table.read().drop("tail")


def _latest_with_tail(closes: DataFrame) -> DataFrame:
    tail_expr = (
        f"collect_list(struct(date, unfilled AS close)) OVER {DAILY.whole} AS tail"
    )
    lookback_df = indicators.trim_to_lookback(closes).selectExpr(
        "*", "close AS unfilled"
    )
    return indicators.get_last_rows(
        indicators.add_indicators(lookback_df).selectExpr("*", tail_expr), 1
    )
