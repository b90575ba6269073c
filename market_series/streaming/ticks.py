"""Streaming jobs that maintain live views of the tick feed."""

from pyspark.sql import DataFrame, SparkSession

from market_series.execution import cached
from market_series.functions import expressions as sql
from market_series.operators import alerts, portfolio, ticks
from market_series.operators.skew import HotKeys
from market_series.sources.keyed_table import BY_DATE, Clustering
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs
from market_series.sources.tick_archive import TickArchive
from market_series.streaming.runner import AVAILABLE_NOW, Pace, run_stream

TICKER_SCHEMA = "symbol string, recency int, ts timestamp, seq bigint, price double, direction string"
MINUTE_CANDLES_SCHEMA = (
    "symbol string, minute_start timestamp, open double, high double, low double, close double, "
    "volume double, n_ticks bigint, candle string"
)
BY_MINUTE = Clustering("minute_start", sql.utc_date("minute_start"))
ALERTS_SCHEMA = (
    "symbol string, date date, side string, first_ts timestamp, extreme_price double"
)
QUOTES_SCHEMA = "symbol string, ts timestamp, seq bigint, price double"
PORTFOLIO_VALUES_SCHEMA = "user_id bigint, n_holdings bigint, n_live bigint, portfolio_value double, latest_ts timestamp"


def stream_ticker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each symbol's latest price, price direction and last 50 ticks in `ticker`.

    Each batch overwrites the whole view. No other state is needed, because a tick outside the
    latest 50 can never re-enter the view.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.table("ticker", TICKER_SCHEMA, ["symbol"])

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = batch_df.select(*ticks.TICK_KEY, "price")
        existing_df = table.read().select(*incoming_df.columns)
        table.replace_all(ticks.build_ticker_view(existing_df.unionByName(incoming_df)))

    tick_stream = Market(spark, data_dir).stream("ticks", pace.files_per_batch)
    run_stream("ticker", tick_stream, process_batch, outputs, pace)
    return table.read()


def stream_tick_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated ticks to `tick_archive` and return counts per symbol and date."""
    outputs = Outputs(spark, output_dir)
    archive = TickArchive(spark, outputs.path("tick_archive"))

    def process_batch(batch_df: DataFrame) -> None:
        archive.append(
            ticks.filter_new_ticks(batch_df, archive.read_possible_copies(batch_df))
        )

    tick_stream = Market(spark, data_dir).stream("ticks", pace.files_per_batch)
    run_stream("tick_archive", tick_stream, process_batch, outputs, pace)
    return archive.inventory()


def stream_minute_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one-minute candles in `minute_candles`.

    Ticks are deduplicated against `candle_ticks` to avoid double-counting volume. They are appended
    only after their candles are rebuilt, so a batch that fails between the writes is safe to retry.
    """
    outputs = Outputs(spark, output_dir)
    archive = TickArchive(spark, outputs.path("candle_ticks"))
    table = outputs.table(
        "minute_candles", MINUTE_CANDLES_SCHEMA, ticks.MINUTE_KEY, BY_MINUTE
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            ticks.filter_new_ticks(batch_df, archive.read_possible_copies(batch_df))
        ) as new_ticks_df:
            stored_df = archive.read_minutes_of(new_ticks_df)
            table.upsert(ticks.build_minute_candles(new_ticks_df, stored_df))
            archive.append(new_ticks_df)

    tick_stream = Market(spark, data_dir).stream("ticks", pace.files_per_batch)
    run_stream(
        "minute_candles", ticks.filter_priced(tick_stream), process_batch, outputs, pace
    )
    return table.read()


def stream_band_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Record breaches of the previous trading day's Bollinger Bands in `band_alerts`.

    The bands are computed once at startup and saved to `bands`.
    """
    market = Market(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("band_alerts", ALERTS_SCHEMA, alerts.ALERT_KEY, BY_DATE)
    # Sort by expiry so each batch can use Parquet statistics to skip expired bands.
    sorted_bands_df = alerts.get_effective_bands(market.closes()).sortWithinPartitions(
        "until"
    )
    bands_df = outputs.save("bands", sorted_bands_df)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(alerts.detect_breaches(batch_df, bands_df)) as breaches_df:
            existing_df = table.read_matching(breaches_df.select(*alerts.ALERT_KEY))
            table.upsert(alerts.merge_alerts(existing_df.unionByName(breaches_df)))

    run_stream(
        "band_alerts",
        market.stream("ticks", pace.files_per_batch),
        process_batch,
        outputs,
        pace,
    )
    return table.read()


def stream_portfolio_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's portfolio value at the latest prices in `portfolio_values`.

    Holdings are aggregated into `positions` at startup. Streaming state holds one quote per symbol,
    published to `quotes`. Each batch revalues only the portfolios holding a symbol traded in it.
    """
    market = Market(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    quotes_table = outputs.table("quotes", QUOTES_SCHEMA, ["symbol"])
    values_table = outputs.table(
        "portfolio_values", PORTFOLIO_VALUES_SCHEMA, ["user_id"]
    )

    holdings_df = market.table("holdings")
    hot_symbols = HotKeys.find(holdings_df)
    hot_users = HotKeys.find(holdings_df, ["user_id"])
    holding_values_df = portfolio.value_holdings(
        holdings_df, market.table("daily_bars"), hot_symbols
    )
    positions_df = outputs.save("positions", portfolio.positions(holding_values_df))
    values_table.replace_all(
        portfolio.value_live_positions(positions_df, quotes_table.read(), hot_symbols)
    )

    def process_batch(batch_df: DataFrame) -> None:
        updated_quotes_df = quotes_table.upsert(batch_df)
        repriced_df = hot_symbols.join(
            positions_df, updated_quotes_df, ["symbol"], ["user_id"], "left_semi"
        )
        user_ids_df = repriced_df.select("user_id").distinct()
        affected_df = hot_users.join(
            positions_df, user_ids_df, ["user_id"], ["symbol"], "left_semi"
        )
        values_table.upsert(
            portfolio.value_live_positions(
                affected_df, quotes_table.read(), hot_symbols
            )
        )

    tick_stream = market.stream("ticks", pace.files_per_batch)
    run_stream(
        "portfolio_values",
        ticks.get_latest_quotes(tick_stream),
        process_batch,
        outputs,
        pace,
    )
    return values_table.read()
