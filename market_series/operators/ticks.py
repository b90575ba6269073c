"""Cleaning, aggregation and reconciliation of the tick feed.

A `feed` argument is the raw feed: unpriced ticks are ignored and duplicates are counted once.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.functions.series import TICKS
from market_series.operators.partitioning import repartition_by_row_count
from market_series.operators.skew import HotKeys
from market_series.parameters import TICKER_POINTS

TICK_KEY = TICKS.identity
MINUTE_KEY = ("symbol", "minute_start")
HAS_PRICE = "price IS NOT NULL AND NOT isnan(price)"

# Accuracy for `approx_percentile`: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def filter_priced(feed: DataFrame) -> DataFrame:
    """Drop ticks with a null or NaN price, without deduplicating."""
    return feed.filter(HAS_PRICE)


def clean_ticks(feed: DataFrame) -> DataFrame:
    """Drop unpriced ticks and deduplicate on the tick key."""
    return filter_priced(feed).dropDuplicates(list(TICK_KEY))


def with_date(ticks: DataFrame) -> DataFrame:
    """Add the UTC `date` of each tick."""
    return ticks.selectExpr("*", f"{sql.utc_date('ts')} AS date")


def collect_tick_dates(feed: DataFrame) -> list[datetime.date]:
    """Collect the distinct UTC tick dates. Triggers a Spark job returning only one row per day."""
    return [row.date for row in with_date(feed).select("date").distinct().collect()]


def filter_new_ticks(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the deduplicated ticks of `feed` that are not in `stored`, including unpriced ones.

    A semi join first reduces `stored` to the redelivered ticks. For a small feed, Spark applies it
    during the scan, whereas a plain anti join would shuffle all stored ticks. An initial Spark job
    estimates the size of both inputs, so the task count scales with the data and task size does not.
    """
    hot_keys = HotKeys.find(
        feed.select(*TICK_KEY).union(stored.select(*TICK_KEY)), TICK_KEY
    )
    partitioned = repartition_by_row_count(
        hot_keys.collapse(feed, TICK_KEY), TICK_KEY, hot_keys.n_rows
    )
    incoming = partitioned.dropDuplicates(list(TICK_KEY))
    redelivered = stored.join(incoming, list(TICK_KEY), "left_semi")
    return incoming.join(redelivered, list(TICK_KEY), "left_anti")


def get_recent_ticks(feed: DataFrame, n_ticks: int = TICKER_POINTS) -> DataFrame:
    """Return the latest `n_ticks` ticks per symbol, ranked by `recency` (1 is the most recent).

    Spark applies the limit within each task before shuffling by symbol, so a task emits only a few
    rows per symbol. Duplicates share a rank and are dropped afterwards.
    """
    priced_ticks = filter_priced(feed)
    recency_expr = f"dense_rank() OVER {TICKS.newest_first} AS recency"
    return (
        HotKeys.find(priced_ticks)
        .collapse(priced_ticks, TICK_KEY)
        .selectExpr("symbol", recency_expr, "ts", "seq", "price")
        .filter(f"recency <= {n_ticks}")
        .distinct()
    )


def build_ticker_view(feed: DataFrame, n_ticks: int = TICKER_POINTS) -> DataFrame:
    """Return `get_recent_ticks` with each tick's `direction` from the previous tick in the view."""
    prev_price_expr = f"lead(price) OVER {TICKS.newest_first} AS prev_price"
    with_prev_price = get_recent_ticks(feed, n_ticks).selectExpr("*", prev_price_expr)
    return with_prev_price.selectExpr(
        "* EXCEPT (prev_price)",
        f"{sql.price_direction('price', 'prev_price')} AS direction",
    )


def get_latest_quotes(feed: DataFrame) -> DataFrame:
    """Return each symbol's latest priced tick. Supports streaming with one state row per symbol."""
    latest = (
        filter_priced(feed)
        .groupBy("symbol")
        .agg(*named_exprs(quote="max(struct(ts, seq, price))"))
    )
    return latest.select("symbol", "quote.*")


def daily_bars(feed: DataFrame) -> DataFrame:
    """Aggregate ticks into one OHLCV bar per symbol and UTC day."""
    return _aggregate_ohlcv(with_date(clean_ticks(feed)), "date")


def build_minute_candles(new_ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Build candles for the minutes affected by `new_ticks`, including their `stored` ticks.

    Both inputs must already be cleaned and must have no ticks in common.
    """
    columns = (
        *TICK_KEY,
        "price",
        "quantity",
        f"{sql.truncate_to_minute('ts')} AS minute_start",
    )
    incoming = new_ticks.selectExpr(*columns)
    existing = stored.selectExpr(*columns)
    affected_minutes = incoming.select(*MINUTE_KEY).distinct()
    matching_ticks = HotKeys.find(existing, MINUTE_KEY).join(
        existing, affected_minutes, MINUTE_KEY, TICKS.order, "left_semi"
    )
    bars = _aggregate_ohlcv(incoming.unionByName(matching_ticks), "minute_start")
    return bars.selectExpr("*", f"{sql.classify_candle()} AS candle")


def compute_price_quantiles(feed: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th price percentiles per symbol and UTC day."""
    quantiles_expr = (
        f"approx_percentile(price, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})"
    )
    return (
        with_date(clean_ticks(feed))
        .groupBy("symbol", "date")
        .agg(*named_exprs(n_ticks="count(*)", q=quantiles_expr))
        .selectExpr(
            "symbol", "date", "n_ticks", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def reconcile_with_bars(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare ticks with stored bars, per symbol, on the days that the feed covers."""
    bars_in_scope = bars.filter(
        F.col("date").isin(collect_tick_dates(filter_priced(feed)))
    )
    join_keys = ["symbol", "date"]
    ticks = with_date(clean_ticks(feed))
    tick_stats = (
        HotKeys.find(feed)
        .join(
            ticks,
            bars_in_scope.select(*join_keys, "high", "low"),
            join_keys,
            TICKS.order,
            "left",
        )
        .groupBy(*join_keys)
        .agg(
            *named_exprs(
                n_ticks="count(*)",
                tick_close="max_by(price, struct(ts, seq))",
                n_outside="count_if(price > high OR price < low)",
            )
        )
    )
    bar_closes = bars_in_scope.selectExpr(
        *join_keys, "close AS bar_close", "true AS has_bar"
    )
    return tick_stats.join(bar_closes, join_keys, "full").selectExpr(
        *join_keys,
        """CASE WHEN n_ticks IS NULL THEN 'bar_only'
                WHEN has_bar THEN 'both' ELSE 'ticks_only' END AS status""",
        "coalesce(n_ticks, 0) AS n_ticks",
        "tick_close",
        "bar_close",
        "coalesce(n_outside, 0) AS n_outside",
    )


def _aggregate_ohlcv(distinct_ticks: DataFrame, time_bucket_col: str) -> DataFrame:
    return distinct_ticks.groupBy("symbol", time_bucket_col).agg(
        *named_exprs(
            open="min_by(price, struct(ts, seq))",
            high="max(price)",
            low="min(price)",
            close="max_by(price, struct(ts, seq))",
            volume="coalesce(sum(DOUBLE(quantity)), 0D)",
            n_ticks="count(*)",
        )
    )
