"""Operators that need all of a symbol's ticks in order.

They take the feed as delivered, ignore unpriced ticks and count copies once. One symbol can have
more ticks than a task can sort, so they all run on `Slices`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.functions.series import TICKS, Series
from market_series.operators import models
from market_series.operators.bars import MAX_BROADCAST_BYTES
from market_series.operators.indicators import add_price_indicators
from market_series.operators.requests import normalize_requests
from market_series.operators.slices import SeriesSlicer
from market_series.operators.ticks import TICK_KEY, filter_priced
from market_series.parameters import MAX_WINDOW, MIN_TRAINING_ROWS

TICK_FEATURES = ("ma50", "ma200", "rsi", "bb_upper", "bb_lower")


def direction(feed: DataFrame) -> DataFrame:
    """Each tick with the one before it and the direction of the move between them."""
    slices = SeriesSlicer(filter_priced(feed), TICKS, lead_in=1)
    moves = _with_direction(slices).filter("NOT borrowed")
    return moves.select(*TICK_KEY, "price", "prev_ts", "prev_price", "direction")


def find_direction_runs(feed: DataFrame) -> DataFrame:
    """Each symbol's unbroken stretches of moves in one direction, numbered from 1."""
    slices = SeriesSlicer(filter_priced(feed), TICKS, lead_in=2)
    window = slices.series
    earlier = f"lag(price, 2) OVER {window.ordered} AS earlier_price"
    # One number for a tick's place in its series, which is cheaper to compare than its time and id.
    place = (
        f"shiftleft(BIGINT(slice), 32) + row_number() OVER {window.ordered} AS place"
    )
    turn = f"BIGINT(NOT direction <=> {sql.price_direction('prev_price', 'earlier_price')}) AS turn"
    moves = (
        _with_direction(slices, earlier, place)
        .filter("NOT borrowed AND prev_price IS NOT NULL")
        .selectExpr("*", turn)
    )
    numbered = slices.carry(moves, "sum", "turn").selectExpr(
        "*", f"coalesce(carried, 0) + sum(turn) OVER {window.so_far} AS run_no"
    )
    return numbered.groupBy("symbol", "run_no", "direction").agg(
        *named_exprs(
            n_moves="count(*)",
            start_ts="min(prev_ts)",
            end_ts="max(ts)",
            start_price="min_by(prev_price, place)",
            end_price="max_by(price, place)",
        )
    )


def indicators(feed: DataFrame) -> DataFrame:
    """The moving averages, RSI and bands at every tick, with frames that count ticks."""
    slices = SeriesSlicer(filter_priced(feed), TICKS, lead_in=MAX_WINDOW - 1)
    enriched = add_price_indicators(slices.split(), slices.series, "price")
    return enriched.filter("NOT borrowed").select(*TICK_KEY, "price", *TICK_FEATURES)


def fit_next_tick(feed: DataFrame) -> DataFrame:
    """The model table of the next price on a tick's indicators, with each `predicted_price`.

    Symbols with too few ticks keep their row, but have neither a model nor a prediction.
    """
    slices = SeriesSlicer(filter_priced(feed), TICKS, lead_in=MAX_WINDOW)
    enriched = add_price_indicators(slices.split(), slices.series, "price")
    # A pair belongs to the slice that owns its second tick.
    target = (
        f"lead(IF(borrowed, NULL, price)) OVER {slices.series.ordered} AS next_price"
    )
    key, *order = slices.series.identity
    pairs = enriched.selectExpr(key, *order, *TICK_FEATURES, target)
    fitted = models.fit_distributed(pairs, key, "next_price", order)
    enough = f"n_train >= {MIN_TRAINING_ROWS}"
    return fitted.selectExpr(
        "symbol",
        "features",
        f"IF({enough}, coefficients, NULL) AS coefficients",
        f"IF({enough}, intercept, NULL) AS intercept",
        "n_train",
        f"IF({enough}, train_rmse, NULL) AS train_rmse",
        f"IF({enough}, {models.fitted_prediction_sql(fitted)}, NULL) AS predicted_price",
    )


def quote_requests(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """The last tick at or before each request, and the shares that its investment would buy.

    Requests are sorted in among the ticks, after those of the same instant, and take the running
    last quote. No request is ever paired with more than one tick.
    """
    timeline = Series(("symbol",), ("ts", "is_request", "id"))
    asked = normalize_requests(requests).selectExpr(
        "symbol",
        "requested_at AS ts",
        "true AS is_request",
        "request_id AS id",
        "investment",
    )
    traded = filter_priced(feed).selectExpr(
        "symbol", "ts", "false AS is_request", "seq AS id", "price"
    )
    events = asked.unionByName(
        _prune_ticks_for_requests(traded, asked), allowMissingColumns=True
    )

    slices = SeriesSlicer(events, timeline)
    tick = "IF(is_request, NULL, struct(ts, id, price))"
    quote = f"coalesce(last({tick}, true) OVER {slices.series.so_far}, carried)"
    return (
        slices.carry(slices.split(), "max", tick)
        .selectExpr("*", f"{quote} AS quote")
        .filter("is_request")
        .selectExpr(
            "id AS request_id",
            "symbol",
            "quote.ts AS quote_ts",
            "quote.price AS quote_price",
            "try_divide(investment, quote.price) AS shares",
        )
    )


def _prune_ticks_for_requests(traded: DataFrame, asked: DataFrame) -> DataFrame:
    """At least the ticks that some request could be quoted from. This runs a job over `asked`.

    Ticks are cut as they are scanned: always at the last request of all, and also at each symbol's
    own if there are few enough symbols to broadcast. Unrequested symbols then go altogether.
    """
    reach = asked.groupBy(*named_exprs(wanted="symbol")).agg(
        *named_exprs(until="max(ts)")
    )
    extent = reach.selectExpr(
        "sum(octet_length(wanted) + 32)", "unix_micros(max(until))"
    )
    n_bytes, last_micros = (value or 0 for value in extent.first())
    in_time = traded.filter(f"ts <= timestamp_micros({last_micros}L)")
    if n_bytes > MAX_BROADCAST_BYTES:
        return in_time
    return in_time.join(
        F.broadcast(reach), F.expr("symbol = wanted AND ts <= until"), "left_semi"
    )


def _with_direction(slices: SeriesSlicer, *further_windows: str) -> DataFrame:
    paired = slices.split().selectExpr(
        "*",
        f"lag(ts) OVER {slices.series.ordered} AS prev_ts",
        f"lag(price) OVER {slices.series.ordered} AS prev_price",
        *further_windows,
    )
    return paired.selectExpr(
        "*", f"{sql.price_direction('price', 'prev_price')} AS direction"
    )
