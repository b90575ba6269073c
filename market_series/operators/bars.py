"""Cleaning, selecting and summarising daily bars."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.functions.series import DAILY, Series
from market_series.operators.partitioning import deduplicate_series
from market_series.operators.skew import HotKeys
from market_series.parameters import (
    BAR_VALUE_COLUMNS,
    PERIOD_MONTHS,
    PERIODS,
    PROVIDER_DATE,
    PROVIDER_FIELDS,
    FULL_HISTORY_PERIOD,
    validate_period,
)

MAX_BROADCAST_BYTES = 32 << 20


def conform_bars(rows: DataFrame) -> DataFrame:
    """Bring a table with a `symbol` and a provider's or our own column names to the bar schema.

    Known columns keep their order and others are dropped. Dates become `date`, where a malformed
    one is an error, and values become doubles with null for NaN. Absent values stay absent.
    """
    # A needless alias would keep the two sides of a union from sharing one shuffle.
    names = {PROVIDER_DATE: "date", **PROVIDER_FIELDS}.items()
    renamed = rows.withColumnsRenamed(
        {old: new for old, new in names if new not in rows.columns}
    )
    typed = {
        "symbol": "symbol",
        "date": (
            "date"
            if ("date", "date") in renamed.dtypes
            else "CAST(date AS DATE) AS date"
        ),
        **{name: f"{sql.nan_to_null(name)} AS {name}" for name in BAR_VALUE_COLUMNS},
    }
    if absent := {"symbol", "date", "close"}.difference(renamed.columns):
        raise ValueError(f"bars need the columns {', '.join(sorted(absent))}")
    return renamed.selectExpr(*(typed[c] for c in renamed.columns if c in typed))


def clean_bars(rows: DataFrame) -> DataFrame:
    """One conformed bar per symbol and date. Copies collapse before they are shuffled."""
    return conform_bars(rows).dropDuplicates(["symbol", "date"])


def clean_history(
    rows: DataFrame, narrow: Callable[[DataFrame], DataFrame] = lambda bars: bars
) -> DataFrame:
    """The rows of `clean_bars`, partitioned and sorted for work on each symbol's series.

    `narrow` may drop bars before they are shuffled.
    """
    # Joins would infer this filter for some uses only, which then could not share one shuffle.
    conformed = conform_bars(rows).filter("symbol IS NOT NULL")
    flooded = HotKeys.find(conformed)
    collapsed = flooded.collapse(narrow(conformed), DAILY.identity)
    return deduplicate_series(collapsed, DAILY, flooded.n_rows)


def get_latest_date(bars: DataFrame) -> datetime.date | None:
    """The last date of any symbol, from which periods count back. This runs a job."""
    return bars.agg(F.max("date")).first()[0]


def in_period(date: str, period: str, as_of: datetime.date | None) -> str:
    """SQL for whether `date` lies in the trailing `period` that ends on `as_of`, ends included."""
    end = sql.date_literal(as_of)
    return f"({date} <= {end} AND {on_or_after_period_start(date, period, end)})"


def on_or_after_period_start(date: str, period: str, end: str) -> str:
    """SQL for whether `date` is not before the start of the `period` that ends on `end`."""
    starts = (
        f"WHEN '{name}' THEN add_months({end}, -{n})"
        for name, n in PERIOD_MONTHS.items()
    )
    return f"({period} = '{FULL_HISTORY_PERIOD}' OR {date} >= CASE {period} {' '.join(starts)} END)"


def filter_period(
    bars: DataFrame, period: str, as_of: datetime.date | None
) -> DataFrame:
    """The bars of one period. The bounds are constants, so they reach the scan."""
    validate_period(period)
    return bars.filter(in_period("date", f"'{period}'", as_of))


def explode_periods(bars: DataFrame, as_of: datetime.date | None) -> DataFrame:
    """Each bar once for every `period` that it lies in."""
    periods = ", ".join(f"'{period}'" for period in PERIODS)
    candidates = bars.selectExpr("*", f"explode(array({periods})) AS period")
    return candidates.filter(in_period("date", "period", as_of))


def get_requested_history(
    rows: DataFrame, wanted: DataFrame, as_of: datetime.date | None
) -> DataFrame:
    """At least the `clean_history` that the pairs of `symbol` and `period` in `wanted` need.

    Bars are cut as they are scanned: always to the longest period wanted, and also to each symbol's
    own if there are few enough symbols to broadcast. This runs a job over `wanted`.
    """
    rank = f"find_in_set(period, '{','.join(PERIODS)}')"
    longest = named_exprs(period=f"max_by(period, {rank})")
    n_bytes, period = wanted.agg(
        F.expr("sum(octet_length(symbol) + 32)"), *longest
    ).first()
    needed = filter_period(rows, period or PERIODS[0], as_of)
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        reach = F.broadcast(wanted.groupBy("symbol").agg(*longest))
        return clean_history(
            needed,
            lambda bars: filter_requested_periods(bars, reach, as_of).drop("period"),
        )
    return clean_history(needed)


def filter_requested_periods(
    bars: DataFrame, wanted: DataFrame, as_of: datetime.date | None
) -> DataFrame:
    """The bars of each distinct pair of `symbol` and `period` in `wanted`."""
    candidates = bars.join(wanted.select("symbol", "period"), "symbol")
    return candidates.filter(in_period("date", "period", as_of))


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Each symbol's latest bar as stored, the extent of its history and its last known close."""
    values = {
        name: f"max_by({name}, date)"
        for name in BAR_VALUE_COLUMNS
        if name in bars.columns
    }
    return bars.groupBy("symbol").agg(
        *named_exprs(n_bars="count(*)", first_date="min(date)", date="max(date)"),
        *named_exprs(**values, last_close=sql.latest_non_null("close")),
    )


def build_candles(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """The prices of each bar and whether it rose, fell or stayed flat."""
    prices = ("open", "high", "low", "close")
    return bars.selectExpr(
        *series.keys, *series.order, *prices, f"{sql.classify_candle()} AS candle"
    )


def resample_weekly(bars: DataFrame) -> DataFrame:
    """One bar per symbol and week from Monday to Sunday. Missing values are skipped."""
    return bars.groupBy(
        "symbol", *named_exprs(week_start="date_sub(date, weekday(date))")
    ).agg(
        *named_exprs(
            n_bars="count(*)",
            open=sql.earliest_non_null("open"),
            high="max(high)",
            low="min(low)",
            close=sql.latest_non_null("close"),
            volume="sum(volume)",
        )
    )


def audit(rows: DataFrame, as_of: datetime.date | None) -> DataFrame:
    """Count, per symbol, the defects of bars as they were delivered."""
    per_bar = (
        conform_bars(rows)
        .groupBy("symbol", "date")
        .agg(
            *named_exprs(
                copies="count(*) - 1",
                no_close="any(close IS NULL)",
                nonpositive="any(least(open, high, low, close) <= 0)",
                out_of_range="any(greatest(open, low, close) > high OR least(open, close) < low)",
            )
        )
        .selectExpr("*", f"datediff(date, lag(date) OVER {DAILY.ordered}) AS gap")
    )
    return per_bar.groupBy("symbol").agg(
        *named_exprs(
            n_bars="count(*)",
            n_copies="sum(copies)",
            n_missing_close="count_if(no_close)",
            n_nonpositive="count_if(nonpositive)",
            n_out_of_range="count_if(out_of_range)",
            longest_gap_days="max(gap)",
            stale_days=f"datediff({sql.date_literal(as_of)}, max(date))",
        )
    )
