"""Validate and aggregate user analysis requests."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs
from market_series.operators.bars import in_period
from market_series.operators.skew import HotKeys
from market_series.parameters import (
    DEFAULT_DAYS,
    DEFAULT_INVESTMENT,
    DEFAULT_PERIOD,
    MAX_DAYS,
    MIN_DAYS,
    MIN_INVESTMENT,
    PERIODS,
)

REQUEST_COLUMNS = ("request_id", "symbol", "period", "forecast_days", "investment")

# User-facing message prefix for a symbol with no bars.
NO_DATA_MESSAGE = "No data found for ticker: "

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14

PARAMETER_STATUS = f"""CASE
    WHEN symbol IS NULL THEN 'bad_ticker'
    WHEN period NOT IN {PERIODS} THEN 'bad_period'
    WHEN forecast_days NOT BETWEEN {MIN_DAYS} AND {MAX_DAYS} THEN 'bad_days'
    WHEN investment < {MIN_INVESTMENT} THEN 'bad_investment'
    ELSE 'ok' END"""


class CheckedRequests(NamedTuple):
    """Deduplicated requests and their hot symbols. `status` is 'ok' or the first failed check."""

    rows: DataFrame
    popular: HotKeys

    def look_up(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Left-join the requests to `lookup_df`, spreading hot symbols across multiple tasks."""
        return self.popular.join(
            self.rows, lookup_df, join_keys, ["request_id"], "left"
        )


def normalize_requests(requests_df: DataFrame) -> DataFrame:
    """Normalize each user-entered ticker to a `symbol` and apply defaults. Duplicates are kept."""
    return requests_df.selectExpr(
        "request_id",
        "user_id",
        "requested_at",
        f"{sql.normalize_ticker('ticker')} AS symbol",
        f"coalesce(period, '{DEFAULT_PERIOD}') AS period",
        f"coalesce(forecast_days, {DEFAULT_DAYS}) AS forecast_days",
        f"coalesce(investment, {DEFAULT_INVESTMENT}) AS investment",
    )


def check_parameters(requests_df: DataFrame) -> CheckedRequests:
    """Normalize, deduplicate and validate raw requests, and detect hot symbols for later joins."""
    normalized_df = normalize_requests(requests_df)
    deduplicated_df = normalized_df.select(*REQUEST_COLUMNS).distinct()
    checked_df = deduplicated_df.selectExpr("*", f"{PARAMETER_STATUS} AS status")
    return CheckedRequests(checked_df, HotKeys.find(normalized_df))


def get_requested_series(requests: CheckedRequests) -> DataFrame:
    """Return each symbol and period in the valid requests, with its maximum `horizon`."""
    valid_df = requests.rows.filter("status = 'ok'")
    return valid_df.groupBy("symbol", "period").agg(
        *named_exprs(horizon="max(forecast_days)")
    )


def validate(
    requests: CheckedRequests, bars_df: DataFrame, as_of: datetime.date | None
) -> DataFrame:
    """Set `status` to 'no_data' on valid requests whose symbol has no bars in the period."""
    last_dates_df = bars_df.groupBy("symbol").agg(*named_exprs(last_date="max(date)"))
    status = f"""CASE WHEN status != 'ok' OR {in_period("last_date", "period", as_of)} THEN status
                      ELSE 'no_data' END"""
    joined_df = requests.look_up(last_dates_df, ["symbol"])
    return joined_df.selectExpr(*REQUEST_COLUMNS, f"{status} AS status")


def with_trend_lines(requests: CheckedRequests, trend_lines_df: DataFrame) -> DataFrame:
    """Join each deduplicated request to the `trend.fit` result for its symbol and period.

    `status` is the same as in `validate`, or 'no_close' when there are bars but no trend line.
    """
    status = """CASE WHEN status != 'ok' OR n_train > 0 THEN status
                     WHEN n_train = 0 THEN 'no_close' ELSE 'no_data' END"""
    joined_df = requests.look_up(trend_lines_df, ["symbol", "period"])
    return joined_df.selectExpr("* EXCEPT (status)", f"{status} AS status")


def join_reports(requests: CheckedRequests, reports_df: DataFrame) -> DataFrame:
    """Join valid requests to reports by symbol and period, truncated to each request's horizon."""
    joined_df = requests.look_up(reports_df, ["symbol", "period"])
    matched_df = joined_df.filter("status = 'ok' AND lines IS NOT NULL")
    return matched_df.drop("status").withColumn(
        "lines", F.slice("lines", 1, F.col("forecast_days"))
    )


def find_missing_symbols(requests_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Return requested symbols that have no bars, with their request count and last request time."""
    request_stats_df = _aggregate_by_symbol(
        requests_df,
        n_requests="count(DISTINCT request_id)",
        last_requested_at="max(requested_at)",
    )
    missing_df = request_stats_df.join(
        bars_df.select("symbol").distinct(), "symbol", "left_anti"
    )
    return missing_df.selectExpr("*", f"concat('{NO_DATA_MESSAGE}', symbol) AS message")


def estimate_users_per_symbol(requests_df: DataFrame) -> DataFrame:
    """Estimate distinct users per symbol. HyperLogLog sketches need no prior deduplication."""
    return _aggregate_by_symbol(
        requests_df,
        last_requested_at="max(requested_at)",
        approx_users=f"hll_sketch_estimate(hll_sketch_agg(user_id, {AUDIENCE_SKETCH_BITS}))",
    )


def _aggregate_by_symbol(requests_df: DataFrame, **aggregates: str) -> DataFrame:
    with_symbol_df = normalize_requests(requests_df).filter("symbol IS NOT NULL")
    return with_symbol_df.groupBy("symbol").agg(*named_exprs(**aggregates))
