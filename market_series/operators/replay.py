"""Point-in-time replay of past requests, using only the data available at request time."""

from pyspark.sql import DataFrame

from market_series.functions import expressions as sql
from market_series.functions.series import Series
from market_series.operators import bars, portfolio, requests, trend, versions
from market_series.operators.skew import HotKeys
from market_series.operators.slices import SeriesSlicer

# Requests with the same keys read the same snapshot of bars, so they share one trend line.
# `known_at` is the time, in microseconds, of the symbol's latest update as of the request.
_SNAPSHOT_SERIES = Series(("symbol", "period", "day", "known_at"), ("date",))
_MIN_VERSION_SQL = f"{-(2**63) + 1}L"


def replay(
    requests_df: DataFrame, history_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return a point-in-time trend forecast for each request with valid parameters.

    Each forecast uses the clean bars in `history_df` before the request's UTC date, merged with the
    updates fetched by request time. The period is measured back from that date.
    """
    accepted_updates_df = versions.get_accepted_updates(updates_df)
    keyed_requests_df = _with_last_update(requests_df, accepted_updates_df)
    hot_symbols = HotKeys.find(requests.normalize_requests(requests_df))
    snapshots_df = keyed_requests_df.select(*_SNAPSHOT_SERIES.keys).distinct()
    in_snapshot = f"""since <= known_at AND (until IS NULL OR known_at < until)
                   AND (since > {_MIN_VERSION_SQL} OR date < day)
                   AND {bars.on_or_after_period_start("date", "period", "day")}"""
    versions_df = hot_symbols.join(
        snapshots_df,
        _build_bar_versions(history_df, accepted_updates_df),
        ["symbol"],
        _SNAPSHOT_SERIES.keys[1:],
    )
    trend_lines_df = trend.fit(
        trend.add_time_index(versions_df.filter(in_snapshot), _SNAPSHOT_SERIES),
        _SNAPSHOT_SERIES,
    )
    joined_df = hot_symbols.join(
        keyed_requests_df, trend_lines_df, _SNAPSHOT_SERIES.keys, ["request_id"], "left"
    )
    forecast_df = trend.predict_at_step(joined_df, "forecast_days")
    return portfolio.add_portfolio_value(forecast_df, "investment").selectExpr(
        "request_id",
        "symbol",
        "coalesce(n_bars, 0) AS n_bars",
        "last_date AS based_on",
        "last_close",
        "predicted_close",
        "portfolio_value",
    )


def _with_last_update(
    requests_df: DataFrame, accepted_updates_df: DataFrame
) -> DataFrame:
    """Return deduplicated valid requests with `day` and `known_at`, via a union-based as-of join."""
    valid_df = requests.normalize_requests(requests_df).filter(
        f"{requests.PARAMETER_STATUS} = 'ok'"
    )
    events_df = valid_df.selectExpr(
        "* EXCEPT (user_id)", "unix_micros(requested_at) AS at", "true AS is_request"
    ).unionByName(
        accepted_updates_df.selectExpr(
            "symbol", "unix_micros(fetched_at) AS at", "false AS is_request"
        ),
        allowMissingColumns=True,
    )
    slicer = SeriesSlicer(
        events_df, Series(("symbol",), ("at", "is_request", "request_id"))
    )
    fetched_at = "IF(is_request, NULL, at)"
    known_at = f"coalesce(max({fetched_at}) OVER {slicer.series.so_far}, carried, {_MIN_VERSION_SQL})"
    return (
        slicer.carry(slicer.split(), "max", fetched_at)
        .selectExpr(
            "*", f"{known_at} AS known_at", f"{sql.utc_date('requested_at')} AS day"
        )
        .filter("is_request")
        .select("request_id", *_SNAPSHOT_SERIES.keys, "forecast_days", "investment")
    )


def _build_bar_versions(
    history_df: DataFrame, accepted_updates_df: DataFrame
) -> DataFrame:
    """Return every version of each bar's close with its validity interval [`since`, `until`)."""
    updates_df = accepted_updates_df.selectExpr("*", "unix_micros(fetched_at) AS since")
    latest_close = sql.named_exprs(close="max_by(close, update_id)")
    update_versions_df = updates_df.groupBy("symbol", "date", "since").agg(
        *latest_close
    )
    base_versions_df = history_df.selectExpr(
        "symbol", "date", f"{_MIN_VERSION_SQL} AS since", "close"
    )
    valid_until = "lead(since) OVER (PARTITION BY symbol, date ORDER BY since) AS until"
    return base_versions_df.unionByName(update_versions_df).selectExpr("*", valid_until)
