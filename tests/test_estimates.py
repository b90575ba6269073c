"""Check that approximate aggregations match exact results within their error bounds."""

import random

import pytest

from market_series.plans import (
    requests,
    requests_sql,
    ticks,
    ticks_sql,
    trends,
    trends_sql,
)
from tests.support import tables
from tests.support.compare import collect_rows
from tests.support.tables import make_timestamp


def assert_near_quantile(estimate, values, quantile, error):
    ranked_values = enumerate(sorted(values), start=1)
    matching_ranks = [
        rank for rank, x in ranked_values if abs(x - estimate) <= 1e-9 * (1 + x)
    ]
    assert (
        min(abs(rank - quantile * len(values)) for rank in matching_ranks)
        <= error * len(values) + 1
    )


def check_price_quantiles(spark, data_dir):
    daily_prices_sql = f"""SELECT symbol, date, list(price) AS prices
                 FROM ({ticks_sql.CLEAN_TICKS}) GROUP BY ALL"""
    prices = {
        (row["symbol"], row["date"]): row["prices"]
        for row in tables.run_sql(data_dir, daily_prices_sql)
    }
    estimates = collect_rows(ticks.tick_price_quantiles(spark, data_dir))
    assert len(estimates) == len(prices)
    for row in estimates:
        values = prices[row["symbol"], row["date"]]
        assert row["n_ticks"] == len(values)
        assert row["p05"] <= row["p50"] <= row["p95"]
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_near_quantile(row[name], values, quantile, error=0.005)


def check_user_count_estimates(spark, data_dir):
    user_counts_sql = f"""SELECT symbol, max(requested_at) AS latest, count(DISTINCT user_id) AS users
                 FROM ({requests_sql.REQUESTS_WITH_SYMBOL}) WHERE symbol IS NOT NULL GROUP BY ALL"""
    exact_by_symbol = {
        row["symbol"]: row for row in tables.run_sql(data_dir, user_counts_sql)
    }
    estimates = collect_rows(requests.ticker_audience(spark, data_dir))
    assert len(estimates) == len(exact_by_symbol)
    for row in estimates:
        user_count = exact_by_symbol[row["symbol"]]["users"]
        assert row["last_requested_at"] == exact_by_symbol[row["symbol"]]["latest"]
        assert row["approx_users"] == pytest.approx(
            user_count, rel=0.05, abs=min(user_count, 2)
        )


def test_tick_price_quantiles(spark, data_dir):
    check_price_quantiles(spark, data_dir)


def test_tick_price_quantiles_on_high_volume_day(spark, tmp_path):
    rng = random.Random(3)
    tick_rows = [
        ("A", make_timestamp(n / 2), n, rng.lognormvariate(4, 1), 1)
        for n in range(100_000)
    ]
    check_price_quantiles(spark, tables.write(tmp_path, ticks=tick_rows))


def test_ticker_audience(spark, data_dir):
    check_user_count_estimates(spark, data_dir)


def test_ticker_audience_with_high_cardinality_and_null_user_ids(spark, tmp_path):
    ticker_user_pairs = [
        ("a" if n % 2 else "A ", n % 70_000) for n in range(100_000)
    ] + [("B", None)]
    rows = [
        {
            "request_id": n,
            "requested_at": make_timestamp(n),
            "ticker": ticker,
            "user_id": user_id,
        }
        for n, (ticker, user_id) in enumerate(ticker_user_pairs)
    ]
    check_user_count_estimates(spark, tables.write(tmp_path, analysis_requests=rows))


def test_forecast_error_quantiles(spark, data_dir):
    monthly_errors_sql = f"""SELECT date_trunc('month', date)::DATE AS month,
                        list(abs(predicted_close / close - 1)) AS errors
                 FROM ({trends_sql.WALK_FORWARD_TREND}) WHERE close > 0 GROUP BY ALL"""
    errors_by_month = {
        row["month"]: row["errors"]
        for row in tables.run_sql(data_dir, monthly_errors_sql)
    }
    estimates = collect_rows(trends.forecast_error_quantiles(spark, data_dir))
    assert len(estimates) == len(errors_by_month)
    for row in estimates:
        values = errors_by_month[row["month_start"]]
        assert row["n_forecasts"] == len(values)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_near_quantile(row[name], values, quantile, error=0.002)
