"""Tests for the physical plan properties that determine how queries scale."""

import inspect
import re

import pytest

from market_series.cli import get_commands
from market_series.operators import tick_series
from market_series.plans import (
    bars,
    forecasts,
    indicators,
    models,
    portfolios,
    signals,
    ticks,
    trends,
)
from tests.support.compare import assert_scalable_plans

QUERY_COMMANDS = {
    name: command
    for name, command in get_commands().items()
    if {"output_dir", "file"}.isdisjoint(inspect.signature(command).parameters)
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, sample_dir, settings, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(query, **options):
        with settings(
            NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            query(spark, sample_dir, **options).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", QUERY_COMMANDS.values(), ids=QUERY_COMMANDS)
def test_queries_avoid_cross_joins_single_partitions_and_row_udfs(plan_of, query):
    assert_scalable_plans([plan_of(query)])


@pytest.mark.parametrize(
    "query",
    [
        indicators.add_indicators,
        indicators.latest_indicators,
        indicators.weekly_indicators,
        signals.crossover_backtest,
        signals.rsi_episodes,
        models.same_day_metrics,
        models.walk_forward_next_day,
        forecasts.recursive_forecast,
        forecasts.tuned_forecast,
        portfolios.portfolio_path,
        trends.choose_period,
        trends.trend_by_period,
        ticks.tick_indicators,
        ticks.tick_runs,
        ticks.recent_ticks,
    ],
)
def test_per_series_queries_use_one_scan_and_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan "), plan.count("Exchange ")) == (1, 1)


@pytest.mark.parametrize(
    "query", [forecasts.backtest_forecasts, forecasts.extend_series]
)
def test_history_and_forecast_share_one_scan(plan_of, settings, query):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        assert plan_of(query).count("FileScan ") == 1


@pytest.mark.usefixtures("low_skew_threshold")
@pytest.mark.parametrize(
    ("query", "n_scans"),
    [(ticks.recent_ticks, 2), (ticks.tick_direction, 3), (ticks.tick_indicators, 3)],
)
def test_scan_count_is_bounded_with_hot_keys(plan_of, settings, query, n_scans):
    with settings({"spark.sql.shuffle.partitions": "40"}):
        plan = plan_of(query)
    assert plan.count("FileScan ") == n_scans
    assert_scalable_plans([plan])


def test_unrequested_bars_are_filtered_before_shuffle(plan_of):
    shuffle_pattern = (
        r"Exchange hashpartitioning\(symbol.*REPARTITION_BY_NUM.*\n(.*Project.*\n)*"
    )
    assert re.search(shuffle_pattern + ".*BroadcastHashJoin", plan_of(bars.scan_bars))


def test_unrequested_ticks_are_filtered_before_shuffle(plan_of):
    plan = plan_of(ticks.quote_requests)
    assert re.search(
        r"REPARTITION_BY_NUM.*\n(.*\n)*.*BroadcastHashJoin .*LeftSemi", plan
    )
    assert "LessThanOrEqual(ts," in plan


def test_quotes_are_unchanged_when_symbols_exceed_broadcast_limit(
    spark, data_dir, monkeypatch
):
    broadcast_quotes = sorted(ticks.quote_requests(spark, data_dir).collect())
    monkeypatch.setattr(tick_series, "MAX_BROADCAST_BYTES", 0)
    assert sorted(ticks.quote_requests(spark, data_dir).collect()) == broadcast_quotes


@pytest.mark.parametrize("days", [1, 60])
def test_forecast_uses_one_sort_and_one_arrow_eval_for_any_horizon(plan_of, days):
    plan = plan_of(forecasts.recursive_forecast, days=days)
    assert [
        plan.count(f"- {node} ") for node in ("Sort", "Window", "ArrowEvalPython")
    ] == [1, 3, 1]


def test_columns_are_pruned_and_period_filter_is_pushed_down(plan_of):
    assert "ReadSchema: struct<symbol:string,date:date,close:double>" in plan_of(
        trends.fit_trend
    )
    assert "GreaterThanOrEqual(date," in plan_of(bars.filter_period)


def test_recent_ticks_are_limited_before_shuffle(plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(ticks.recent_ticks)
    )
