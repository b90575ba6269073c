"""Check query results against their reference SQL, run in DuckDB."""

import pytest

from market_series.plans import (
    analysis,
    analysis_sql,
    bars,
    bars_sql,
    downloads,
    downloads_sql,
    indicators,
    indicators_sql,
    models,
    models_sql,
    portfolios,
    portfolios_sql,
    refresh,
    refresh_sql,
    requests,
    requests_sql,
    signals,
    signals_sql,
    ticks,
    ticks_sql,
    trends,
    trends_sql,
)
from tests.support import tables
from tests.support.compare import assert_rows_equal, assert_scalable_plans


def make_case(query, sql, key):
    return pytest.param(query, sql, key, id=query.__name__)


SKEW_AWARE_CASES = [
    make_case(analysis.trend_analysis, analysis_sql.TREND_RESPONSES, "request_id step"),
    make_case(indicators.add_indicators, indicators_sql.ENRICHED_BARS, "symbol date"),
    make_case(
        models.score_supplied_models, models_sql.SUPPLIED_MODEL_SCORES, "model_id"
    ),
    make_case(portfolios.value_holdings, portfolios_sql.HOLDING_VALUES, "holding_id"),
    make_case(
        portfolios.portfolio_history, portfolios_sql.PORTFOLIO_HISTORY, "user_id date"
    ),
    make_case(portfolios.portfolio_risk, portfolios_sql.PORTFOLIO_RISK, "user_id"),
    make_case(requests.replay_requests, requests_sql.REPLAYED_REQUESTS, "request_id"),
    make_case(
        requests.validate_requests, requests_sql.VALIDATED_REQUESTS, "request_id"
    ),
    make_case(ticks.tick_direction, ticks_sql.TICK_DIRECTIONS, "symbol ts seq"),
    make_case(ticks.recent_ticks, ticks_sql.RECENT_TICKS, "symbol recency"),
    make_case(ticks.tick_runs, ticks_sql.TICK_RUNS, "symbol run_no"),
    make_case(ticks.tick_indicators, ticks_sql.TICK_INDICATORS, "symbol ts seq"),
    make_case(ticks.quote_requests, ticks_sql.REQUEST_QUOTES, "request_id"),
    make_case(
        ticks.reconcile_ticks_with_bars,
        ticks_sql.TICK_BAR_RECONCILIATION,
        "symbol date",
    ),
]

CASES = [
    *SKEW_AWARE_CASES,
    make_case(bars.scan_bars, requests_sql.REQUESTED_BARS, "symbol period date"),
    make_case(bars.filter_period, bars_sql.LAST_YEAR_BARS, "symbol date"),
    make_case(bars.last_bar, bars_sql.LAST_BAR, "symbol"),
    make_case(bars.audit_bars, bars_sql.BAR_AUDIT, "symbol"),
    make_case(bars.candle_series, bars_sql.CANDLES, "symbol date"),
    make_case(downloads.load_bar_files, downloads_sql.LOADED_BARS, "symbol date"),
    make_case(
        downloads.rejected_bar_lines, downloads_sql.REJECTED_LINES, "file_id line_no"
    ),
    make_case(
        downloads.flatten_wide_bars,
        downloads_sql.FLATTENED_WIDE_BARS,
        "download_id symbol date",
    ),
    make_case(
        downloads.consolidate_bars, downloads_sql.CONSOLIDATED_BARS, "symbol date"
    ),
    make_case(
        indicators.moving_averages, indicators_sql.MOVING_AVERAGES, "symbol date"
    ),
    make_case(
        indicators.relative_strength, indicators_sql.RELATIVE_STRENGTH, "symbol date"
    ),
    make_case(
        indicators.bollinger_bands, indicators_sql.BOLLINGER_BANDS, "symbol date"
    ),
    make_case(indicators.fill_missing, indicators_sql.FILLED_BARS, "symbol date"),
    make_case(indicators.latest_indicators, indicators_sql.LATEST_INDICATORS, "symbol"),
    make_case(
        indicators.weekly_indicators,
        indicators_sql.WEEKLY_INDICATORS,
        "symbol week_start",
    ),
    make_case(models.train_test_split, models_sql.TRAIN_TEST_SPLIT, "symbol date"),
    make_case(models.next_day_target, models_sql.NEXT_DAY_TARGET, "symbol date"),
    make_case(refresh.upsert_bars, refresh_sql.MERGED_BARS, "symbol date"),
    make_case(
        refresh.refresh_indicators, refresh_sql.REFRESHED_INDICATORS, "symbol date"
    ),
    make_case(requests.missing_symbols, requests_sql.MISSING_SYMBOLS, "symbol"),
    make_case(signals.ma_crossovers, signals_sql.CROSSOVERS, "symbol date"),
    make_case(signals.rsi_episodes, signals_sql.RSI_EPISODES, "symbol start_date"),
    make_case(signals.band_breakouts, signals_sql.BAND_BREAKOUTS, "symbol date"),
    make_case(signals.market_breadth, signals_sql.MARKET_BREADTH, "date"),
    make_case(signals.crossover_backtest, signals_sql.CROSSOVER_BACKTEST, "symbol"),
    make_case(
        ticks.ticks_to_daily_bars, ticks_sql.DAILY_BARS_FROM_TICKS, "symbol date"
    ),
    make_case(trends.time_index, trends_sql.TIME_INDEX, "symbol date"),
    make_case(trends.fit_trend, trends_sql.TREND_FIT, "symbol"),
    make_case(trends.trend_forecast, trends_sql.TREND_FORECAST, "symbol step"),
    make_case(trends.trend_by_period, trends_sql.TREND_BY_PERIOD, "symbol period"),
    make_case(trends.choose_period, trends_sql.PERIOD_CHOICE, "symbol period"),
    make_case(trends.walk_forward_trend, trends_sql.WALK_FORWARD_TREND, "symbol date"),
]


@pytest.mark.parametrize(("query", "sql", "key"), CASES)
def test_query_matches_reference_sql(spark, data_dir, written_plans, query, sql, key):
    expected_rows = tables.run_sql(data_dir, sql)
    assert expected_rows
    assert_rows_equal(query(spark, data_dir), expected_rows, key)
    assert_scalable_plans(written_plans)


@pytest.mark.usefixtures("low_skew_threshold")
@pytest.mark.parametrize(("query", "sql", "key"), SKEW_AWARE_CASES)
def test_splitting_skewed_keys_preserves_results(spark, awkward_dir, query, sql, key):
    assert_rows_equal(query(spark, awkward_dir), tables.run_sql(awkward_dir, sql), key)
