"""Tests for commands limited to a lookback period and for forecasts from stored models."""

from decimal import Decimal

import pytest

from market_series.operators import next_day
from market_series.plans import (
    exports,
    forecasts,
    indicators,
    models,
    portfolios,
    trends,
)
from market_series.plans.bars_sql import LAST_YEAR_BARS, PERIOD_STARTS
from market_series.plans.refresh_sql import MERGED_BARS
from market_series.plans.stored_models import stored_model_forecast
from tests.support import brute_force as brute
from tests.support import expected, tables
from tests.support.compare import assert_rows_equal, column
from tests.support.expected import FIT_TOLERANCE, FORECAST_COLUMNS

UPDATED_YEAR_SQL = f"""
FROM ({MERGED_BARS}) WHERE date >= (SELECT start FROM ({PERIOD_STARTS}) WHERE period = '1y')
"""


@pytest.mark.parametrize(
    ("command", "key"),
    [
        (indicators.add_indicators, "symbol date"),
        (forecasts.recursive_forecast, "symbol step"),
        (forecasts.extend_series, "symbol date"),
        (trends.trend_forecast, "symbol step"),
        (portfolios.portfolio_path, "symbol method step"),
        (exports.write_forecast_csv, "symbol date"),
        (exports.forecast_report, "symbol date"),
        (exports.trend_report, "symbol date"),
    ],
)
def test_period_option_matches_prefiltered_input(
    spark, sample_dir, tmp_path, command, key
):
    last_year_dir = tables.write(
        tmp_path, daily_bars=tables.run_sql(sample_dir, LAST_YEAR_BARS)
    )
    assert_rows_equal(
        command(spark, sample_dir, period="1y"), command(spark, last_year_dir), key
    )


def test_rsi_length_is_configurable(spark, tmp_path):
    bars = [
        {"symbol": "A", "date": tables.make_date(n), "close": c}
        for n, c in enumerate([1, 4, 3, 2])
    ]
    data_dir = tables.write(tmp_path, daily_bars=bars)
    rsi_df = indicators.relative_strength(spark, data_dir, length=2)
    assert column(rsi_df, "rsi") == [50, 100, 75, 0]


def test_stored_models_forecast_from_updated_bars(spark, data_dir, tmp_path):
    training_bars, updated_bars = (
        expected.enriched(data_dir, sql) for sql in (LAST_YEAR_BARS, UPDATED_YEAR_SQL)
    )
    expected_rows = []
    for symbol in expected.histories(data_dir, MERGED_BARS):
        if symbol not in training_bars:
            status = "no_model" if symbol in updated_bars else "no_data"
            nulls = dict.fromkeys([*FORECAST_COLUMNS.split(), "portfolio_value"])
            expected_rows.append(
                nulls | {"symbol": symbol, "status": status, "step": 0}
            )
            continue
        model = brute.fit(brute.build_next_day_pairs(training_bars[symbol]), "target")
        last_bar = updated_bars[symbol][-1]
        for bar in brute.forecast_bars(updated_bars[symbol], model, 7):
            value = (
                Decimal(10_000) * bar["close"] / last_bar["close"]
                if last_bar["close"]
                else None
            )
            row = {"symbol": symbol, "status": "ok", "portfolio_value": value}
            expected_rows.append(row | brute.select_columns(bar, FORECAST_COLUMNS))

    actual = stored_model_forecast(spark, data_dir, tmp_path)
    assert_rows_equal(
        actual, brute.decimals_to_floats(expected_rows), "symbol step", **FIT_TOLERANCE
    )
    exported_symbols = [
        line["symbol"]
        for lines in tables.read_csv_files(tmp_path).values()
        for line in lines
    ]
    assert sorted(exported_symbols) == sorted(
        row["symbol"] for row in expected_rows if row["step"]
    )


def test_stored_models_match_refit_without_updates(
    spark, sample_dir, tmp_path, monkeypatch
):
    data_dir = tables.write(
        tmp_path, daily_bars=tables.read(sample_dir, "daily_bars"), bar_updates=[]
    )
    models.train_models(spark, data_dir, tmp_path / "models", period="2y")
    refit_forecast = forecasts.recursive_forecast(spark, data_dir, days=3, period="2y")
    monkeypatch.delattr(next_day, "fit")
    actual = stored_model_forecast(
        spark, data_dir, models_dir=tmp_path / "models", period="2y", days=3
    )
    assert_rows_equal(
        actual.filter("status = 'ok'").select(refit_forecast.columns),
        refit_forecast,
        "symbol step",
    )
