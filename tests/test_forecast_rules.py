"""Tests for hand-calculated forecast cases and parameter validation."""

import pytest
from pytest import approx

from market_series.operators import forecast, portfolio, supplied, trend
from market_series.plans import bars, forecasts, portfolios, refresh, trends
from tests.support import tables
from tests.support.compare import assert_rows_equal, column, collect_rows
from tests.support.tables import closes, make_date


def test_single_bar_yields_zero_model_and_flat_trend(spark):
    history_df = spark.createDataFrame(
        tables.make_arrow_table("daily_bars", [("A", make_date(0), 9, 11, 8, 10, 7, 5)])
    )
    bar = forecast.recursive(history_df, days=1).first()
    assert [bar[name] for name in ("date", *tables.BAR_VALUE_COLUMNS)] == [
        make_date(1),
        10,
        10,
        0,
        0,
        0,
        5,
    ]
    assert column(trend.forecast(history_df, days=2), "predicted_close") == [10, 10]


def test_two_bar_history_predicts_last_close_at_every_step(spark):
    assert (
        column(forecast.recursive(closes(spark, A=[10, 12])), "predicted_close")
        == [12] * 7
    )


def test_forecast_omits_bar_columns_missing_from_input(spark):
    forecast_df = forecast.recursive(closes(spark, A=[10, 12, 11]))
    assert set(forecast_df.columns).intersection(tables.BAR_VALUE_COLUMNS) == {"close"}


def test_trend_forecast_includes_weekends(spark):
    weekday_bars_df = closes(spark, A=[None, None, 10, 12, 14])
    portfolio_rows = collect_rows(
        portfolio.add_portfolio_value(trend.forecast(weekday_bars_df, days=2), 14_000)
    )
    assert [date.strftime("%a") for date in column(portfolio_rows, "date")] == [
        "Sat",
        "Sun",
    ]
    assert column(portfolio_rows, "predicted_close") == approx([16, 18])
    assert column(portfolio_rows, "portfolio_value") == approx([16_000, 18_000])


def test_predictions_are_recursive_and_overflow_is_isolated_per_model(spark):
    history_df = spark.createDataFrame(
        tables.make_arrow_table("daily_bars", [("A", make_date(0), 9, 11, 8, 10, 7, 5)])
    )
    models = [(1, "A", ["open"], [1], 1), (2, "A", ["close"], [1e200], 0)]
    forecast_df = supplied.forecast_supplied_models(
        spark.createDataFrame(tables.make_arrow_table("supplied_models", models)),
        history_df,
        days=4,
    )
    stable_model_rows = collect_rows(forecast_df.filter("model_id = 1"))
    assert column(stable_model_rows, "close") == [10, 11, 11, 12]
    assert column(stable_model_rows, "open") == [10, 10, 11, 11]
    assert column(forecast_df, "volume") == [5] * 8


def test_constant_series_forecast_ignores_floating_point_noise(spark):
    model_table = tables.make_arrow_table(
        "supplied_models", [(1, "A", ["close", "ma200"], [0.3, 0.7], 0)]
    )
    forecast_df = supplied.forecast_supplied_models(
        spark.createDataFrame(model_table), closes(spark, A=[25.3] * 150)
    )
    assert {tuple(row) for row in forecast_df.select("close", "rsi").collect()} == {
        (25.3, 50)
    }


def test_constant_series_forecast_responds_to_small_price_change(spark):
    model_table = tables.make_arrow_table(
        "supplied_models", [(1, "A", ["close", "rsi"], [1, 1], -50 + 1e-7)]
    )
    forecast_df = supplied.forecast_supplied_models(
        spark.createDataFrame(model_table), closes(spark, A=[5e5] * 30), 2
    )
    assert column(forecast_df, "close") == approx([500_000, 500_050])


def test_shorter_forecast_is_prefix_of_longer_forecast(spark, awkward_dir):
    long_horizon_df = forecasts.recursive_forecast(spark, awkward_dir, days=60)
    short_horizon_df = forecasts.recursive_forecast(spark, awkward_dir, days=3)
    assert_rows_equal(
        long_horizon_df.filter("step <= 3"),
        short_horizon_df,
        "symbol step",
        relative=0,
        absolute=0,
    )


@pytest.mark.parametrize(
    ("query", "name", "value"),
    [
        (forecasts.recursive_forecast, "days", 0),
        (forecasts.recursive_forecast, "days", 61),
        (forecasts.recursive_forecast, "days", 1.5),
        (forecasts.recursive_forecast, "days", "61"),
        (trends.trend_forecast, "days", 0),
        (trends.trend_forecast, "days", 61),
        (trends.trend_by_period, "days", -1),
        (refresh.refresh_forecasts, "days", 61),
        (bars.filter_period, "period", "3mo"),
        (portfolios.portfolio_path, "investment", 999),
    ],
)
def test_rejects_invalid_parameters(spark, awkward_dir, query, name, value):
    with pytest.raises(ValueError, match=name):
        query(spark, awkward_dir, **{name: value})
