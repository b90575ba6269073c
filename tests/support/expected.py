"""Brute-force expected results for each data directory, cached and shared across tests."""

from functools import cache

from market_series.plans.bars_sql import CLEAN_BARS
from tests.support import brute_force, tables

# Nearly collinear features amplify floating-point error in fits and forecasts up to these tolerances.
FIT_TOLERANCE = {"relative": 1e-7, "absolute": 1e-7}
COEFFICIENT_TOLERANCE = {"relative": 1e-7, "absolute": 1e-10}

FORECAST_COLUMNS = "step date predicted_close bb_upper bb_lower rsi"


@cache
def histories(data_dir, sql=CLEAN_BARS):
    return brute_force.group_series_by(tables.run_sql(data_dir, sql), "symbol")


@cache
def enriched(data_dir, sql=CLEAN_BARS):
    return {
        symbol: brute_force.add_indicators(bars)
        for symbol, bars in histories(data_dir, sql).items()
    }


@cache
def forecasts(data_dir, sql=CLEAN_BARS):
    series_by_symbol = enriched(data_dir, sql)
    return {
        symbol: brute_force.recursive_forecast(rows)
        for symbol, rows in series_by_symbol.items()
    }


@cache
def trend_forecasts(data_dir):
    series_by_symbol = histories(data_dir)
    return {
        symbol: brute_force.trend_forecast(bars)
        for symbol, bars in series_by_symbol.items()
    }


def build_forecast_rows(data_dir, sql=CLEAN_BARS, columns=FORECAST_COLUMNS):
    return brute_force.decimals_to_floats(
        {"symbol": symbol, **brute_force.select_columns(bar, columns)}
        for symbol, forecast in forecasts(data_dir, sql).items()
        for bar in forecast
    )
