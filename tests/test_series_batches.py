"""Tests that compare multi-series Arrow batch processing with window and aggregate equivalents."""

import random

import pytest

from market_series.functions.series import DAILY
from market_series.functions.series_batches import partition_and_sort
from market_series.operators import forecast, indicators, same_day
from market_series.plans import analysis
from tests.support import tables

SCHEMA = "symbol string, date date, open double, close double, volume long"


@pytest.fixture(scope="module")
def bars(spark):
    rng = random.Random(0)

    def generate_prices(count):
        return [rng.uniform(1, 9) if rng.random() > 0.1 else None for _ in range(count)]

    closes = {
        f"S{count}": generate_prices(count)
        for count in (1, 2, 13, 14, 21, 37, 74, 201, 450)
    }
    closes |= {
        "FLAT": [0.1] * 60,
        "NONE": [None] * 30,
        "GAP": [3.0, *[None] * 230, 4.0],
    }
    rows = [
        (
            symbol,
            tables.make_date(day),
            *generate_prices(1),
            close,
            rng.choice([None, 5, 800]),
        )
        for symbol, series in closes.items()
        for day, close in enumerate(series)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def assert_dataframes_equal(actual, expected):
    assert sorted(actual.select(*expected.columns).collect()) == sorted(
        expected.collect()
    )


@pytest.mark.parametrize("batch_rows", ["37", "10000"])
def test_batched_results_match_exactly_for_any_batch_size(bars, settings, batch_rows):
    sorted_df, series = partition_and_sort(bars, DAILY)
    batched = indicators.add_indicators(sorted_df, series)
    windowed = indicators.add_indicators(bars)
    aggregated = forecast.fit_and_score_origin_models(windowed).drop("rmse", "r2")
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert_dataframes_equal(batched, windowed)
        assert_dataframes_equal(
            same_day.score(batched, series), same_day.score(windowed)
        )
        assert_dataframes_equal(forecast.fit_origin_models(batched, series), aggregated)


def test_downstream_filter_does_not_truncate_window_frames(bars):
    date_filter = f"date > '{tables.make_date(300)}'"
    batched = indicators.add_indicators(*partition_and_sort(bars, DAILY))
    assert_dataframes_equal(
        batched.filter(date_filter), indicators.add_indicators(bars).filter(date_filter)
    )


def test_dropping_rows_after_partition_and_sort_raises(bars):
    sorted_df, series = partition_and_sort(bars, DAILY)
    with pytest.raises(Exception, match="moved or dropped"):
        indicators.add_indicators(sorted_df.filter("close > 5"), series).collect()


def test_full_analysis_calls_python_per_batch_not_per_series(
    spark, awkward_dir, written_plans
):
    analysis.full_analysis(spark, awkward_dir)
    plans = "".join(written_plans)
    assert "MapInArrow" in plans
    for slow_operator in ("ArrowWindowPython", "ArrowAggregatePython", "stddev_samp"):
        assert slow_operator not in plans
