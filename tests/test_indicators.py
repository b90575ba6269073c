"""Hand-calculated and property-based tests for technical indicators."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from market_series.operators import bars, indicators
from tests.support import brute_force as brute
from tests.support.compare import assert_rows_equal, column, collect_rows
from tests.support.tables import closes

prices = st.one_of(st.none(), st.integers(-500, 10**8).map(lambda cents: cents / 100))
price_runs = st.lists(
    st.tuples(prices, st.sampled_from([1, 1, 1, 2, 15, 60, 201])), min_size=1
)


def enriched(spark, close_prices):
    return collect_rows(
        indicators.add_indicators(bars.conform_bars(closes(spark, A=close_prices)))
    )


def test_rising_closes(spark):
    rows = enriched(spark, range(1, 16))
    assert column(rows, "rsi") == [50] * 13 + [100] * 2
    assert column(rows, "ma50")[:3] == [1, 1.5, 2]
    assert column(rows, "bb_std")[:3] == approx([0, math.sqrt(0.5), 1])
    assert (column(rows, "bb_lower")[2], column(rows, "bb_upper")[2]) == (0, 4)


def test_falling_closes(spark):
    assert column(enriched(spark, range(15, 0, -1)), "rsi")[12:] == [50, 0, 0]


def test_first_rsi_uses_thirteen_price_changes(spark):
    oscillating_closes = [10 + n // 2 + 2 * (n % 2) for n in range(15)]
    assert column(enriched(spark, oscillating_closes), "rsi")[12:] == approx(
        [50, 70, 200 / 3]
    )


def test_large_constant_closes_have_zero_stddev(spark):
    rows = enriched(spark, [987_654_321.13] * 30)
    assert set(column(rows, "bb_std")) == {0}
    assert set(column(rows, "rsi")) == {50}


def test_indicators_over_full_window_frames(spark):
    rows = enriched(spark, range(1, 251))
    latest_values = [
        column(rows, name)[-1] for name in ("ma50", "ma200", "bb_mid", "bb_std")
    ]
    assert latest_values == approx([225.5, 150.5, 240.5, math.sqrt(35)])


def test_outlier_outside_window_does_not_affect_moving_average(spark):
    rows = enriched(spark, [1e30] + [0.01] * 200)
    assert column(rows, "ma200")[-1] == approx(0.01, rel=1e-12)


@pytest.mark.parametrize("missing", [None, math.nan])
def test_missing_values_are_filled_after_computing_indicators(spark, missing):
    input_df = bars.conform_bars(closes(spark, A=[missing, 10, missing, 14]))
    first_pass_df = indicators.add_indicators(input_df)
    assert column(first_pass_df, "close") == [0, 10, 10, 14]
    assert column(first_pass_df, "ma50") == [0, 10, 10, 12]
    assert column(first_pass_df, "bb_std") == approx([0, 0, 0, math.sqrt(8)])

    second_pass_df = indicators.add_indicators(first_pass_df)
    assert second_pass_df.columns == first_pass_df.columns
    assert column(second_pass_df, "ma50") == approx([0, 5, 20 / 3, 8.5])


def test_rsi_with_custom_window_length(spark):
    rsi_df = indicators.add_rsi(closes(spark, A=[10, 13, 12, 12, 12]), length=2)
    assert column(rsi_df, "rsi") == [50, 100, 75, 0, 50]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.fixed_dictionaries({"A": price_runs, "B": price_runs}))
def test_indicator_invariants_hold_for_arbitrary_series(spark, runs):
    series = {
        s: [price for price, n in symbol_runs for _ in range(n)]
        for s, symbol_runs in runs.items()
    }
    history_df = closes(spark, **series)
    rows = collect_rows(indicators.add_indicators(history_df))

    groups = brute.group_series_by(collect_rows(history_df), "symbol").values()
    expected_rows = [
        brute.select_columns(row, " ".join(rows[0]))
        for group in groups
        for row in brute.add_indicators(group)
    ]
    assert_rows_equal(
        rows, brute.decimals_to_floats(expected_rows), "symbol date", absolute=1e-6
    )
    assert all(0 <= row["rsi"] <= 100 for row in rows)
    assert all(row["bb_lower"] <= row["bb_mid"] <= row["bb_upper"] for row in rows)
    latest_by_symbol = {
        row["symbol"]: row for row in sorted(rows, key=lambda row: row["date"])
    }
    assert_rows_equal(
        indicators.compute_latest_indicators(history_df),
        latest_by_symbol.values(),
        "symbol",
        0,
        0,
    )
