"""Arrow UDF version of the null filling and indicators in `operators.indicators.add_indicators`.

Spark re-evaluates a sliding window frame for every row. Here each frame offset is one vectorised
operation over the batch. Operations match Spark's, in the same order, so rounding is identical.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from market_series.functions.series import Series
from market_series.functions.series_batches import (
    ROW_NUMBER_COLUMN,
    cast_to_doubles,
    transform_series,
)
from market_series.parameters import (
    MA_WINDOWS,
    BOLLINGER_NUM_STD,
    BOLLINGER_WINDOW,
    INDICATORS,
    NEUTRAL_RSI,
    RSI_WINDOW,
)

ColumnArrays = dict[str, np.ndarray]


def enriched_bar_struct(
    value_cols: Sequence[str], series: Series, tile_size: int
) -> Column:
    """Build a struct of null-filled `value_cols`, which must include `close`, and indicators."""
    names = [*value_cols, *INDICATORS]

    def enrich(bars: pa.RecordBatch, _bounds: np.ndarray) -> pa.Array:
        row_num = bars[ROW_NUMBER_COLUMN].to_numpy()
        columns = {name: _fill_missing(bars[name], row_num) for name in value_cols}
        price, has_price = _known(bars["close"])
        with np.errstate(all="ignore"):
            columns |= _compute_moving_averages(
                price, has_price, row_num, columns["close"], tile_size
            )
            columns |= _compute_bollinger_bands(
                price, has_price, row_num, columns["close"]
            )
            columns["rsi"] = _compute_rsi(price, has_price, row_num)
        return pa.StructArray.from_arrays([columns[name] for name in names], names)

    fields = ", ".join(f"{name} double" for name in names)
    return transform_series(
        enrich, f"struct<{fields}>", series, **cast_to_doubles(*value_cols)
    )


def _compute_moving_averages(
    price: np.ndarray,
    has_price: np.ndarray,
    row_num: np.ndarray,
    fallback: np.ndarray,
    tile_size: int,
) -> ColumnArrays:
    tile_sum = sum(_iter_window_values(price, row_num, tile_size))
    cum_count = np.append(0, np.cumsum(has_price))

    def rolling_mean(window_size: int) -> np.ndarray:
        total = sum(
            _lag(tile_sum, row_num, offset)
            for offset in range(0, window_size, tile_size)
        )
        count = (
            cum_count[1:]
            - cum_count[np.arange(1, len(cum_count)) - np.minimum(row_num, window_size)]
        )
        return np.where(count > 0, total / count, fallback)

    return {name: rolling_mean(window_size) for name, window_size in MA_WINDOWS.items()}


def _compute_bollinger_bands(
    price: np.ndarray, has_price: np.ndarray, row_num: np.ndarray, fallback: np.ndarray
) -> ColumnArrays:
    """Compute the bands with Welford's algorithm, so constant prices give exactly zero variance."""
    count, total, mean, sum_squares = np.zeros((4, len(row_num)))
    for value, is_valid in zip(
        _iter_window_values(price, row_num, BOLLINGER_WINDOW),
        _iter_window_values(has_price, row_num, BOLLINGER_WINDOW),
    ):
        count += is_valid
        total += value
        delta = np.where(is_valid, value - mean, 0)
        mean_update = delta / np.maximum(count, 1)
        mean += mean_update
        sum_squares += delta * (delta - mean_update)
    middle = np.where(count > 0, total / count, fallback)
    std = np.where(count > 1, np.sqrt(sum_squares / (count - 1)), 0)
    return {
        "bb_mid": middle,
        "bb_std": std,
        "bb_upper": middle + BOLLINGER_NUM_STD * std,
        "bb_lower": middle - BOLLINGER_NUM_STD * std,
    }


def _compute_rsi(
    price: np.ndarray, has_price: np.ndarray, row_num: np.ndarray
) -> np.ndarray:
    delta = np.where(
        has_price & _lag(has_price, row_num, 1), price - _lag(price, row_num, 1), 0
    )
    gain = (
        sum(_iter_window_values(np.maximum(delta, 0), row_num, RSI_WINDOW)) / RSI_WINDOW
    )
    abs_change = (
        sum(_iter_window_values(np.abs(delta), row_num, RSI_WINDOW)) / RSI_WINDOW
    )
    return np.where(
        (row_num >= RSI_WINDOW) & (abs_change != 0),
        100 * (gain / abs_change),
        NEUTRAL_RSI,
    )


def _fill_missing(column: pa.Array, row_num: np.ndarray) -> np.ndarray:
    values, is_valid = _known(column)
    return values[
        np.maximum.accumulate(np.arange(len(row_num)) * (is_valid | (row_num == 1)))
    ]


def _known(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values with nulls replaced by 0, and the validity mask."""
    return column.fill_null(0).to_numpy(), column.is_valid().to_numpy(
        zero_copy_only=False
    )


def _iter_window_values(
    values: np.ndarray, row_num: np.ndarray, window_size: int
) -> Iterator[np.ndarray]:
    """Yield the lagged values at each offset of a trailing window, oldest first."""
    return (_lag(values, row_num, offset) for offset in reversed(range(window_size)))


def _lag(values: np.ndarray, row_num: np.ndarray, offset: int) -> np.ndarray:
    """Lag values by `offset` rows within each series, defaulting to 0."""
    return np.where(row_num > offset, np.roll(values, offset), values.dtype.type(0))
