"""Recursive forecasting, where each predicted close updates the indicators for the next step.

Window functions cannot express this recurrence, so it runs as an Arrow UDF. The UDF loops over
forecast steps and is vectorised across all series in a batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from market_series.parameters import (
    MA_WINDOWS,
    BOLLINGER_NUM_STD,
    BOLLINGER_WINDOW,
    BAR_VALUE_COLUMNS,
    ENRICHED_VALUE_COLUMNS,
    MAX_WINDOW,
    NEUTRAL_RSI,
    RSI_WINDOW,
)

ColumnArrays = dict[str, np.ndarray]

# Bound on a prediction's rounding error, relative to the sum of its terms' absolute values.
ROUNDING_TOLERANCE = 32 * np.finfo(float).eps


def series_tail_agg(value_cols: Sequence[str]) -> Column:
    """Aggregate a series to its last `date` and `value_cols`, and trailing `closes`, oldest first.

    Spark cannot mix built-in and Arrow aggregates in one aggregation. Using an Arrow aggregate
    lets this share a single pass over the bars with the model fit.
    """
    fields = {"date": pa.date32(), **dict.fromkeys(value_cols, pa.float64())}
    tail_type = pa.struct({**fields, "closes": pa.list_(pa.float64())})

    def extract_tail(*arrays: pa.Array) -> pa.Scalar:
        bars = pa.record_batch(list(arrays), names=list(fields)).sort_by("date")[
            -MAX_WINDOW:
        ]
        return pa.scalar(
            {**bars[-1:].to_pylist()[0], "closes": bars["close"].to_numpy()}, tail_type
        )

    return F.arrow_udf(extract_tail, from_arrow_type(tail_type))(*fields)


def compute_series_tails(bars: pa.RecordBatch, bounds: np.ndarray) -> pa.Array:
    """Compute the `series_tail_agg` result for each date-sorted series delimited by `bounds`."""
    lengths = np.diff(bounds)
    tail_mask = np.repeat(bounds[1:], lengths) - np.arange(len(bars)) <= MAX_WINDOW
    offsets = np.append(0, np.minimum(lengths, MAX_WINDOW).cumsum())
    closes = pa.ListArray.from_arrays(offsets, bars["close"].filter(tail_mask))
    return bars.take(bounds[1:] - 1).append_column("closes", closes).to_struct_array()


def series_tail_type(value_cols: Sequence[str]) -> StructType:
    """Return the schema of the `series_tail_agg` result."""
    fields = (
        "date date",
        *(f"{name} double" for name in value_cols),
        "closes array<double>",
    )
    return StructType.fromDDL(", ".join(fields))


def future_bars(bar: Column, closes: Column, model: Column, days: Column) -> Column:
    """Forecast a series' next `days` bars as an array of structs of values and indicators.

    `bar` is a struct of the last bar's values and `closes` holds the trailing closes, oldest first.
    `model` is a struct of `features`, `coefficients` and `intercept`.
    """
    fields = ", ".join(f"{name} double" for name in ENRICHED_VALUE_COLUMNS)
    return F.arrow_udf(_roll_forward, f"array<struct<{fields}>>")(
        bar, closes, model, days
    )


def _roll_forward(
    bar: pa.Array, closes: pa.Array, model: pa.Array, days: pa.Array
) -> pa.Array:
    weights = {
        name: _feature_coefficient(model, name) for name in ENRICHED_VALUE_COLUMNS
    }
    intercept = model.field("intercept").to_numpy()
    horizons = days.to_numpy()
    lengths = closes.value_lengths().to_numpy()
    n_steps = int(horizons.max(initial=0))

    # One row per series: zero padding, historical closes, then slots for predicted closes.
    prices = np.zeros((len(bar), MAX_WINDOW + n_steps))
    prices[:, :MAX_WINDOW][
        _right_aligned_mask(lengths, MAX_WINDOW)
    ] = closes.flatten().to_numpy()
    forecast = {name: np.empty((len(bar), n_steps)) for name in ENRICHED_VALUE_COLUMNS}

    # An unstable model may overflow. That invalidates its own series but must not fail the batch.
    with np.errstate(all="ignore"):
        row = {name: bar.field(name).to_numpy() for name in BAR_VALUE_COLUMNS}
        row |= _compute_latest_indicators(prices[:, :MAX_WINDOW], lengths)
        for step in range(n_steps):
            index = MAX_WINDOW + step
            terms = [
                *(weights[name] * row[name] for name in ENRICHED_VALUE_COLUMNS),
                intercept,
            ]
            prices[:, index] = _sum_with_rounding_guard(
                terms, prices[:, index - RSI_WINDOW : index]
            )
            row = _build_next_bar(row, prices[:, index])
            row |= _compute_latest_indicators(
                prices[:, : index + 1], lengths + step + 1
            )
            for name, values in row.items():
                forecast[name][:, step] = values

    in_horizon = np.arange(n_steps) < horizons[:, None]
    bars = pa.StructArray.from_arrays(
        [values[in_horizon] for values in forecast.values()], list(forecast)
    )
    return pa.ListArray.from_arrays(np.append(0, horizons.cumsum()), bars)


def _feature_coefficient(model: pa.Array, feature: str) -> np.ndarray:
    """Sum each model's coefficients for `feature`, which may be absent or listed more than once."""
    names = model.field("features")
    coefficients = model.field("coefficients")
    matches = pc.equal(names.flatten(), feature)
    model_indices = names.value_parent_indices().filter(matches).to_numpy()
    return np.bincount(
        model_indices, coefficients.flatten().filter(matches).to_numpy(), len(model)
    )


def _sum_with_rounding_guard(
    terms: list[np.ndarray], recent_closes: np.ndarray
) -> np.ndarray:
    """Sum the prediction terms, keeping a flat series' last close if the change is rounding error.

    RSI is scale-invariant, so rounding error in an otherwise flat window would push it to 0 or 100.
    """
    predicted = sum(terms)
    last_close = recent_closes[:, -1]
    tolerance = ROUNDING_TOLERANCE * sum(map(np.abs, terms))
    is_flat = (recent_closes == last_close[:, None]).all(axis=1)
    return np.where(
        is_flat & (np.abs(predicted - last_close) < tolerance), last_close, predicted
    )


def _build_next_bar(previous: ColumnArrays, close: np.ndarray) -> ColumnArrays:
    """Build a bar that spans from the previous close to `close`, carrying the volume forward."""
    return {
        "open": previous["close"],
        "high": np.maximum(previous["close"], close),
        "low": np.minimum(previous["close"], close),
        "close": close,
        "adj_close": close,
        "volume": previous["volume"],
    }


def _compute_latest_indicators(prices: np.ndarray, lengths: np.ndarray) -> ColumnArrays:
    """Compute the latest indicators. Each row of `prices` has `lengths` closes, left-padded."""

    def trailing_mean(values: np.ndarray, window_size: int) -> np.ndarray:
        return values[:, -window_size:].sum(axis=1) / np.minimum(lengths, window_size)

    # Subtract the latest close so constant closes have a standard deviation of exactly zero.
    in_window = _right_aligned_mask(lengths, BOLLINGER_WINDOW)
    offsets = (prices[:, -BOLLINGER_WINDOW:] - prices[:, -1:]) * in_window
    sum_squares = (
        ((offsets - trailing_mean(offsets, BOLLINGER_WINDOW)[:, None]) * in_window) ** 2
    ).sum(axis=1)
    std = np.sqrt(sum_squares / np.clip(lengths - 1, 1, BOLLINGER_WINDOW - 1))
    middle = trailing_mean(prices, BOLLINGER_WINDOW)

    changes = np.diff(prices[:, -RSI_WINDOW - 1 :]) * _right_aligned_mask(
        lengths - 1, RSI_WINDOW
    )
    gain = np.maximum(changes, 0).sum(axis=1)
    abs_change = np.abs(changes).sum(axis=1)
    return {
        **{
            name: trailing_mean(prices, window_size)
            for name, window_size in MA_WINDOWS.items()
        },
        "rsi": np.where(
            (lengths >= RSI_WINDOW) & (abs_change > 0),
            100 * (gain / abs_change),
            NEUTRAL_RSI,
        ),
        "bb_mid": middle,
        "bb_std": std,
        "bb_upper": middle + BOLLINGER_NUM_STD * std,
        "bb_lower": middle - BOLLINGER_NUM_STD * std,
    }


def _right_aligned_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with `width` columns that selects the last `lengths` entries of each row."""
    return np.arange(width, 0, -1) <= lengths[:, None]
