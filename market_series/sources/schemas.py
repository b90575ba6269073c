"""Explicit schemas for the input tables, so reads never rely on schema inference."""

from collections.abc import Iterable

from market_series.parameters import BAR_VALUE_COLUMNS


def double_fields(names: Iterable[str]) -> str:
    """Return a DDL fragment that declares `names` as double columns."""
    return ", ".join(f"{name} double" for name in names)


BARS = f"symbol string, date date, {double_fields(BAR_VALUE_COLUMNS)}"
TICKS = "symbol string, ts timestamp, seq bigint, price double, quantity bigint"
BAR_UPDATES = f"update_id bigint, fetched_at timestamp, {BARS}"
MODELS = (
    "symbol string, features array<string>, coefficients array<double>, intercept double, "
    "n_train bigint, train_rmse double"
)

INPUT_SCHEMAS = {
    "daily_bars": BARS,
    "ticks": TICKS,
    "bar_updates": BAR_UPDATES,
    "bar_files": "file_id bigint, symbol string, fetched_at timestamp, body string",
    "wide_bars": "download_id bigint, date date, headers array<string>, cells array<double>",
    "analysis_requests": (
        "request_id bigint, user_id bigint, requested_at timestamp, "
        "ticker string, period string, forecast_days int, investment bigint"
    ),
    "holdings": (
        "holding_id bigint, user_id bigint, symbol string, bought_on date, investment bigint"
    ),
    "supplied_models": (
        "model_id bigint, symbol string, "
        "features array<string>, coefficients array<double>, intercept double"
    ),
}
