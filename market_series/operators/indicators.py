"""Moving averages, RSI and Bollinger bands computed with Spark window functions.

Window frames are row-based, end at the current row and are partial at the start of a series. A row
with a null price counts toward the frame size but contributes no value.

Each indicator is a list of projection steps. A step maps column names to SQL expressions that may
reference earlier steps. When indicators are combined, their steps are merged by position, so any
combination costs two window passes over one sort.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions.expressions import quote_identifier
from market_series.functions.rolling import enriched_bar_struct
from market_series.functions.series import DAILY, Series
from market_series.parameters import (
    MA_WINDOWS,
    BOLLINGER_NUM_STD,
    BOLLINGER_WINDOW,
    BAR_VALUE_COLUMNS,
    INDICATORS,
    MAX_WINDOW,
    NEUTRAL_RSI,
    RSI_WINDOW,
)

ProjectionSteps = list[dict[str, str]]

# Rows per partial sum (tile) in long moving averages. Must divide every moving average window.
TILE_ROWS = 25


def with_moving_averages(
    df: DataFrame, series: Series = DAILY, price_col: str = "close"
) -> DataFrame:
    """Add `ma50` and `ma200`, which are null when every price in the window is null."""
    return _apply_steps(df, _moving_average_steps(series, price_col))


def add_rsi(
    df: DataFrame,
    series: Series = DAILY,
    price_col: str = "close",
    length: int = RSI_WINDOW,
) -> DataFrame:
    """Add `rsi` and its intermediate columns.

    Gains and losses use simple averages, without smoothing. The RSI is neutral until the window is
    full, and whenever the price is constant within it.
    """
    return _apply_steps(df, _rsi_steps(series, price_col, length))


def add_bollinger_bands(
    df: DataFrame, series: Series = DAILY, price_col: str = "close"
) -> DataFrame:
    """Add `bb_mid` (mean), `bb_std` (sample standard deviation), `bb_upper` and `bb_lower`."""
    return _apply_steps(df, _bollinger_steps(series, price_col))


def forward_fill(bars_df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Forward-fill null prices and volume, using 0 before the first non-null value."""
    return _apply_steps(bars_df, _forward_fill_steps(series, bars_df.columns))


def add_price_indicators(df: DataFrame, series: Series, price_col: str) -> DataFrame:
    """Add all indicators for `price_col` without filling nulls."""
    return _apply_steps(df, *_all_indicator_steps(series, price_col)).select(
        *_columns_with_indicators(df)
    )


def add_indicators(bars_df: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add or replace all indicators, then fill nulls in the indicators and bar values.

    Indicators are computed from unfilled closes, so this is not idempotent: a second call reads the
    filled closes and may return different values.

    Series with a `position` use an Arrow UDF that returns the same rows. It is faster when every
    indicator is needed for every row, but prevents column pruning and series filter pushdown.
    """
    if series.position:
        value_cols = [name for name in BAR_VALUE_COLUMNS if name in bars_df.columns]
        bar_exprs = {
            name: f"_bar.{name} AS {name}" for name in (*value_cols, *INDICATORS)
        }
        columns = (
            bar_exprs.get(name, quote_identifier(name))
            for name in _columns_with_indicators(bars_df)
        )
        return bars_df.withColumn(
            "_bar", enriched_bar_struct(value_cols, series, TILE_ROWS)
        ).selectExpr(*columns)
    enriched_df = _apply_steps(
        bars_df,
        *_all_indicator_steps(series, "close"),
        _forward_fill_steps(series, bars_df.columns),
    )
    # A mean becomes null when the last non-null close leaves its window. Its previous value was the
    # mean of that close alone, so forward-filling the mean is equivalent to using the filled close.
    mean_cols = (*MA_WINDOWS, "bb_mid", "bb_upper", "bb_lower")
    fill_exprs = {name: f"coalesce({name}, close) AS {name}" for name in mean_cols}
    return enriched_df.selectExpr(
        *(
            fill_exprs.get(name, quote_identifier(name))
            for name in _columns_with_indicators(bars_df)
        )
    )


def trim_to_lookback(bars_df: DataFrame) -> DataFrame:
    """Keep only the bars needed to compute each symbol's latest indicators.

    These are the last `MAX_WINDOW` bars, plus the bar with each column's last non-null value,
    regardless of age.
    """
    fill_source_conditions = (
        f"date = max(IF({name} IS NULL, NULL, date)) OVER {DAILY.whole}"
        for name in BAR_VALUE_COLUMNS
        if name in bars_df.columns
    )
    return _filter_by_window(
        bars_df,
        " OR ".join([_is_in_last_n_sql(DAILY, MAX_WINDOW), *fill_source_conditions]),
    )


def trim_to_lookback_since(bars_df: DataFrame, since_col: str) -> DataFrame:
    """Keep only the bars needed for each symbol's indicators from the `since_col` date onward."""
    fill_source_conditions = (
        f"date = max(IF({name} IS NULL OR date >= {since_col}, NULL, date)) OVER {DAILY.whole}"
        for name in BAR_VALUE_COLUMNS
        if name in bars_df.columns
    )
    in_lookback = (
        f"coalesce(lead(date, {MAX_WINDOW}) OVER {DAILY.ordered} >= {since_col}, true)"
    )
    return _filter_by_window(
        bars_df, " OR ".join([in_lookback, *fill_source_conditions])
    )


def get_last_rows(df: DataFrame, n: int, series: Series = DAILY) -> DataFrame:
    """Return the last `n` rows of each series without an extra descending sort."""
    return _filter_by_window(df, _is_in_last_n_sql(series, n))


def compute_latest_indicators(bars_df: DataFrame) -> DataFrame:
    """Return each symbol's last `add_indicators` row, computed from only the lookback bars."""
    return get_last_rows(add_indicators(trim_to_lookback(bars_df)), 1)


def _moving_average_steps(series: Series, price_col: str) -> ProjectionSteps:
    """Build moving averages from partial sums, because Spark re-sums a sliding frame for every row.

    Subtracting cumulative sums would be as fast, but a single outlier price would then reduce the
    precision of every later average.
    """

    def mean_sql(length: int) -> str:
        offsets = range(TILE_ROWS, length, TILE_ROWS)
        lagged_sums = (
            f"lag(_tile, {offset}, 0D) OVER {series.ordered}" for offset in offsets
        )
        count = f"_priced - lag(_priced, {length}, 0L) OVER {series.ordered}"
        return f"try_divide({' + '.join(['_tile', *lagged_sums])}, {count})"

    return [
        {
            "_tile": f"coalesce(sum({price_col}) OVER {series.last(TILE_ROWS)}, 0D)",
            "_priced": f"count({price_col}) OVER {series.so_far}",
        },
        {name: mean_sql(length) for name, length in MA_WINDOWS.items()},
    ]


def _rsi_steps(series: Series, price_col: str, length: int) -> ProjectionSteps:
    def mean_sql(expr: str) -> str:
        return f"IF(_row < {length}, NULL, sum({expr}) OVER {series.last(length)} / {length})"

    gain = "IF(delta > 0, delta, 0D)"
    loss = "IF(delta < 0, -delta, 0D)"
    return [
        {
            "delta": f"{price_col} - lag({price_col}) OVER {series.ordered}",
            "_row": f"row_number() OVER {series.ordered}",
        },
        {
            "gain": gain,
            "loss": loss,
            "avg_gain": mean_sql(gain),
            "avg_loss": mean_sql(loss),
            "_avg_move": mean_sql("abs(delta)"),
        },
        {"rsi": f"coalesce(100 * try_divide(avg_gain, _avg_move), {NEUTRAL_RSI}D)"},
    ]


def _bollinger_steps(series: Series, price_col: str) -> ProjectionSteps:
    window = series.last(BOLLINGER_WINDOW)
    return [
        {
            "bb_mid": f"avg({price_col}) OVER {window}",
            "bb_std": f"coalesce(stddev_samp({price_col}) OVER {window}, 0D)",
        },
        {
            "bb_upper": f"bb_mid + {BOLLINGER_NUM_STD} * bb_std",
            "bb_lower": f"bb_mid - {BOLLINGER_NUM_STD} * bb_std",
        },
    ]


def _forward_fill_steps(series: Series, columns: list[str]) -> ProjectionSteps:
    value_cols = (name for name in BAR_VALUE_COLUMNS if name in columns)
    return [
        {
            name: f"coalesce(last({name}, true) OVER {series.so_far}, 0D)"
            for name in value_cols
        }
    ]


def _all_indicator_steps(series: Series, price_col: str) -> list[ProjectionSteps]:
    return [
        _moving_average_steps(series, price_col),
        _rsi_steps(series, price_col, RSI_WINDOW),
        _bollinger_steps(series, price_col),
    ]


def _columns_with_indicators(df: DataFrame) -> list[str]:
    return [*(name for name in df.columns if name not in INDICATORS), *INDICATORS]


def _apply_steps(df: DataFrame, *indicators: ProjectionSteps) -> DataFrame:
    """Apply the indicators' steps, merged by position, then drop `_`-prefixed temporary columns."""
    for steps in zip_longest(*indicators, fillvalue={}):
        df = df.withColumns(
            {name: F.expr(sql) for step in steps for name, sql in step.items()}
        )
    computed_cols = (name for steps in indicators for step in steps for name in step)
    return df.drop(*(name for name in computed_cols if name.startswith("_")))


def _is_in_last_n_sql(series: Series, n: int) -> str:
    return f"lead({series.order[0]}, {n}) OVER {series.ordered} IS NULL"


def _filter_by_window(df: DataFrame, window_condition: str) -> DataFrame:
    return (
        df.selectExpr("*", f"{window_condition} AS _keep").filter("_keep").drop("_keep")
    )
