"""Format forecasts as text reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from market_series.functions import expressions as sql
from market_series.functions.expressions import named_exprs

# Report labels and number formatting.
TITLE_PREFIX = "Stock Report - "
DATE_HEADING = "Date"
VALUE_HEADINGS = {
    "predicted_close": "Predicted Close",
    "bb_upper": "BB Upper",
    "bb_lower": "BB Lower",
    "rsi": "RSI",
}
METRIC_LABELS = {"rmse": "RMSE", "r2": "R²"}
CELL_SEPARATOR = "|"
VALUE_DECIMALS = 2
METRIC_DECIMALS = 4


def build_reports(
    forecast_df: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Build one report per forecast series, including its `last_close`.

    A report has a `title`, a `heading` and date-ordered `lines` (at most 60, the maximum horizon).
    Each line holds the formatted `table_line` and its raw values. Bollinger bands are included if
    the forecast has them, and a `metrics_line` is added if it has `rmse` and `r2`.
    """
    value_cols = [name for name in VALUE_HEADINGS if name in forecast_df.columns]
    metric_cols = [name for name in METRIC_LABELS if name in forecast_df.columns]

    cells = ", ".join(
        sql.format_fixed_point(name, VALUE_DECIMALS) for name in value_cols
    )
    table_line = f"concat_ws('{CELL_SEPARATOR}', STRING(date), {cells})"
    line_struct = (
        f"struct(step, date, {', '.join(value_cols)}, {table_line} AS table_line)"
    )
    series_aggs = {name: f"first({name})" for name in ("last_close", *metric_cols)}
    reports_df = forecast_df.groupBy(*keys).agg(
        *named_exprs(**series_aggs, lines=f"sort_array(collect_list({line_struct}))")
    )

    heading = CELL_SEPARATOR.join(
        [DATE_HEADING, *(VALUE_HEADINGS[name] for name in value_cols)]
    )
    header_exprs = {
        "title": f"concat('{TITLE_PREFIX}', symbol)",
        "heading": f"'{heading}'",
    }
    if metric_cols:
        metric_exprs = (
            f"concat('{METRIC_LABELS[name]}: ', {sql.format_fixed_point(name, METRIC_DECIMALS)})"
            for name in metric_cols
        )
        header_exprs["metrics_line"] = f"concat_ws(', ', {', '.join(metric_exprs)})"
    return reports_df.select("*", *named_exprs(**header_exprs))


def with_text(reports_df: DataFrame) -> DataFrame:
    """Add a `text` column with the full formatted report."""
    header_cols = [
        name
        for name in ("title", "metrics_line", "heading")
        if name in reports_df.columns
    ]
    text = rf"concat_ws('\n', {', '.join(header_cols)}, lines.table_line)"
    return reports_df.select("*", *named_exprs(text=text))


def explode_lines(reports_df: DataFrame) -> DataFrame:
    """Explode each report into one row per line, keeping the report-level columns."""
    return reports_df.selectExpr("* EXCEPT (lines)", "inline(lines)")
