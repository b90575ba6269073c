"""Jobs that export forecasts as CSV files and human-readable reports."""

from pyspark.sql import DataFrame, SparkSession

from market_series.operators import forecast, reports, trend
from market_series.parameters import DEFAULT_DAYS, FULL_HISTORY_PERIOD
from market_series.sources import forecast_csv
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs


def write_forecast_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DEFAULT_DAYS,
    period: str = FULL_HISTORY_PERIOD,
) -> DataFrame:
    """Export recursive forecasts under `forecast_csv`, one file per symbol."""
    outputs = Outputs(spark, output_dir)
    forecasts = forecast.recursive(Market(spark, data_dir, period).history(), days)
    forecast_csv.write_per_symbol(forecasts, outputs)
    return forecast_csv.read_per_symbol(spark, outputs)


def forecast_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DEFAULT_DAYS,
    period: str = FULL_HISTORY_PERIOD,
) -> DataFrame:
    """Write each symbol's same-day metrics and recursive forecast to `forecast_reports`."""
    origin_models = forecast.fit_and_score_origin_models(
        Market(spark, data_dir, period).enriched()
    )
    symbol_reports = reports.build_reports(forecast.roll_forward(origin_models, days))
    saved_reports = Outputs(spark, output_dir).save(
        "forecast_reports", reports.with_text(symbol_reports)
    )
    report_columns = (
        "title",
        "rmse",
        "r2",
        *forecast.FORECAST_VALUES,
        "metrics_line",
        "table_line",
    )
    return reports.explode_lines(saved_reports).select(
        "symbol", "date", *report_columns
    )


def trend_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DEFAULT_DAYS,
    period: str = FULL_HISTORY_PERIOD,
) -> DataFrame:
    """Write each symbol's trend forecast to `trend_reports`."""
    symbol_reports = reports.build_reports(
        trend.forecast(Market(spark, data_dir, period).closes(), days)
    )
    saved_reports = Outputs(spark, output_dir).save(
        "trend_reports", reports.with_text(symbol_reports)
    )
    return reports.explode_lines(saved_reports).select(
        "symbol", "date", "title", "predicted_close", "table_line"
    )
