"""Tests for CSV exports and reports."""

import re
from decimal import Decimal

from market_series.operators import reports
from market_series.plans import exports, models, trends_sql
from tests.support import expected, tables
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.expected import FIT_TOLERANCE
from tests.support.tables import make_date

VALUE_COLUMNS = ("predicted_close", "bb_upper", "bb_lower", "rsi")


def is_formatted_value(text, value, decimals):
    """Check that `text` is `value` rounded to `decimals` places in fixed-point notation ("n/a" for None)."""
    if value is None:
        return text == "n/a"
    format_match = re.fullmatch(rf"-?\d+\.\d{{{decimals}}}", text)
    return format_match and abs(
        Decimal(text) - Decimal(repr(value))
    ) * 10**decimals <= Decimal("0.5")


def test_csv_exports_match_forecast(spark, data_dir, tmp_path):
    exports.write_forecast_csv(spark, data_dir, tmp_path, days=9)
    exported_df = exports.write_forecast_csv(spark, data_dir, tmp_path)

    expected_rows = expected.build_forecast_rows(
        data_dir, columns=f"date {' '.join(VALUE_COLUMNS)}"
    )
    assert_rows_equal(exported_df, expected_rows, "symbol date", **FIT_TOLERANCE)
    files = tables.read_csv_files(tmp_path / "forecast_csv")
    assert len(files) == len(expected.forecasts(data_dir))
    symbols = dict(spark.read.parquet(f"{tmp_path}/forecast_csv_symbols").collect())
    for path, csv_rows in files.items():
        forecast = expected.forecasts(data_dir)[
            symbols[path.parent.name.removeprefix("name=")]
        ]
        assert ",".join(csv_rows[0]) == "Date,Predicted_Close,BB_Upper,BB_Lower,RSI"
        assert [row["Date"] for row in csv_rows] == [
            str(bar["date"]) for bar in forecast
        ]


def test_csv_export_round_trips_edge_case_symbols(spark, tmp_path):
    symbols = ["株" * 300, "株" * 299 + "式", "", "../a", "A", "a"]
    bars = [
        {"symbol": symbol, "date": make_date(0), "close": 1.0} for symbol in symbols
    ]
    exported_df = exports.write_forecast_csv(
        spark, tables.write(tmp_path, daily_bars=bars), tmp_path
    )
    assert sorted(row.symbol for row in exported_df.collect()) == sorted(symbols * 7)
    assert len(tables.read_csv_files(tmp_path / "forecast_csv")) == len(symbols)


def test_forecast_report(spark, data_dir):
    report_df = exports.forecast_report(spark, data_dir)

    expected_rows = expected.build_forecast_rows(
        data_dir, columns=f"date {' '.join(VALUE_COLUMNS)}"
    )
    assert_rows_equal(
        report_df.select("symbol", "date", *VALUE_COLUMNS),
        expected_rows,
        "symbol date",
        **FIT_TOLERANCE,
    )
    metrics_df = (
        report_df.filter("rmse IS NOT NULL").select("symbol", "rmse", "r2").distinct()
    )
    assert_rows_equal(
        metrics_df, models.same_day_metrics(spark, data_dir).drop("n_test"), "symbol"
    )
    for row in collect_rows(report_df):
        assert row["title"] == f"Stock Report - {row['symbol']}"
        rmse, r2 = re.fullmatch("RMSE: (.*), R²: (.*)", row["metrics_line"]).groups()
        assert is_formatted_value(rmse, row["rmse"], 4) and is_formatted_value(
            r2, row["r2"], 4
        )
        date, *cells = row["table_line"].split("|")
        assert date == str(row["date"])
        assert all(
            is_formatted_value(cell, row[name], 2)
            for cell, name in zip(cells, VALUE_COLUMNS, strict=True)
        )


def test_trend_report(spark, data_dir):
    report_df = exports.trend_report(spark, data_dir)

    forecast_sql = (
        f"SELECT symbol, date, predicted_close FROM ({trends_sql.TREND_FORECAST})"
    )
    assert_rows_equal(
        report_df.drop("title", "table_line"),
        tables.run_sql(data_dir, forecast_sql),
        "symbol date",
    )
    for row in collect_rows(report_df):
        date, close, rsi = row["table_line"].split("|")
        assert (date, rsi) == (str(row["date"]), "50.00")
        assert is_formatted_value(close, row["predicted_close"], 2)


def test_report_text_formatting(spark):
    rows = [(2, make_date(1), -0.126, 7.0), (1, make_date(0), 12345678901.0, 100.0)]
    forecast_df = spark.createDataFrame(
        rows, ["step", "date", "predicted_close", "rsi"]
    ).selectExpr(
        "*", "'A' AS symbol", "1D AS last_close", "1e-7 AS rmse", "DOUBLE(NULL) AS r2"
    )
    assert reports.with_text(
        reports.build_reports(forecast_df)
    ).first().text.splitlines() == [
        "Stock Report - A",
        "RMSE: 0.0000, R²: n/a",
        "Date|Predicted Close|RSI",
        "2024-01-01|12345678901.00|100.00",
        "2024-01-02|-0.13|7.00",
    ]
