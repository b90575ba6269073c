"""End-to-end tests for the analysis pipelines and their outputs."""

from collections import Counter

import pytest

from market_series.plans import analysis, analysis_sql, bars_sql
from market_series.plans.requests_sql import REQUESTED_BARS, VALIDATED_REQUESTS
from market_series.streaming.requests_sql import REQUEST_OUTCOMES
from tests.support import brute_force as brute
from tests.support import tables
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.expected import FIT_TOLERANCE, FORECAST_COLUMNS


def build_expected_analysis(data_dir):
    series = brute.group_series_by(
        tables.run_sql(data_dir, REQUESTED_BARS), "symbol", "period"
    )
    valid_requests = tables.run_sql(
        data_dir, f"FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok'"
    )
    for series_key, bars in series.items():
        requests = [
            row
            for row in valid_requests
            if (row["symbol"], row["period"]) == series_key
        ]
        enriched = brute.add_indicators(bars)
        last_close = brute.last_close(bars)
        forecast = brute.recursive_forecast(
            enriched, max(row["forecast_days"] for row in requests)
        )
        metrics = brute.compute_same_day_metrics(*brute.split(enriched))
        for request in requests:
            for bar in forecast[: request["forecast_days"]]:
                portfolio_value = (
                    request["investment"] * bar["close"] / last_close
                    if last_close
                    else None
                )
                yield {
                    **brute.select_columns(
                        request | bar, f"request_id symbol period {FORECAST_COLUMNS}"
                    ),
                    "portfolio_value": portfolio_value,
                    **metrics,
                }


def test_full_analysis(spark, data_dir):
    expected_rows = brute.decimals_to_floats(build_expected_analysis(data_dir))
    assert_rows_equal(
        analysis.full_analysis(spark, data_dir),
        expected_rows,
        "request_id step",
        **FIT_TOLERANCE,
    )


def assert_exports_match(spark, output_dir, responses, header):
    """Assert that CSV files and reports match each request's responses, with report lines in date order."""
    csv_rows = [
        row
        for rows in tables.read_csv_files(output_dir / "forecast_csv").values()
        for row in rows
    ]
    assert {",".join(row) for row in csv_rows} == {f"request_id,symbol,period,{header}"}
    exported_rows = sorted(
        (
            int(row["request_id"]),
            row["symbol"],
            row["Date"],
            float(row["Predicted_Close"]),
        )
        for row in csv_rows
    )
    assert exported_rows == sorted(
        (r["request_id"], r["symbol"], str(r["date"]), r["predicted_close"])
        for r in responses
    )

    reports = {
        row["request_id"]: row
        for row in collect_rows(spark.read.parquet(f"{output_dir}/reports"))
    }
    step_counts = Counter(response["request_id"] for response in responses)
    assert {
        request_id: len(report["lines"]) for request_id, report in reports.items()
    } == step_counts
    for response in responses:
        report = reports[response["request_id"]]
        assert report["title"] == f"Stock Report - {response['symbol']}"
        assert (
            report["lines"][response["step"] - 1]["predicted_close"]
            == response["predicted_close"]
        )
        assert report.get("rmse") == response.get("rmse")


@pytest.mark.usefixtures("low_skew_threshold")
def test_full_analysis_outputs(spark, awkward_dir, tmp_path):
    responses = collect_rows(analysis.full_analysis(spark, awkward_dir, tmp_path))

    expected_rows = brute.decimals_to_floats(build_expected_analysis(awkward_dir))
    assert_rows_equal(responses, expected_rows, "request_id step", **FIT_TOLERANCE)
    assert_exports_match(
        spark, tmp_path, responses, "Date,Predicted_Close,BB_Upper,BB_Lower,RSI"
    )
    rejected_sql = f"FROM ({VALIDATED_REQUESTS}) WHERE status != 'ok'"
    stored_df = spark.read.parquet(f"{tmp_path}/refused_requests")
    assert_rows_equal(
        stored_df, tables.run_sql(awkward_dir, rejected_sql), "request_id"
    )

    key_columns = ("symbol", "period", "date")
    chart_df = spark.read.parquet(f"{tmp_path}/chart_data")
    history = tables.run_sql(
        awkward_dir, f"SELECT {', '.join(key_columns)} FROM ({REQUESTED_BARS})"
    )
    assert_rows_equal(
        chart_df.filter("NOT predicted").select(*key_columns),
        history,
        " ".join(key_columns),
    )
    assert {
        tuple(row)
        for row in chart_df.filter("predicted").select(*key_columns, "close").collect()
    } == {
        (*(response[name] for name in key_columns), response["predicted_close"])
        for response in responses
    }

    samples_df = spark.read.parquet(f"{tmp_path}/sample_predictions").select(
        "symbol", "period"
    )
    series = brute.group_series_by(history, "symbol", "period")
    splits = {series_key: brute.split(rows) for series_key, rows in series.items()}
    assert Counter(map(tuple, samples_df.collect())) == {
        series_key: min(len(test), 20)
        for series_key, (train, test) in splits.items()
        if train and test
    }


def test_trend_analysis_outputs(spark, awkward_dir, tmp_path):
    analysis.trend_analysis(spark, awkward_dir, tmp_path)
    responses = collect_rows(analysis.trend_analysis(spark, awkward_dir, tmp_path))

    assert_rows_equal(
        responses,
        tables.run_sql(awkward_dir, analysis_sql.TREND_RESPONSES),
        "request_id step",
    )
    assert_exports_match(spark, tmp_path, responses, "Date,Predicted_Close,RSI")
    rejected_sql = (
        f"SELECT request_id, status FROM ({REQUEST_OUTCOMES}) WHERE status != 'ok'"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/refused_requests").select(
        "request_id", "status"
    )
    assert_rows_equal(
        stored_df, tables.run_sql(awkward_dir, rejected_sql), "request_id"
    )
    candles_sql = f"""SELECT * EXCLUDE (adj_close, volume), {bars_sql.CANDLE_CLASS} AS candle
                  FROM ({REQUESTED_BARS})"""
    stored_df = spark.read.parquet(f"{tmp_path}/candles")
    assert_rows_equal(
        stored_df, tables.run_sql(awkward_dir, candles_sql), "symbol period date"
    )
