"""Tests for the CLI, including how commands handle empty input tables."""

import pytest

from market_series import cli
from market_series.plans import trends
from tests.support import tables
from tests.support.compare import assert_rows_equal, collect_rows


def run_cli(command, data_dir, output_dir, *options):
    cli.main(
        [command, "--data-dir", data_dir, "--output-dir", str(output_dir), *options]
    )


def test_query_output_is_written_under_command_name(spark, awkward_dir, tmp_path):
    run_cli("trend_forecast", awkward_dir, tmp_path, "--days", "3")
    stored_df = spark.read.parquet(f"{tmp_path}/trend_forecast")
    assert_rows_equal(
        stored_df, trends.trend_forecast(spark, awkward_dir, days=3), "symbol step"
    )


def test_stream_processes_available_data_and_exits(
    spark, awkward_dir, tmp_path, capsys
):
    run_cli("stream_ticker", awkward_dir, tmp_path, "--files-per-batch", "1")
    assert "recency" in capsys.readouterr().out


@pytest.mark.parametrize("method", ["recursive", "trend"])
def test_analyses_single_ticker_without_requests_table(
    spark, awkward_dir, tmp_path, method
):
    options = [
        "--ticker",
        " flat",
        "--days",
        "2",
        "--investment",
        "5000",
        "--method",
        method,
    ]
    run_cli("analyse_ticker", awkward_dir, tmp_path, *options)
    portfolio_df = spark.read.parquet(f"{tmp_path}/portfolio_paths")
    expected_rows = [
        {"symbol": "FLAT", "step": step, "portfolio_value": 5000.0} for step in (1, 2)
    ]
    assert_rows_equal(portfolio_df.select(*expected_rows[0]), expected_rows, "step")


def test_unknown_ticker_is_recorded_as_rejected(spark, awkward_dir, tmp_path):
    run_cli("analyse_ticker", awkward_dir, tmp_path, "--ticker", "nothing")
    assert (
        spark.read.parquet(f"{tmp_path}/refused_requests").first().status == "no_data"
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_commands()) <= set(capsys.readouterr().out.split())


def test_loads_download_with_two_level_header(spark, tmp_path):
    lines = [
        "Price,Close,Close,Volume",
        "Ticker,A.B,^C_D,A.B",
        "Date,,,",
        "2024-01-01,1.5,,7",
    ]
    (tmp_path / "many.csv").write_text("\n".join(lines))
    run_cli("load_wide_download", str(tmp_path), tmp_path, "--file", "many.csv")
    loaded_df = spark.read.parquet(f"{tmp_path}/load_wide_download")
    assert sorted(
        map(tuple, loaded_df.select("symbol", "date", "close", "volume").collect())
    ) == [
        ("A.B", tables.make_date(0), 1.5, 7),
        ("^C_D", tables.make_date(0), None, None),
    ]


@pytest.mark.parametrize(
    "name", sorted(cli.get_commands().keys() - {"analyse_ticker", "load_wide_download"})
)
def test_empty_input_returns_no_rows_or_zero_coefficients(spark, tmp_path, name):
    data_dir = tables.write(tmp_path, **dict.fromkeys(tables.SCHEMAS, ()))
    rows = collect_rows(cli.get_commands()[name](spark, data_dir))
    expected_rows = [(0, 0)] * 10 if name == "fit_pooled_next_day" else []
    assert [(row["coefficient"], row["n_train"]) for row in rows] == expected_rows
