"""Tests for conforming provider downloads to the bar schema."""

import datetime
import math

import pytest
from pyspark.errors import DateTimeException

from market_series.operators import bars, downloads
from market_series.plans.downloads import load_bar_files, rejected_bar_lines
from market_series.sources.csv_downloads import read_downloads
from tests.support import tables
from tests.support.compare import column
from tests.support.tables import make_date, make_timestamp


def test_conform_bars_renames_and_casts_columns_preserving_order(spark):
    raw_df = spark.createDataFrame(
        [(7, "x", math.nan, "2024-01-02 00:00:00", "A", "1.5")],
        "Volume int, Note string, `Adj Close` double, Date string, symbol string, Close string",
    )
    conformed_df = bars.conform_bars(raw_df)
    assert conformed_df.columns == ["volume", "adj_close", "date", "symbol", "close"]
    assert tuple(conformed_df.first()) == (7.0, None, make_date(1), "A", 1.5)


def test_conform_bars_raises_on_malformed_date_or_missing_close_column(spark):
    raw_df = spark.createDataFrame([("A", "soon", 1.0)], ["symbol", "Date", "Close"])
    with pytest.raises(DateTimeException):
        bars.conform_bars(raw_df).collect()
    with pytest.raises(ValueError, match="close"):
        bars.conform_bars(raw_df.drop("Close"))


def test_unpivots_wide_columns_to_bars(spark):
    column_names = [
        "Date",
        "Close_A.X",
        "Adj Close_A.X",
        "Close_B_C",
        "Note_D",
        "Close",
    ]
    wide_df = spark.createDataFrame(
        [("2024-01-01", 1.0, 2.0, math.nan, 4.0, 5.0)], column_names
    )
    assert sorted(map(tuple, downloads.unpivot_wide_columns(wide_df).collect())) == [
        ("A.X", make_date(0), None, None, None, 1.0, 2.0, None),
        ("B_C", make_date(0), None, None, None, None, None, None),
    ]


def test_rejected_lines_include_reason_and_line_number(spark, tmp_path):
    # Synthetic downloads that are intentionally malformed.
    malformed_csv = (
        "\nDate,Close\r\n2024-01-01,1\n\n2024-01-02\nDate,Close\n2024-01-03,1.5d\r\n"
    )
    files = [
        (n, "A", make_timestamp(0), body)
        for n, body in enumerate([None, "<html>", malformed_csv])
    ]
    rejected_df = rejected_bar_lines(spark, tables.write(tmp_path, bar_files=files))
    assert sorted(map(tuple, rejected_df.collect())) == [
        (0, 0, "A", "empty_file", None),
        (1, 0, "A", "bad_header", None),
        (2, 5, "A", "cell_count", "2024-01-02"),
        (2, 6, "A", "bad_date", "Date,Close"),
        (2, 7, "A", "bad_number", "2024-01-03,1.5d"),
    ]


def test_stale_or_duplicate_downloads_leave_existing_bars_unchanged(spark, tmp_path):
    newer_files = [(1, "A", make_timestamp(9), "Date,Close\n2024-01-01,2")]
    older_files = [
        (2, "A", make_timestamp(0), "Date,Close\n2024-01-01,1\n2024-01-02,3")
    ]
    for run_index, files in enumerate(
        [newer_files, older_files, older_files + newer_files]
    ):
        data_dir = tables.write(tmp_path / str(run_index), bar_files=files)
        stored_df = load_bar_files(spark, data_dir, tmp_path / "store")
        assert column(stored_df, "close") == [2, 3][: run_index + 1]


def test_symbols_are_parsed_from_csv_filenames(spark, tmp_path):
    symbols = ["A.X", "^B&C=F", "D+E %41"]
    (tmp_path / "monday").mkdir()
    for symbol in symbols:
        (tmp_path / "monday" / f"{symbol}.csv").write_bytes(
            b"Date,Close\r\n2024-01-01,5\r\n"
        )
    (tmp_path / "notes.txt").write_text("not a download")

    loaded_df = load_bar_files(spark, tmp_path, source="files").select(
        "symbol", "date", "close"
    )
    assert sorted(map(tuple, loaded_df.collect())) == sorted(
        (s, make_date(0), 5.0) for s in symbols
    )
    fetch_timestamps = column(
        read_downloads(spark, str(tmp_path)), "fetched_at", "symbol"
    )
    assert max(fetch_timestamps) <= datetime.datetime.now(datetime.UTC)
