"""Helpers for writing and reading input tables without Spark."""

import csv
import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
ID = pa.int64()
NUMBER = pa.float64()
DAY = pa.date32()
BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
BAR_SCHEMA = {"symbol": TEXT, "date": DAY, **dict.fromkeys(BAR_VALUE_COLUMNS, NUMBER)}

SCHEMAS = {
    "daily_bars": BAR_SCHEMA,
    "ticks": {
        "symbol": TEXT,
        "ts": TIMESTAMP,
        "seq": ID,
        "price": NUMBER,
        "quantity": ID,
    },
    "bar_updates": {"update_id": ID, "fetched_at": TIMESTAMP, **BAR_SCHEMA},
    "bar_files": {"file_id": ID, "symbol": TEXT, "fetched_at": TIMESTAMP, "body": TEXT},
    "wide_bars": {
        "download_id": ID,
        "date": DAY,
        "headers": pa.list_(TEXT),
        "cells": pa.list_(NUMBER),
    },
    "analysis_requests": {
        "request_id": ID,
        "user_id": ID,
        "requested_at": TIMESTAMP,
        "ticker": TEXT,
        "period": TEXT,
        "forecast_days": pa.int32(),
        "investment": ID,
    },
    "holdings": {
        "holding_id": ID,
        "user_id": ID,
        "symbol": TEXT,
        "bought_on": DAY,
        "investment": ID,
    },
    "supplied_models": {
        "model_id": ID,
        "symbol": TEXT,
        "features": pa.list_(TEXT),
        "coefficients": pa.list_(NUMBER),
        "intercept": NUMBER,
    },
}


def make_date(day_offset):
    """Return the date `day_offset` days after Monday, 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=day_offset)


def make_timestamp(seconds):
    """Return the timestamp `seconds` seconds after 2024-08-30 00:00:00 UTC."""
    return datetime.datetime(2024, 8, 30, tzinfo=datetime.UTC) + datetime.timedelta(
        seconds=seconds
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow input table from dicts or tuples. Columns omitted from a dict are null."""
    schema = SCHEMAS[table_name]
    records = [
        r if isinstance(r, dict) else dict(zip(schema, r, strict=True)) for r in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(schema))


def write(data_dir, **rows_by_table):
    """Append one Parquet file to each named table in `data_dir` and return the directory path."""
    for table_name, rows in rows_by_table.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores files prefixed with "_". Write, then rename, so streams never read a partial file.
        filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), table_dir / f"_{filename}")
        (table_dir / f"_{filename}").rename(table_dir / filename)
    return str(data_dir)


def read(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_csv_files(directory):
    """Map each CSV file path under `directory` to its rows, as dicts of strings."""
    return {
        path: list(csv.DictReader(path.read_text(encoding="utf-8").splitlines()))
        for path in Path(directory).rglob("*.csv")
    }


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in SCHEMAS:
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table().to_pylist()


def closes(spark, **closes_by_symbol):
    """Build a DataFrame of close-only bars on consecutive days, starting at `make_date(0)`."""
    rows = [
        {"symbol": symbol, "date": make_date(day_offset), "close": close}
        for symbol, values in closes_by_symbol.items()
        for day_offset, close in enumerate(values)
    ]
    return spark.createDataFrame(make_arrow_table("daily_bars", rows[::-1])).select(
        "symbol", "date", "close"
    )
