"""Tests that streaming jobs match their batch equivalents regardless of input order or batching."""

import random
import shutil
import threading
import time
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from market_series.plans import indicators, indicators_sql, refresh_sql
from market_series.plans.ticks import ticks_to_daily_bars
from market_series.sources.keyed_table import KeyedTable
from market_series.sources.outputs import Outputs
from market_series.sources.tick_archive import TickArchive
from market_series.streaming import bars, requests, requests_sql, ticks, ticks_sql
from market_series.streaming.runner import Pace
from tests.support import expected, tables
from tests.support.compare import (
    assert_rows_equal,
    assert_scalable_plans,
    column,
    collect_rows,
)
from tests.support.expected import FIT_TOLERANCE
from tests.support.tables import make_timestamp

UPDATED_HISTORIES_SQL = f"""
FROM ({refresh_sql.MERGED_BARS}) QUALIFY count(update_id) OVER (PARTITION BY symbol) > 0
"""


def make_sql_check(sql, key):
    return lambda result, data_dir: assert_rows_equal(
        result, tables.run_sql(data_dir, sql), key
    )


def has_refreshed_forecasts(result, data_dir):
    expected_rows = expected.build_forecast_rows(data_dir, UPDATED_HISTORIES_SQL)
    assert_rows_equal(result, expected_rows, "symbol step", **FIT_TOLERANCE)


CHECKS = {
    "ticks": {
        ticks.stream_ticker: make_sql_check(ticks_sql.TICKER_VIEW, "symbol recency"),
        ticks.stream_tick_archive: make_sql_check(
            ticks_sql.ARCHIVE_INVENTORY, "symbol date"
        ),
        ticks.stream_minute_candles: make_sql_check(
            ticks_sql.MINUTE_CANDLES, "symbol minute_start"
        ),
        ticks.stream_band_alerts: make_sql_check(
            ticks_sql.BAND_ALERTS, "symbol date side"
        ),
        ticks.stream_portfolio_value: make_sql_check(
            ticks_sql.LIVE_PORTFOLIO_VALUES, "user_id"
        ),
    },
    "bar_updates": {
        bars.stream_bar_upserts: make_sql_check(
            refresh_sql.VERSIONED_BARS, "symbol date"
        ),
        bars.stream_forecast_refresh: has_refreshed_forecasts,
    },
    "daily_bars": {
        bars.stream_latest_indicators: make_sql_check(
            indicators_sql.LATEST_INDICATORS, "symbol"
        ),
    },
    "analysis_requests": {
        requests.stream_analysis_requests: make_sql_check(
            requests_sql.REQUEST_OUTCOMES, "request_id"
        ),
    },
}

parametrize_streaming_jobs = pytest.mark.parametrize(
    ("job", "streamed", "check"),
    [
        pytest.param(job, table, check, id=job.__name__)
        for table, jobs in CHECKS.items()
        for job, check in jobs.items()
    ],
)


@parametrize_streaming_jobs
def test_stream_matches_batch(spark, sample_dir, written_plans, job, streamed, check):
    check(job(spark, sample_dir), sample_dir)
    assert written_plans
    assert_scalable_plans(written_plans)


@parametrize_streaming_jobs
def test_reads_partitioned_input(spark, awkward_dir, tmp_path, job, streamed, check):
    data_dir = tmp_path / "data"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{streamed}.parquet")
    )
    arrow_table = tables.make_arrow_table(streamed, tables.read(awkward_dir, streamed))
    if streamed == "ticks":
        arrow_table = arrow_table.append_column(
            "date", arrow_table["ts"].cast(tables.DAY)
        )
    elif streamed == "daily_bars":
        arrow_table = arrow_table.append_column("year", pc.year(arrow_table["date"]))
    partition_col = next(
        name
        for name in ("year", "date", "forecast_days")
        if name in arrow_table.column_names
    )
    pq.write_to_dataset(
        arrow_table, data_dir / f"{streamed}.parquet", partition_cols=[partition_col]
    )
    check(job(spark, data_dir), awkward_dir)


def test_bars_built_from_ticks_can_be_streamed(spark, awkward_dir, tmp_path):
    ticks_to_daily_bars(spark, awkward_dir, tmp_path)
    batch_result = indicators.latest_indicators(spark, tmp_path)
    assert_rows_equal(
        bars.stream_latest_indicators(spark, tmp_path), batch_result, "symbol"
    )


def test_ticker_retains_latest_fifty_ticks_and_bounds_dir_count(spark, tmp_path):
    for start in range(0, 400, 40):
        tick_rows = [
            ("A", make_timestamp(n), n, 1.0, 1) for n in range(start, start + 40)
        ]
        tables.write(tmp_path, ticks=tick_rows)
    ticker_df = ticks.stream_ticker(spark, tmp_path, tmp_path, Pace(files_per_batch=1))
    assert column(spark.read.parquet(*ticker_df.inputFiles()), "seq", "seq") == list(
        range(350, 400)
    )
    assert len(list(Path(tmp_path, "ticker").iterdir())) == 4


@parametrize_streaming_jobs
@pytest.mark.usefixtures("low_skew_threshold")
def test_result_is_unaffected_by_out_of_order_batches_and_restarts(
    spark, awkward_dir, tmp_path, job, streamed, check
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{streamed}.parquet")
    )
    rows = tables.read(awkward_dir, streamed)
    random.Random(1).shuffle(rows)

    for batches in ([rows[0::3], []], [rows[1::3], rows[2::3] + rows[:20]], []):
        for batch in batches:
            tables.write(data_dir, **{streamed: batch})
        result = job(spark, data_dir, output_dir, Pace(files_per_batch=1))
    check(result, awkward_dir)


@parametrize_streaming_jobs
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job, streamed, check
):
    def inject_streaming_failure(write):
        def write_then_fail(self, rows):
            result = write(self, rows)
            if spark.streams.active:
                raise OSError("storage went away")
            return result

        return write_then_fail

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", inject_streaming_failure(KeyedTable.upsert))
        patch.setattr(
            KeyedTable, "replace_all", inject_streaming_failure(KeyedTable.replace_all)
        )
        patch.setattr(
            TickArchive, "append", inject_streaming_failure(TickArchive.append)
        )
        with pytest.raises(StreamingQueryException, match="storage went away"):
            job(spark, awkward_dir, tmp_path)
    check(job(spark, awkward_dir, tmp_path), awkward_dir)


def test_archive_stores_raw_ticks_partitioned_by_utc_date(spark, tmp_path):
    tick_rows = [
        ("A", make_timestamp(-1), 1, 10.0, None),
        ("A", make_timestamp(0), 2, None, 5),
    ]
    ticks.stream_tick_archive(
        spark, tables.write(tmp_path, ticks=tick_rows * 2), tmp_path
    )

    partitions = (
        "archived/date=2024-08-29/hour=23",
        "quarantined/date=2024-08-30/hour=0",
    )
    for partition, tick in zip(partitions, tick_rows):
        partition_df = spark.read.parquet(
            str(Path(tmp_path, "tick_archive", f"status={partition}"))
        )
        assert [tuple(row.values()) for row in collect_rows(partition_df)] == [tick]


def test_running_stream_publishes_as_ticks_arrive(spark, tmp_path):
    ticker_table = Outputs(spark, tmp_path).table(
        "ticker", ticks.TICKER_SCHEMA, ["symbol"]
    )

    def wait_for(directions):
        deadline = time.monotonic() + 120
        while column(ticker_table.read(), "direction", "recency") != directions:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    tables.write(tmp_path, ticks=[("A", make_timestamp(5), 1, 10.0, 1)])
    args = (spark, tmp_path, tmp_path, Pace(every="200 milliseconds"))
    stream_thread = threading.Thread(target=ticks.stream_ticker, args=args)
    stream_thread.start()
    try:
        wait_for([None])
        tables.write(tmp_path, ticks=[("A", make_timestamp(1), 2, 12.0, 1)])
        wait_for(["down", None])
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
