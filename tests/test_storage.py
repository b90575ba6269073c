"""Stored tables: upserts, reruns and runs that are cut short."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from market_series.operators import partitioning
from market_series.operators.ticks import filter_new_ticks
from market_series.plans import bars, refresh, refresh_sql, requests, ticks
from market_series.sources import keyed_table
from market_series.sources.keyed_table import KeyedTable
from market_series.sources.market import Market
from market_series.sources.outputs import CHECKPOINT_DIR_SETTING, Outputs, shared_folder
from market_series.sources.tick_archive import TickArchive
from tests.support import expected, tables
from tests.support.compare import assert_rows_equal, column, collect_rows
from tests.support.expected import FIT_TOLERANCE
from tests.support.tables import make_timestamp

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


def collect_sorted_rows(rows):
    return sorted(map(tuple, rows.collect()))


def test_an_upsert_replaces_all_rows_of_its_keys(spark, table):
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.upsert(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], SCHEMA))
    earlier = table.read()
    table.upsert(spark.createDataFrame([("a", 4), ("c", 5)], SCHEMA))
    table.upsert(spark.createDataFrame([("c", 6), ("c", 7)], SCHEMA))

    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 3), ("c", 6), ("c", 7)]
    assert collect_sorted_rows(table.read_matching(earlier.select("key"))) == [
        ("a", 4),
        ("b", 3),
    ]
    assert collect_sorted_rows(earlier) == [("a", 1), ("a", 2), ("b", 3)]


def test_a_write_that_is_cut_short_does_not_count(spark, table, tmp_path):
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    table.upsert(rows)
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(rows.withColumn("value", F.raise_error("lost").cast("int")))
    unmarked = rows.selectExpr("key", "9 AS value", "3 AS _version").write
    unmarked.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.parquet(str(tmp_path / "0000000003-changes"))

    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(rows.withColumn("value", F.lit(2)))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_change_sets_are_folded_into_a_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    for number in range(4):
        table.upsert(spark.createDataFrame([("a", number), (str(number), 0)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        ("0", 0),
        ("1", 0),
        ("2", 0),
        ("3", 0),
        ("a", 3),
    ]
    assert all("5-snapshot" in path for path in table.read().inputFiles())


def test_small_changes_merge_with_each_other_and_old_folders_go(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    large = spark.range(100_000).selectExpr("string(id) AS key", "-1 AS value")
    for _ in range(2):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).replace_all(large)

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    n_folders = []
    for number in range(14):
        table.upsert(spark.sql(f"SELECT '{number % 5}' AS key, {number} AS value"))
        n_folders.append(len(list(tmp_path.iterdir())))

    assert collect_sorted_rows(table.read().filter("value >= 0")) == list(
        zip("01234", (10, 11, 12, 13, 9))
    )
    assert table.read().count() == 100_000 and max(n_folders[8:]) <= max(n_folders[:8])
    snapshots = sorted(path.name for path in tmp_path.glob("*-snapshot"))
    assert snapshots == ["0000000001-snapshot", "0000000002-snapshot"]


def test_merging_a_day_opens_neither_other_years_nor_the_input_history(spark, tmp_path):
    history = [
        {"symbol": "A", "date": tables.make_date(n), "close": 1.0}
        for n in (-800, -400, 0, 1)
    ]
    data_dir = tables.write(tmp_path, daily_bars=history, bar_updates=[])
    refresh.upsert_bars(spark, data_dir, tmp_path)
    # These files are damaged on purpose, so that opening any of them fails.
    untouched = [
        *tmp_path.glob("bars/*/span=202[12]/*.parquet"),
        *tmp_path.glob("daily*/*"),
    ]
    assert len(untouched) == 3
    for path in untouched:
        path.write_bytes(b"not Parquet")

    update = {
        "update_id": 1,
        "fetched_at": make_timestamp(0),
        **history[-1],
        "close": 2.0,
    }
    refresh.upsert_bars(spark, tables.write(tmp_path, bar_updates=[update]), tmp_path)
    stored = refresh.BarStore(spark, Outputs(spark, tmp_path)).bars
    assert column(
        stored.read_near(Market(spark, data_dir).table("bar_updates")), "close"
    ) == [2]


def test_the_archive_reads_as_little_for_a_late_batch_as_for_an_early_one(
    spark, tmp_path
):
    def feed(first, end):
        ts = f"timestamp_seconds({make_timestamp(0).timestamp()} + id * 7) AS ts"
        rows = spark.range(first, end, numPartitions=1)
        return rows.selectExpr(
            "'A' AS symbol", ts, "id AS seq", "1D AS price", "1L AS quantity"
        )

    archive = TickArchive(spark, str(tmp_path))
    for first in range(0, 2000, 100):
        if first % 600 == 100:
            assert archive.read_possible_copies(feed(first, first + 100)).isEmpty()
            assert 0 < archive.read_minutes_of(feed(first, first + 100)).count() < 9
        archive.append(feed(first, first + 100))
    days_later = feed(50_000, 50_100).union(feed(3, 4))
    assert [row.seq for row in archive.read_possible_copies(days_later).collect()] == [
        3
    ]


@pytest.mark.usefixtures("low_skew_threshold")
@pytest.mark.parametrize("n_copies", [10, 5_000])
def test_a_larger_feed_makes_more_tasks_not_larger_ones(spark, monkeypatch, n_copies):
    def feed(first, end, seq="id"):
        rows = spark.range(first, end, numPartitions=1).selectExpr(f"{seq} AS seq")
        return rows.selectExpr("'A' AS symbol", "timestamp_seconds(seq) AS ts", "seq")

    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 200, raising=False)
    fresh = filter_new_ticks(
        feed(0, 4_000).union(feed(0, n_copies, seq="7L")), feed(3_990, 4_100)
    )
    placed = fresh.selectExpr("seq", "spark_partition_id() AS task").collect()
    assert sorted(row.seq for row in placed) == list(range(3_990))
    assert max(Counter(row.task for row in placed).values()) < 300


def test_a_cluster_never_falls_back_on_a_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    shared = {CHECKPOINT_DIR_SETTING: "hdfs:///shared"}
    assert (
        shared_folder(SimpleNamespace(sparkContext=context, conf=shared))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tick_bars_replace_their_own_days_and_feed_the_bar_jobs(spark, tmp_path):
    feeds = [
        [
            ("A", make_timestamp(0), 1, 10.0, 1),
            ("A", make_timestamp(86_400), 2, 11.0, 1),
        ],
        [
            ("A", make_timestamp(86_400), 2, 11.0, 1),
            ("A", make_timestamp(86_401), 3, 12.0, 1),
        ],
    ]
    for run, feed in enumerate(feeds):
        data_dir = tables.write(tmp_path / str(run), ticks=feed)
        ticks.ticks_to_daily_bars(spark, data_dir, tmp_path / "bars")
    assert column(bars.candle_series(spark, tmp_path / "bars"), "candle") == [
        "flat",
        "up",
    ]


def test_a_job_never_overwrites_what_it_did_not_write(spark, tmp_path):
    bar = {"symbol": "A", "date": tables.make_date(0), "close": 1.0}
    tables.write(
        tmp_path, daily_bars=[bar], ticks=[("A", make_timestamp(0), 1, 10.0, 1)]
    )
    with pytest.raises(FileExistsError, match="daily_bars"):
        ticks.ticks_to_daily_bars(spark, tmp_path, tmp_path)
    assert column(tables.read(tmp_path, "daily_bars"), "close") == [1]


def test_accepted_and_refused_requests_are_stored_apart(spark, awkward_dir, tmp_path):
    checked = requests.validate_requests(spark, awkward_dir, tmp_path)
    statuses = {row.status for row in checked.collect()}
    for outcome, wanted in {"accepted": {"ok"}, "refused": statuses - {"ok"}}.items():
        stored = spark.read.parquet(f"{tmp_path}/requests/outcome={outcome}")
        assert {row.status for row in stored.collect()} == wanted


def expected_refreshed_forecasts(data_dir):
    merged = expected.histories(data_dir, refresh_sql.MERGED_BARS)
    return [
        row
        | {"based_on": merged[row["symbol"]][-1]["date"]}
        | {
            "refreshed": any(
                bar["update_id"] is not None for bar in merged[row["symbol"]]
            )
        }
        for row in expected.build_forecast_rows(data_dir, refresh_sql.MERGED_BARS)
    ]


def test_refresh_forecasts(spark, data_dir):
    actual = refresh.refresh_forecasts(spark, data_dir)
    assert_rows_equal(
        actual, expected_refreshed_forecasts(data_dir), "symbol step", **FIT_TOLERANCE
    )


def test_refreshes_that_stop_after_merging_the_bars_are_completed_by_a_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.BarStore, "touched_history", stop)
        for job in (refresh.refresh_forecasts, refresh.refresh_indicators):
            with pytest.raises(OSError, match="stopped"):
                job(spark, awkward_dir, tmp_path / job.__name__)

    forecasts = refresh.refresh_forecasts(
        spark, awkward_dir, tmp_path / "refresh_forecasts"
    )
    assert_rows_equal(
        forecasts,
        expected_refreshed_forecasts(awkward_dir),
        "symbol step",
        **FIT_TOLERANCE,
    )
    enriched = refresh.refresh_indicators(
        spark, awkward_dir, tmp_path / "refresh_indicators"
    )
    afresh = tables.run_sql(awkward_dir, refresh_sql.REFRESHED_INDICATORS)
    assert_rows_equal(enriched, afresh, "symbol date")


def test_only_rows_that_an_update_can_reach_are_rewritten(spark, awkward_dir, tmp_path):
    refresh.refresh_indicators(spark, awkward_dir, tmp_path)

    reachable = f"""SELECT symbol, date FROM ({refresh_sql.MERGED_BARS})
                    QUALIFY count(update_id) OVER (PARTITION BY symbol ORDER BY date) > 0"""
    rewritten = spark.read.parquet(f"{tmp_path}/indicators/*-changes").select(
        "symbol", "date"
    )
    assert_rows_equal(rewritten, tables.run_sql(awkward_dir, reachable), "symbol date")


def test_rejected_updates_are_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        refresh.upsert_bars(spark, awkward_dir, tmp_path)
    quarantine = refresh.BarStore(spark, Outputs(spark, tmp_path)).quarantine
    reasons = sorted(row["reason"] for row in collect_rows(quarantine.read()))
    assert reasons == ["no_date", "no_symbol", "no_symbol"]
