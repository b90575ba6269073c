"""Tests that hot keys are detected and split across tasks, with no overhead for unskewed input."""

import pytest
from pyspark.sql import functions as F

from market_series.functions.series import TICKS
from market_series.operators.skew import MIN_HOT_ROWS_SETTING, HotKeys
from market_series.operators.slices import SeriesSlicer
from market_series.plans import ticks, ticks_sql
from tests.support import tables
from tests.support.compare import assert_rows_equal

NUM_ROWS = 600_000


def make_skewed_ticks(spark, ts="id", seq="id"):
    """Build ticks where every third row has symbol HOT and uses the `ts` and `seq` expressions."""
    return spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, 'HOT', STRING(id % 1000)) AS symbol",
        f"timestamp_seconds(IF(id % 3 = 0, {ts}, id)) AS ts",
        f"IF(id % 3 = 0, {seq}, id) AS seq",
    )


def get_max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_only_skewed_keys_are_detected_as_hot(spark):
    assert len(HotKeys.find(make_skewed_ticks(spark)).parts) == 1
    assert not HotKeys.find(make_skewed_ticks(spark).filter("symbol != 'HOT'"))
    assert not HotKeys.find(make_skewed_ticks(spark).limit(0))


@pytest.mark.parametrize(
    "ts", ["id", "0"], ids=["spread over time", "all in one instant"]
)
def test_slices_have_bounded_size_and_preserve_all_rows(spark, ts):
    sliced_df = SeriesSlicer(make_skewed_ticks(spark, ts), TICKS, lead_in=199).split()
    assert get_max_group_size(sliced_df, "symbol", "slice") < NUM_ROWS / 10
    assert sliced_df.filter("NOT borrowed").count() == NUM_ROWS

    overlap_counts = (
        sliced_df.filter("slice > 0")
        .groupBy("slice")
        .agg(F.count_if("borrowed"))
        .collect()
    )
    assert len(overlap_counts) >= 4
    assert all(count >= 199 for _, count in overlap_counts)


def test_slices_are_deterministic_when_recomputed_with_different_parallelism(
    spark, settings
):
    sliced_df = SeriesSlicer(make_skewed_ticks(spark), TICKS, lead_in=199).split()

    def collect_slice_stats():
        return sorted(
            sliced_df.groupBy("slice", "borrowed")
            .agg(F.min("seq"), F.count("*"))
            .collect()
        )

    initial_stats = collect_slice_stats()
    with settings({"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert collect_slice_stats() == initial_stats


@pytest.mark.usefixtures("low_skew_threshold")
def test_quotes_handle_null_ticker_skew_and_request_bursts_between_ticks(
    spark, tmp_path
):
    request_rows = [
        {
            "request_id": n,
            "requested_at": tables.make_timestamp(n),
            "ticker": "a" if n % 2 else None,
        }
        for n in range(4_000)
    ]
    tick_rows = [
        ("A", tables.make_timestamp(second), 1, float(second), 1)
        for second in (500, 3_501)
    ]
    data_dir = tables.write(tmp_path, analysis_requests=request_rows, ticks=tick_rows)
    expected = tables.run_sql(data_dir, ticks_sql.REQUEST_QUOTES)
    assert_rows_equal(ticks.quote_requests(spark, data_dir), expected, "request_id")


def test_hot_key_is_deduplicated_before_shuffle_by_symbol(spark):
    skewed_df = make_skewed_ticks(spark, ts="0", seq="0")
    deduplicated_df = HotKeys.find(skewed_df).collapse(skewed_df, TICKS.identity)
    assert deduplicated_df.filter("symbol = 'HOT'").count() == 1
    assert deduplicated_df.count() == NUM_ROWS * 2 // 3 + 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_is_balanced_and_matches_unsalted_join(spark, settings, how):
    fact_df = make_skewed_ticks(spark).filter("seq < 60000")
    lookup_df = spark.createDataFrame(
        [("HOT", 1), ("7", 2), ("7", 3)], "symbol string, value int"
    )
    shuffle_join_conf = {
        MIN_HOT_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(shuffle_join_conf):
        salted_df = HotKeys.find(fact_df).join(
            fact_df, lookup_df, ["symbol"], ["seq"], how
        )
        assert (
            get_max_group_size(
                salted_df.withColumn("task", F.spark_partition_id()), "task"
            )
            < 6_000
        )
        unsalted_df = fact_df.join(lookup_df, "symbol", how)
        assert sorted(salted_df.drop("ts").collect()) == sorted(
            unsalted_df.drop("ts").collect()
        )
