"""Tests for the helpers shared by the corpus operators."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from market_series.llm.common import components
from market_series.llm.common.collisions import find_colliding_entries
from market_series.llm.common.groups import with_shuffled_offsets, with_group_aggregates
from market_series.llm.common.inputs import filter_documents_by_id
from market_series.llm.common.staging import materialise, staging
from tests.llm import corpus

NO_AQE_OR_BROADCAST = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_filter_documents_by_id_deduplicates_and_preserves_columns(spark):
    rows = [(1, "a", "en"), (1, "b", "de"), (1, "b", "fr"), (2, "c"), (None, "d")]
    docs_df = corpus.make_dataframe(spark, rows)
    filtered_df = filter_documents_by_id(docs_df, docs_df.filter("text != 'c'"))
    assert filtered_df.columns == docs_df.columns
    assert [row[:3] for row in filtered_df.collect()] == [(1, "b", "fr")]


def test_group_aggregates_spread_hot_key_across_partitions(spark, settings):
    df = spark.range(3000).selectExpr("id", "IF(id < 2000, -1, id DIV 2) AS key")
    with settings(NO_AQE_OR_BROADCAST | {"spark.sql.shuffle.partitions": "16"}):
        aggregated_df = with_group_aggregates(
            df, ["key"], "id", n=("sum", "1"), top=("max", "id")
        )
        result = aggregated_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert all(
        (r.n, r.top) == ((2000, 1999) if r.id < 2000 else (2, r.id | 1)) for r in result
    )
    assert len(result) == 3000 and max(Counter(r.task for r in result).values()) < 750


def test_offsets_are_contiguous_and_independent_of_partitioning(spark, settings):
    df = spark.range(300).selectExpr("id", "id % 2 AS key", "1 + id % 7 AS size")

    def collect_offsets(n_partitions):
        with settings({"spark.sql.shuffle.partitions": n_partitions}):
            return sorted(
                with_shuffled_offsets(df, ["key"], "id", "size", "at").collect()
            )

    baseline = collect_offsets("2")
    assert baseline == collect_offsets("40")
    for key in (0, 1):
        starts, sizes = zip(
            *sorted((row.at, row.size) for row in baseline if row.key == key)
        )
        assert list(starts) == list(accumulate(sizes[:-1], initial=0))


@pytest.mark.parametrize("task_edges", [20, components.TASK_EDGES])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 200))]
    edges += [tuple(rng.sample(range(-100, -1), 2)) for _ in range(50)] * 2
    arrow_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(task_edges)}
    with settings(arrow_settings), staging(spark) as stage:
        actual = dict(
            components.connected_components(
                spark.createDataFrame(edges), stage
            ).collect()
        )
    expected = corpus.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_finds_key_collisions_within_and_across_partitions(spark):
    def generate_entries(row_id):
        keys = np.array(
            [row_id + 1000, row_id % 30, -7 if row_id < 5 else -row_id - 100]
        )
        yield {"key": keys, "owner": np.full(3, row_id)}

    actual_df = find_colliding_entries(
        spark.range(40, numPartitions=4), generate_entries, "key long, owner long", 0
    )
    expected = [(-7, n) for n in range(5)] + [
        (n % 30, n) for n in range(40) if n % 30 < 10
    ]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_staging_cleans_up_only_its_own_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "market_series.llm.common.staging.shared_folder", lambda _: tmp_path
    )
    (tmp_path / "other").write_text("not ours")
    with pytest.raises(OSError):
        with staging(spark) as stage:
            materialised_df = materialise(stage(spark.range(5)))
            raise OSError
    assert materialised_df.count() == 5 and (tmp_path / "other").exists()
    assert len(list(tmp_path.iterdir())) == 2
