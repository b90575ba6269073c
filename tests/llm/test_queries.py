"""Integration tests for the queries and pipeline on the sample tables."""

import subprocess
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark import cloudpickle
from market_series.llm import (
    __main__,
    cover_tree,
    queries,
    queries_sql,
    segments,
    signatures,
    suffix_arrays,
    tokenizing,
)
from market_series.llm.common import collisions, components
from tests.support.compare import assert_rows_equal


def query_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


@pytest.mark.parametrize(
    ("name", "sql", "key"),
    [
        ("near_copies", queries_sql.NEAR_DUPLICATE_GROUPS, "doc_id"),
        ("near_embeddings", queries_sql.EMBEDDING_DUPLICATE_GROUPS, "vec_id"),
        ("exact_copies", queries_sql.EXACT_DUPLICATE_GROUPS, "doc_id"),
        ("archived_pages", queries_sql.ARCHIVE_RECORDS, "page_id"),
        ("repeated_lines", queries_sql.TEXTS_WITHOUT_REPEATED_LINES, "doc_id"),
    ],
    ids=lambda value: value if value.isidentifier() else "",
)
def test_pipeline_output_matches_reference_sql(
    spark, sample_dir, tmp_path, name, sql, key
):
    __main__.main([name, "--data-dir", sample_dir, "--output-dir", str(tmp_path)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / name)), query_sql(sample_dir, sql), key
    )


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.repeated_lines, queries.source_mixture]
)
def test_sql_only_queries_avoid_python_execution(
    spark, sample_dir, tmp_path, written_plans, query
):
    query(spark, sample_dir).write.parquet(str(tmp_path / "result"))
    forbidden_nodes = (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert len(written_plans) > 1
    assert not [
        node for node in forbidden_nodes for plan in written_plans if node in plan
    ]


def test_toxicity_meets_f1_threshold_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) >= 0.85


def test_executor_code_unpickles_without_package_installed():
    classes = [
        segments.Lexicon,
        signatures.SignatureScheme,
        suffix_arrays.IncrementalSuffixIndex,
    ]
    functions = [
        cover_tree.traverse,
        collisions._build_shard_blocks,
        components._contract_edges,
    ]
    pickled = cloudpickle.dumps([*classes, *functions, tokenizing.WordEncoder])
    script = "import pickle, sys; sys.modules['market_series'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
