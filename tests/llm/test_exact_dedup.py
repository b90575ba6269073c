"""Tests for exact deduplication, with and without heavy hitters."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from market_series.llm import exact_dedup
from tests.llm import corpus
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("counters", [1, 8, exact_dedup.MISRA_GRIES_COUNTERS])
def test_duplicate_groups_are_independent_of_broadcast_digests(spark, counters):
    prefix = "x" * 1_000_000
    texts = [
        "Same",
        "sAME",
        "same ",
        "É",
        "é",
        prefix + "a",
        prefix + "A",
        prefix + "b",
        *["hot"] * 60,
    ]
    rows = corpus.with_edge_case_rows(
        texts + corpus.random_words(0, 100, vocabulary=70)
    )
    groups = defaultdict(list)
    for doc_id, text in corpus.texts_by_id(rows).items():
        groups["".join(c.lower() if c.isascii() else c for c in text)].append(doc_id)
    expected = [
        {
            "doc_id": doc_id,
            "keep_id": ids[-1],
            "group_size": len(ids),
            "kept": doc_id == ids[-1],
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(corpus.make_dataframe(spark, rows), counters),
        expected,
        "doc_id",
    )


def test_find_heavy_hitters_returns_only_frequent_digests_with_exact_counts(spark):
    digest_expr = "binary(IF(id % 3 = 0, 'hot', string(id DIV 3))) AS digest"
    digests_df = spark.range(900, numPartitions=4).selectExpr(
        "id AS doc_id", digest_expr
    )
    assert exact_dedup.find_heavy_hitters(digests_df, 10).collect() == [
        (b"hot", 897, 300)
    ]


@pytest.mark.parametrize("counters", [1, 8, exact_dedup.MISRA_GRIES_COUNTERS])
def test_keeps_max_id_per_group_and_preserves_columns(spark, counters):
    rows = corpus.with_edge_case_rows(
        ["a" * 1_000_000, "b", "B", *["hot", "HOT", None] * 30, "c"]
    )
    texts = corpus.texts_by_id(rows)
    max_id_by_text = {text.lower(): doc_id for doc_id, text in texts.items()}
    docs_df = corpus.make_dataframe(spark, rows).selectExpr("*", "0 AS keep_id")
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df, counters)
    assert deduped_df.columns == docs_df.columns
    actual = sorted((row.doc_id, row.text or "") for row in deduped_df.collect())
    assert actual == [
        (doc_id, texts[doc_id]) for doc_id in sorted(max_id_by_text.values())
    ]


def test_heavy_hitters_are_deduplicated_before_shuffle(spark, settings, capsys):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, '', string(id DIV 2)) text"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exact_dedup.drop_exact_duplicates(docs_df, 10).explain()
    plan = capsys.readouterr().out
    assert re.search(r"Exchange hash.*\n(.*Project.*\n)*.*BroadcastHashJoin", plan)


def test_empty_input(spark):
    assert (
        exact_dedup.drop_exact_duplicates(corpus.make_dataframe(spark, [])).collect()
        == []
    )


@given(st.lists(st.integers(0, 12)), st.integers(1, 6))
def test_misra_gries_satisfies_size_and_error_bounds(items, counters):
    summary = exact_dedup.misra_gries(items, counters)
    assert len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary[item] <= count
