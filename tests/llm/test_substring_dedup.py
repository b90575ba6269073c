"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from market_series.llm.substring_dedup import remove_repeated_substrings
from market_series.llm.suffix_arrays import IncrementalSuffixIndex
from tests.llm import corpus
from tests.support.compare import assert_rows_equal


def brute_force(rows, length):
    seen = set()
    for doc_id, text in corpus.texts_by_id(rows).items():
        data = text.encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"x" * length
        seen.update(windows)
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"x+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }


def text(seed, n_words):
    return " ".join(corpus.random_words(seed, n_words))


def test_edge_case_and_long_texts_match_reference(spark):
    passage, long_text = text(0, 40), text(1, 20_000)
    rows = corpus.with_edge_case_rows(
        [
            passage,
            f"<{passage[:49]}>",
            f"[{passage[:50]}]",
            passage[100:150] + passage[10:60],
            passage[:25],
            passage[25:50],
            text(2, 20) * 2,
            long_text,
            long_text[65_000:66_000] + "!" + long_text[-50:],
            "é世" * 30,
            "è世" + "é世" * 30,
            "\0" * 49 + "a" + "\0" * 60,
            "\0" * 50,
            "a" * 70_000,
            "a" * 51,
        ]
    )
    result_df = remove_repeated_substrings(corpus.make_dataframe(spark, rows))
    assert_rows_equal(result_df, brute_force(rows, 50), "doc_id")


@pytest.mark.parametrize("length", [9, 50])
def test_oversized_shards_match_reference(spark, length):
    rng, passage = random.Random(length), text(0, 12)

    def make_noise():
        return "".join(rng.choices("abc", k=rng.randrange(40)))

    rows = [
        (doc_id, make_noise() + passage * (doc_id % 3) + make_noise())
        for doc_id in range(300)
    ]
    rng.shuffle(rows)
    result_df = remove_repeated_substrings(
        corpus.make_dataframe(spark, rows), length, shard_suffixes=200
    )
    assert_rows_equal(result_df, brute_force(rows, length), "doc_id")


def test_intermediate_tables_batch_spans_into_blocks(spark, monkeypatch):
    writer_cls = type(spark.range(0).write)
    row_counts = []
    original_parquet = writer_cls.parquet

    def write_and_count_rows(self, path, **options):
        original_parquet(self, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(writer_cls, "parquet", write_and_count_rows)
    rows = [(doc_id, text(doc_id % 10, 2_000)) for doc_id in range(30)]
    result_df = remove_repeated_substrings(corpus.make_dataframe(spark, rows))
    assert_rows_equal(result_df, brute_force(rows, 50), "doc_id")
    assert 0 < max(row_counts) <= len(rows)


def test_extreme_ids_and_passage_shared_by_all_documents(spark):
    ids = [
        -(2**63),
        -(2**31) + 1,
        -1,
        2**31 - 1,
        2**63 - 1,
        *range(0, 60 << 40, 1 << 40),
    ]
    rows = [
        (doc_id, text(n, 5) + text(0, 30) * 2 + text(n % 40, 20) + "-" * 3 * n)
        for n, doc_id in enumerate(ids)
    ]
    result_df = remove_repeated_substrings(
        corpus.make_dataframe(spark, rows), shard_suffixes=300
    )
    assert_rows_equal(result_df, brute_force(rows, 50), "doc_id")


def test_empty_input(spark):
    assert remove_repeated_substrings(corpus.make_dataframe(spark, [])).collect() == []


@given(st.lists(st.sampled_from(b"\0a\xff"), min_size=30).map(bytes), st.integers(1, 9))
def test_index_merges_levels_logarithmically_and_finds_all_matches(data, batch_size):
    index = IncrementalSuffixIndex(data, 4)
    positions = np.arange(len(data) - 3)
    for n_batches, batch_start in enumerate(
        range(0, len(positions), batch_size), start=1
    ):
        batch = positions[batch_start : batch_start + batch_size]
        expected = [data.find(data[pos : pos + 4]) // 7 < pos // 7 for pos in batch]
        assert index.add(batch, batch // 7).tolist() == expected
        assert len(index.levels) == n_batches.bit_count()
    for level in index.levels:
        suffixes = [data[pos : pos + 4] for pos in level.positions]
        assert suffixes == sorted(set(suffixes))
