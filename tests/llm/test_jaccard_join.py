"""Tests for the partition-based Jaccard similarity join against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from market_series.llm import jaccard_join
from market_series.llm.signatures import SignatureScheme
from tests.llm import corpus
from tests.support.compare import assert_rows_equal


def brute_force(rows, percent, width):
    shingles = {}
    for doc_id, text in corpus.texts_by_id(rows).items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
        )
        starts = range(max(1, len(words) - width + 1)) if words else ()
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles.items(), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]
    return [
        {"doc_id": doc_id, "n_shingles": len(shingles[doc_id]), "component_id": root}
        for doc_id, root in corpus.connected_components(shingles, edges).items()
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = corpus.random_words(rng.random(), 1)
    return words


def test_matches_brute_force_on_edge_cases_and_near_threshold_pairs(spark):
    texts = ["One two", "one\tTWO\n", "one two three", "É b", "é b", "a\xa0b", "a b"]
    texts += ["x " * 9, "x " * 5]
    for size in range(5, 130, 5):
        words = corpus.random_words(size, size + 4)
        texts += [" ".join(words), " ".join(words[: size * 4 // 5 + 4 - size % 2])]
    long_doc = corpus.random_words(0, 20_000)
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(long_doc, random.Random(0), 300)),
    ]
    rows = corpus.with_edge_case_rows(texts)
    actual_df = jaccard_join.find_near_duplicates(corpus.make_dataframe(spark, rows))
    assert_rows_equal(actual_df, brute_force(rows, 80, 5), "doc_id")


@pytest.mark.parametrize(
    ("percent", "width", "vocabulary"), [(80, 5, 5000), (55, 1, 90)]
)
def test_matches_brute_force_on_edit_chains_with_shared_suffix(
    spark, monkeypatch, percent, width, vocabulary
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 7)
    rng = random.Random(1)
    suffix = corpus.random_words(0, 12, vocabulary)
    texts = []
    for seed in range(1, 90):
        variants = [
            corpus.random_words(seed, rng.randrange(5, 18 * width + 8), vocabulary)
            + suffix
        ]
        for _ in range(rng.randrange(8)):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randint(1, 2))
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force(rows, percent, width)
    assert 20 < len({row["component_id"] for row in expected}) < len(rows) - 20
    actual_df = jaccard_join.find_near_duplicates(
        corpus.make_dataframe(spark, rows), percent / 100, width
    )
    assert_rows_equal(actual_df, expected, "doc_id")


def test_deduplicates_large_cluster_without_enumerating_all_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    rng = random.Random(2)
    words = corpus.random_words(0, 120)
    docs_df = corpus.make_dataframe(
        spark, [(n, " ".join(apply_random_edits(words, rng, 1))) for n in range(600)]
    )
    assert [
        row.doc_id for row in jaccard_join.drop_near_duplicates(docs_df).collect()
    ] == [0]
    assert sum(candidate_counts) < 2 * 600


def test_empty_input(spark):
    assert (
        jaccard_join.find_near_duplicates(corpus.make_dataframe(spark, [])).collect()
        == []
    )


@given(st.integers(1, 100), st.integers(1, 3000), st.data())
def test_compatible_set_sizes_share_band_with_enough_segments(
    percent, larger_size, data
):
    threshold = Fraction(percent, 100)
    smaller_size = data.draw(st.integers(-(-larger_size * percent // 100), larger_size))
    scheme = SignatureScheme(5, threshold)
    (home_band,) = (band for band in scheme.bands(smaller_size) if band.is_home)
    (probe_band,) = (
        band for band in scheme.bands(larger_size) if band.salt == home_band.salt
    )
    max_distance = int((smaller_size + larger_size) * (1 - threshold) / (1 + threshold))
    assert max_distance <= min(
        probe_band.probe_distance, probe_band.any_distance, home_band.any_distance
    )
    assert (
        max(probe_band.any_distance, home_band.any_distance)
        < home_band.n_segments
        == probe_band.n_segments
    )
