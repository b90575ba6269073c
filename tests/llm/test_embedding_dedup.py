"""Tests for cover tree search against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from market_series.llm import cover_tree, embedding_dedup
from tests.llm import corpus
from tests.support.compare import assert_rows_equal

COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}


def make_clustered_vectors(seed, n_vectors, dimensions):
    """Generate vectors in clusters with widely different variances."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(8, size=n_vectors)
    noise = rng.normal(size=(n_vectors, dimensions)) * 0.4 ** cluster_ids[:, None] * 3
    return rng.normal(size=(8, dimensions))[cluster_ids] + noise


def links_of(rows, threshold):
    valid_vectors = {
        vec_id: (np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if vector
        and None not in (vec_id, label, *vector)
        and 0 < math.hypot(*vector) < math.inf
    }
    return [
        (a, b)
        for a, b in combinations(sorted(valid_vectors), 2)
        if valid_vectors[a][1] == valid_vectors[b][1]
        and valid_vectors[a][0] @ valid_vectors[b][0] >= threshold
    ]


@pytest.mark.parametrize(
    ("block_vectors", "shelf_bytes"),
    [
        (20, 1),
        (20, 2000),
        (20, embedding_dedup.SHELF_BYTES),
        (1024, embedding_dedup.SHELF_BYTES),
    ],
)
def test_matches_brute_force_with_edge_case_vectors(
    spark, monkeypatch, block_vectors, shelf_bytes
):
    monkeypatch.setattr(embedding_dedup, "MAX_CELLS", 4)
    monkeypatch.setattr(embedding_dedup, "SHELF_BYTES", shelf_bytes)
    rows = [
        (n, vector.tolist(), n % 3 // 2)
        for n, vector in enumerate(make_clustered_vectors(0, 400, 4))
    ]
    base = rows[0][1]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        base,
        base[:3],
    ] * 2
    edge_cases += [[x * scale for x in base] for scale in (1e200, 1e-200, -1)]
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(edge_cases)]
    rows += [
        (-1, base, None),
        (-2, base, None),
        (-3, base, 7),
        (None, base, 0),
        rows[0],
    ]

    edges = links_of(rows, 0.93)
    ids = {row[0] for row in rows} - {None}
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        {"vec_id": n, "n_links": degrees[n], "component_id": root, "kept": n == root}
        for n, root in corpus.connected_components(ids, edges).items()
    ]
    vectors_df = corpus.make_dataframe(spark, rows, COLUMNS)
    actual_df = embedding_dedup.find_near_duplicates(vectors_df, 0.93, block_vectors)
    assert_rows_equal(actual_df, expected, "vec_id")


@pytest.mark.parametrize("shelf_bytes", [4000, embedding_dedup.SHELF_BYTES])
def test_returns_each_pair_of_equivalence_classes_once(spark, monkeypatch, shelf_bytes):
    monkeypatch.setattr(embedding_dedup, "SHELF_BYTES", shelf_bytes)
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(make_clustered_vectors(1, 150, 6))
    ]
    vectors_df = corpus.make_dataframe(spark, [*rows, (999, rows[5][1], 0)], COLUMNS)
    pairs_df, classes_df = embedding_dedup.find_similar_pairs(
        vectors_df, 0.8, block_vectors=40
    )
    assert sorted(map(tuple, pairs_df.collect())) == links_of(rows, 0.8)
    assert dict(classes_df.collect()) == {n: n for n in range(150)} | {999: 5}


def test_empty_input(spark):
    assert (
        embedding_dedup.find_near_duplicates(
            corpus.make_dataframe(spark, [], COLUMNS)
        ).collect()
        == []
    )


def build_cover_tree(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order, levels = cover_tree.build_tree(unit_vectors)
    return cover_tree.CoverTree(unit_vectors[order], levels)


def test_cover_radius_halves_at_each_level():
    tree = build_cover_tree(make_clustered_vectors(2, 500, 3))
    for level in range(cover_tree.MAX_LEVEL + 1):
        centres = np.maximum.accumulate(
            np.where(tree.levels <= level, np.arange(500), 0)
        )
        assert (
            np.linalg.norm(tree.vectors - tree.vectors[centres], axis=1).max()
            <= 2 / 2**level
        )


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.93, 0.99999])
@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_finds_each_pair_once_and_matches_whole_subtrees(
    threshold, dimensions
):
    vectors = make_clustered_vectors(3, 300, dimensions)
    left_tree = build_cover_tree(vectors[:160])
    right_tree = build_cover_tree(vectors[160:])
    pair_counts = np.zeros((160, 140), dtype=int)
    n_matches = 0
    for matches in cover_tree.traverse(left_tree, right_tree, threshold):
        for row, height, column, width in zip(*matches):
            pair_counts[row : row + height, column : column + width] += 1
            n_matches += 1
    assert (
        pair_counts == (left_tree.vectors @ right_tree.vectors.T >= threshold)
    ).all()
    assert threshold > 0.99 or n_matches < pair_counts.sum()
