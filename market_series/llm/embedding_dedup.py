"""Exact near-duplicate search over embeddings, using dual-tree traversal of cover trees.

Spark manages the top level of each label's tree: vectors are partitioned into cells around pivots,
and cells are split into blocks of bounded size, each with its own `cover_tree`. Blocks are shuffled
in groups called shelves. A tile is a pair of shelves whose cells cannot be pruned by their covering
radii, and one task traverses all tree pairs in a tile. Pruning depends on how clustered the vectors
are. If they are spread uniformly over many dimensions, most blocks of a label must be compared.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions.expressions import named_exprs
from market_series.llm import cover_tree
from market_series.llm.common.batches import map_tuples, concat_ranges, iter_tuples
from market_series.llm.common.components import (
    connected_components,
    find_local_roots,
    with_component_id,
)
from market_series.llm.common.groups import with_group_aggregates
from market_series.llm.common.inputs import deduplicate_by_id
from market_series.llm.common.staging import StageFunction, materialise, staging
from market_series.llm.cover_tree import NodeMatches, CoverTree
from market_series.operators.partitioning import distribute

COSINE_THRESHOLD = 0.93
VECTORS_PER_BLOCK = 1024
MAX_CELLS = 256
# A block is replicated once per shelf it is compared with, and a task holds two shelves at a time.
SHELF_BYTES = 16 << 20

_BLOCK_SCHEMA = "ids binary, copies binary, levels binary, vectors binary"
_TILE_KEYS = ["scope", "low_shelf", "high_shelf"]


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Link vectors with the same `label` and a double-precision cosine similarity >= `threshold`.

    Returns `vec_id, n_links, component_id, kept` for every vector. A component is identified by its
    minimum id, and that vector is kept. Links are counted per node pair, so the pairs in a dense
    cluster are never enumerated. `block_vectors` controls task size and does not affect the result.

    A vector has no links if its label is null, if it is null, empty or zero, or if it has a null
    or non-finite element. Vectors of different dimensions never link. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input produces an
    empty result.
    """
    with staging(embeddings.sparkSession) as stage:
        classes, tiles = _build_classes_and_tiles(
            embeddings, threshold, block_vectors, stage
        )
        schema = "class_id long, n_similar long, neighbour long"
        matches = stage(_traverse_tiles(tiles, threshold, _summarise_matches, schema))
        components = connected_components(
            matches.select("class_id", "neighbour"), stage
        )
        # Subtract 1 to exclude each vector's self-match.
        link_counts = matches.groupBy("class_id").agg(
            F.expr("sum(n_similar) - 1 AS n_links")
        )
        class_results = with_component_id(
            stage(link_counts), components, "class_id", "component_id"
        )
        return materialise(
            classes.join(stage(class_results), "class_id", "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
                "coalesce(component_id = vec_id, true) AS kept",
            )
        )


def find_similar_pairs(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Find the links used by `find_near_duplicates`, without expanding exact duplicates.

    Returns the linked class pairs `a, b`, with `a < b`, and a mapping from `vec_id` to `class_id`.
    A class groups the identical unit vectors of a label and is identified by its minimum id.
    """
    with staging(embeddings.sparkSession) as stage:
        classes, tiles = _build_classes_and_tiles(
            embeddings, threshold, block_vectors, stage
        )
        pairs = _traverse_tiles(
            tiles, threshold, _expand_matches_to_pairs, "a long, b long"
        )
        return materialise(pairs), materialise(classes)


def _build_classes_and_tiles(
    embeddings: DataFrame, threshold: float, block_vectors: int, stage: StageFunction
) -> tuple[DataFrame, DataFrame]:
    """Return the `vec_id` to `class_id` mapping and the tiles of the class representatives."""
    if not -1 <= threshold < 1:
        raise ValueError("threshold must be at least -1 and below 1")
    df = deduplicate_by_id(
        embeddings.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    scope = "size(embedding) || ':' || string(label)"
    schema = "vec_id long, scope string, digest binary, vector binary"
    normalised = stage(
        map_tuples(
            df.selectExpr("vec_id", scope, "embedding"), _normalise_vectors, schema
        )
    )
    valid = stage(
        with_group_aggregates(
            normalised.filter("vector IS NOT NULL"),
            ["scope", "digest"],
            "vec_id",
            class_id=("min", "vec_id"),
            copies=("sum", "1"),
        ).withColumn("vector", F.expr("IF(vec_id = class_id, vector, NULL)"))
    )
    invalid = normalised.filter("vector IS NULL").selectExpr(
        "vec_id", "vec_id AS class_id"
    )
    points = valid.filter("vec_id = class_id").select(
        "scope", "vec_id", "copies", "vector"
    )
    assignments = stage(_assign_cells(points, block_vectors, stage))
    cells = stage(_assign_cell_blocks(assignments, block_vectors))
    tiles = _build_block_trees(assignments, cells).join(
        stage(_plan_tiles(cells, threshold)), ["scope", "shelf"]
    )
    return valid.select("vec_id", "class_id").unionByName(invalid), tiles


def _assign_cells(
    points: DataFrame, block_vectors: int, stage: StageFunction
) -> DataFrame:
    """Assign each point to its nearest pivot's `cell`, with the distance to it as `radius`."""
    bucket_counts = points.groupBy("scope").agg(
        F.expr(f"ceil(count(*) / {block_vectors}) AS n_portions")
    )
    bucketed = points.join(stage(bucket_counts), "scope").withColumn(
        "portion", F.expr("pmod(xxhash64(vec_id), n_portions)")
    )
    pivot_expr = (
        "min_by(struct(vec_id AS cell, vector), struct(hash(vec_id), vec_id)) AS pivot"
    )
    pivot_groups = bucketed.filter(f"portion < {MAX_CELLS}").groupBy(
        "scope", "portion", "n_portions"
    )
    replicated_pivots = stage(pivot_groups.agg(F.expr(pivot_expr))).selectExpr(
        "scope", "explode(sequence(0, n_portions - 1)) AS portion", "pivot.*"
    )

    def assign_nearest_pivot(bucket: pa.Table, pivots: pa.Table) -> pa.Table:
        nearest = np.zeros(0, dtype=np.int64)
        radii = np.zeros(0)
        if len(bucket):
            cosines = _decode_matrix(bucket) @ _decode_matrix(pivots).T
            nearest = cosines.argmax(axis=1)
            radii = cover_tree.cosine_to_euclidean(cosines.max(axis=1))
        assignments = bucket.select(["scope", "vec_id", "copies", "vector"])
        assignments = assignments.append_column("cell", pivots["cell"].take(nearest))
        return assignments.append_column("radius", pa.array(radii))

    schema = "scope string, vec_id long, copies long, vector binary, cell long, radius double"
    cogrouped = bucketed.groupBy("scope", "portion").cogroup(
        replicated_pivots.groupBy("scope", "portion")
    )
    return cogrouped.applyInArrow(assign_nearest_pivot, schema)


def _assign_cell_blocks(assignments: DataFrame, block_vectors: int) -> DataFrame:
    """Compute each cell's bounding ball and block range. A label has at most `MAX_CELLS` cells."""
    centre_expr = "min_by(struct(vector, radius), struct(radius, vec_id))"
    cells = assignments.groupBy("scope", "cell").agg(
        *named_exprs(
            centre=f"{centre_expr}.vector",
            radius=f"{centre_expr}.radius + max(radius)",
            n_blocks=f"greatest(1, bigint(round(count(*) / {block_vectors})))",
        )
    )
    return cells.selectExpr(
        "*",
        "sum(n_blocks) OVER (PARTITION BY scope ORDER BY cell) - n_blocks AS first_block",
        f"greatest(1, {SHELF_BYTES // block_vectors} DIV length(centre)) AS per_shelf",
    )


def _build_block_trees(assignments: DataFrame, cells: DataFrame) -> DataFrame:
    """Build a cover tree for each block, tagged with its `scope` and `shelf`."""
    blocks = (
        assignments.join(
            cells.select("cell", "n_blocks", "first_block", "per_shelf"), "cell"
        )
        .withColumn(
            "block", F.expr("first_block + pmod(xxhash64(vec_id, cell), n_blocks)")
        )
        .selectExpr(
            "scope",
            "block",
            "block DIV per_shelf AS shelf",
            "vec_id",
            "copies",
            "vector",
        )
    )
    grouped = distribute(blocks, ["scope", "block"]).groupBy("scope", "block")
    return grouped.applyInArrow(
        _build_tree_block, f"scope string, shelf long, {_BLOCK_SCHEMA}"
    )


def _plan_tiles(cells: DataFrame, threshold: float) -> DataFrame:
    """Return the tiles whose cells are close enough to match, one row per tile and `shelf`."""

    def find_candidate_cell_pairs(scope_cells: pa.Table) -> pa.Table:
        scope_cells = scope_cells.sort_by("first_block")
        centres = _decode_matrix(scope_cells, "centre")
        radii = scope_cells["radius"].to_numpy()
        min_distances = cover_tree.cosine_to_euclidean(
            centres @ centres.T
        ) - np.add.outer(radii, radii)
        pair_indices = np.nonzero(
            np.triu(
                min_distances
                <= cover_tree.cosine_to_euclidean(threshold)
                + cover_tree.DISTANCE_TOLERANCE
            )
        )
        bounds = [
            scope_cells[name].take(side)
            for side in pair_indices
            for name in ("first", "last")
        ]
        names = ["scope", "a_first", "a_last", "b_first", "b_last"]
        return pa.table(
            [scope_cells["scope"].take(pair_indices[0]), *bounds], names=names
        )

    shelf_bounds = named_exprs(
        first="first_block DIV per_shelf",
        last="(first_block + n_blocks - 1) DIV per_shelf",
    )
    schema = "scope string, a_first long, a_last long, b_first long, b_last long"
    return (
        cells.select("*", *shelf_bounds)
        .groupBy("scope")
        .applyInArrow(find_candidate_cell_pairs, schema)
        .selectExpr(
            "scope",
            "b_first",
            "b_last",
            "explode(sequence(a_first, a_last)) AS low_shelf",
        )
        .transform(distribute, ["scope", "low_shelf"])
        .withColumn(
            "high_shelf",
            F.expr("explode(sequence(greatest(low_shelf, b_first), b_last))"),
        )
        .select(_TILE_KEYS)
        .distinct()
        .selectExpr(
            "*", "explode(array_distinct(array(low_shelf, high_shelf))) AS shelf"
        )
    )


def _traverse_tiles(
    tiles: DataFrame, threshold: float, to_batch: Callable, schema: str
) -> DataFrame:
    """Traverse the block pairs in each tile, converting their matches to rows with `to_batch`."""

    def traverse_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_by_shelf = defaultdict(list)
        for shelf, *fields in iter_tuples(
            batch.drop_columns(_TILE_KEYS) for batch in batches
        ):
            blocks_by_shelf[shelf].append(_TreeBlock(*fields))
        first, *rest = blocks_by_shelf.values()
        pairs = (
            product(first, *rest) if rest else combinations_with_replacement(first, 2)
        )
        for ours, theirs in pairs:
            matches_by_level = cover_tree.traverse(ours.tree, theirs.tree, threshold)
            matches = NodeMatches(*map(np.concatenate, zip(*matches_by_level)))
            if len(matches.our_starts):
                yield to_batch(ours, theirs, matches)

    return (
        distribute(tiles, _TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(traverse_tile, schema)
    )


class _TreeBlock:
    """A deserialised cover tree, with the id and copy count of each vector."""

    def __init__(self, ids: bytes, copies: bytes, levels: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.copies = np.frombuffer(copies, np.int64)
        matrix = np.frombuffer(vectors).reshape(len(self.ids), -1)
        self.tree = CoverTree(matrix, np.frombuffer(levels, np.int32))


def _build_tree_block(points: pa.Table) -> pa.Table:
    vectors = _decode_matrix(points)
    order, levels = cover_tree.build_tree(vectors)
    return pa.table(
        {
            "scope": points["scope"][:1],
            "shelf": points["shelf"][:1],
            "ids": [points["vec_id"].to_numpy()[order].tobytes()],
            "copies": [points["copies"].to_numpy()[order].tobytes()],
            "levels": [levels.tobytes()],
            "vectors": [vectors[order].tobytes()],
        }
    )


def _summarise_matches(
    ours: _TreeBlock, theirs: _TreeBlock, matches: NodeMatches
) -> pa.RecordBatch:
    """Return each matched vector's match count in the other block and its minimum connected id."""
    our_nodes, their_nodes = matches[:2], matches[2:]
    our_counts = _count_matches(ours, *our_nodes, theirs, *their_nodes)
    their_counts = _count_matches(theirs, *their_nodes, ours, *our_nodes)
    ids = np.concatenate([ours.ids, theirs.ids])
    counts = np.concatenate([our_counts, their_counts])
    matched = counts > 0
    if ours.ids[0] == theirs.ids[0]:
        counts[len(ours.ids) :] = 0

    # Linking the two centres, and each centre to its members, connects all vectors in a match.
    centres = np.stack([matches.our_starts, matches.their_starts + len(ours.ids)])
    max_sizes = np.zeros(len(ids), dtype=np.int64)
    np.maximum.at(
        max_sizes, centres, np.stack([matches.our_sizes, matches.their_sizes])
    )
    indices = np.arange(len(ids))
    edges = np.hstack(
        [centres, [np.repeat(indices, max_sizes), concat_ranges(indices, max_sizes)]]
    )
    linked_ids, roots = find_local_roots(ids[edges])
    matched_roots = roots[np.searchsorted(linked_ids, ids[matched])]
    return pa.record_batch(
        {
            "class_id": ids[matched],
            "n_similar": counts[matched],
            "neighbour": matched_roots,
        }
    )


def _count_matches(
    block: _TreeBlock,
    starts: np.ndarray,
    sizes: np.ndarray,
    other: _TreeBlock,
    other_starts: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Count the matches in `other` for each vector of `block`, including exact duplicates."""
    prefix_sums = np.append(0, np.cumsum(other.copies))
    match_counts = prefix_sums[other_starts + other_sizes] - prefix_sums[other_starts]
    deltas = np.zeros(len(block.ids) + 1, dtype=np.int64)
    np.add.at(deltas, starts, match_counts)
    np.add.at(deltas, starts + sizes, -match_counts)
    return np.cumsum(deltas[:-1])


def _expand_matches_to_pairs(
    ours: _TreeBlock, theirs: _TreeBlock, matches: NodeMatches
) -> pa.RecordBatch:
    starts, sizes = (np.repeat(values, matches.our_sizes) for values in matches[2:])
    a = np.repeat(ours.ids[concat_ranges(matches.our_starts, matches.our_sizes)], sizes)
    b = theirs.ids[concat_ranges(starts, sizes)]
    # Comparing a block with itself yields each pair in both orders, so keep only one.
    mask = a < b if ours.ids[0] == theirs.ids[0] else a != b
    return pa.record_batch({"a": np.minimum(a, b)[mask], "b": np.maximum(a, b)[mask]})


def _normalise_vectors(rows: Iterator[tuple]) -> Iterator[tuple]:
    for vec_id, scope, embedding in rows:
        vector = np.array(embedding or [0.0], dtype=np.float64)
        max_abs = np.abs(vector).max()
        if scope is None or not 0 < max_abs < np.inf:
            yield vec_id, None, None, None
        else:
            # Scale first to avoid overflow or underflow when squaring very large or small values.
            scaled = vector / max_abs
            unit_bytes = (scaled / np.sqrt(scaled @ scaled)).tobytes()
            yield vec_id, scope, hashlib.sha256(unit_bytes).digest(), unit_bytes


def _decode_matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist())).reshape(len(table), -1)
