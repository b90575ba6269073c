"""Cover trees (Beygelzimer, Kakade and Langford, 2006) over one block of unit vectors.

A tree is stored as an ordering of the vectors plus the first level at which each is a node centre.
A node spans from its centre to the next centre of that level, so levels nest, and the vectors of a
node at level i lie within 2 / 2**i of its centre. At the last level every vector is a leaf node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

MAX_LEVEL = 10
# Exceeds the rounding error of a distance. Node pairs this close to the threshold are expanded
# rather than pruned or accepted.
DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CoverTree:
    """Unit vectors in tree order, and the level at which each becomes a centre."""

    vectors: np.ndarray
    levels: np.ndarray

    @cached_property
    def nodes(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Node starts, sizes and radii for each level, cached for reuse across traversals."""
        return [_get_level_nodes(self, level) for level in range(MAX_LEVEL + 1)]


class NodeMatches(NamedTuple):
    """Pairs of nodes in which every vector of one is similar to every vector of the other."""

    our_starts: np.ndarray
    our_sizes: np.ndarray
    their_starts: np.ndarray
    their_sizes: np.ndarray


def cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that put unit vectors in tree order, and their levels in that order."""
    entries = list(_split_node(vectors, np.arange(len(vectors)), born=0, level=0))
    order, levels = zip(*entries)
    return np.array(order), np.array(levels, dtype=np.int32)


def _split_node(
    vectors: np.ndarray, node: np.ndarray, born: int, level: int
) -> Iterator[tuple]:
    """Split a node greedily into children of half its radius. The first child shares its centre.

    `born` is the level at which the node's centre first became a centre.
    """
    if len(node) == 1 or level + 1 == MAX_LEVEL:
        yield node[0], born
        yield from ((member, MAX_LEVEL) for member in node[1:])
        return
    members = vectors[node]
    uncovered = np.ones(len(node), dtype=bool)
    for centre in range(len(node)):
        if uncovered[centre]:
            in_radius = (
                cosine_to_euclidean(members[centre:] @ members[centre]) <= 0.5**level
            )
            child = centre + np.flatnonzero(in_radius & uncovered[centre:])
            uncovered[child] = False
            yield from _split_node(
                vectors, node[child], level + 1 if centre else born, level + 1
            )


def traverse(
    ours: CoverTree, theirs: CoverTree, threshold: float
) -> Iterator[NodeMatches]:
    """Run a dual-tree traversal, yielding each pair with cosine similarity >= `threshold` once.

    A node pair is pruned if its covering radii rule out any match, and accepted in full if they
    guarantee that all its vectors match. Only the remaining pairs are expanded.
    """
    max_distance = cosine_to_euclidean(threshold)
    rows = columns = np.zeros(1, dtype=np.int64)
    candidates = np.ones((1, 1), dtype=bool)
    for level in range(MAX_LEVEL + 1):
        our_starts, our_sizes, our_radii = (
            values[rows] for values in ours.nodes[level]
        )
        their_starts, their_sizes, their_radii = (
            values[columns] for values in theirs.nodes[level]
        )
        our_centres = ours.vectors[our_starts]
        their_centres = theirs.vectors[their_starts]
        if level == MAX_LEVEL:
            i, j = _nonzero_indices(
                candidates & (our_centres @ their_centres.T >= threshold)
            )
            candidates[:] = False
        else:
            overlaps = _compute_ball_overlaps(
                our_centres,
                our_radii + max_distance + DISTANCE_TOLERANCE,
                their_centres,
                their_radii,
            )
            candidates &= overlaps >= 0
            i, j = _nonzero_indices(candidates)
            radius_sums = our_radii[i] + their_radii[j] + DISTANCE_TOLERANCE
            distances = np.sqrt(
                np.maximum((max_distance + radius_sums) ** 2 - overlaps[i, j], 0)
            )
            accepted = distances + radius_sums <= max_distance
            i, j = i[accepted], j[accepted]
            candidates[i, j] = False
        yield NodeMatches(our_starts[i], our_sizes[i], their_starts[j], their_sizes[j])
        if not candidates.any():
            return
        rows, row_parents = _get_child_nodes(ours, level, rows, candidates.any(axis=1))
        columns, column_parents = _get_child_nodes(
            theirs, level, columns, candidates.any(axis=0)
        )
        candidates = candidates[:, column_parents][row_parents]


def _compute_ball_overlaps(
    our_centres: np.ndarray,
    ours: np.ndarray,
    their_centres: np.ndarray,
    theirs: np.ndarray,
) -> np.ndarray:
    """Return the squared sum of radii minus the squared centre distance for each pair of balls.

    `ours` and `theirs` are the radii. The result is negative for disjoint balls. The radii are
    appended as extra coordinates so that one matrix product computes the bound for all pairs.
    """
    left = np.column_stack([2 * our_centres, ours**2 - 2, 2 * ours, np.ones_like(ours)])
    right = np.column_stack([their_centres, np.ones_like(theirs), theirs, theirs**2])
    return left @ right.T


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Equivalent to `np.nonzero`, which is much slower on a matrix than on a vector.
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _get_level_nodes(
    tree: CoverTree, level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, size and actual covering radius of every node at `level`."""
    starts = np.flatnonzero(tree.levels <= level)
    sizes = np.diff(starts, append=len(tree.levels))
    centre_cosines = np.einsum(
        "ij,ij->i", tree.vectors, tree.vectors[np.repeat(starts, sizes)]
    )
    return (
        starts,
        sizes,
        cosine_to_euclidean(np.minimum.reduceat(centre_cosines, starts)),
    )


def _get_child_nodes(
    tree: CoverTree, level: int, nodes: np.ndarray, expand_mask: np.ndarray
) -> tuple:
    """Return the children of `nodes[expand_mask]` and each child's parent index in `nodes`."""
    parents = np.cumsum(tree.levels[tree.levels <= level + 1] <= level) - 1
    children = np.flatnonzero(np.isin(parents, nodes[expand_mask]))
    return children, np.searchsorted(nodes, parents[children])
