"""Incremental suffix array index for one shard (logarithmic method; Bentley and Saxe, 1980)."""

from typing import NamedTuple

import numpy as np

from market_series.llm.common.batches import run_start_mask


class SuffixArrayLevel(NamedTuple):
    """Sorted distinct suffixes from `n_batches` batches, each with its earliest document id."""

    n_batches: int
    positions: np.ndarray
    doc_ids: np.ndarray


class IncrementalSuffixIndex:
    """An incremental index of the suffixes of `data`, compared on their first `depth` bytes.

    Each batch gets its own suffix array, and levels with equal batch counts are merged like carries
    in a binary counter. After n batches there are at most log2(n) + 1 levels to scan, and
    no suffix has been merged more than log2(n) times.
    """

    def __init__(self, data: bytes, depth: int):
        n_suffixes = len(data) - depth + 1
        self._prefixes = np.ndarray(n_suffixes, f"S{depth}", data, strides=(1,))
        # The leading bytes of each suffix as an integer sort key, which resolves most comparisons.
        self._words = np.ndarray(
            n_suffixes, ">u8", data + bytes(8), strides=(1,)
        ).astype(np.uint64)
        if depth < 8:
            self._words >>= 8 * (8 - depth)
        self.levels: list[SuffixArrayLevel] = []

    def add(self, positions: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Like `index`, but return a mask of the suffixes that occur under a smaller document id."""
        return self.index(positions, doc_ids) < doc_ids

    def index(self, positions: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return the earliest matching document id for each.

        Document ids must be non-decreasing within and across batches.
        """
        order, is_group_start = self._sort(positions, "quicksort")
        first_indices = np.minimum.reduceat(order, np.flatnonzero(is_group_start))
        earliest_ids, is_new = self._scan(
            positions[first_indices], doc_ids[first_indices]
        )
        self._push(
            SuffixArrayLevel(1, positions[first_indices[is_new]], earliest_ids[is_new])
        )

        result = np.empty_like(doc_ids)
        result[order] = earliest_ids[np.cumsum(is_group_start) - 1]
        return result

    def _scan(
        self, batch: np.ndarray, earliest_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find matches by merging a sorted batch with each level and comparing adjacent entries."""
        is_new = np.ones(len(batch), dtype=bool)
        for level in self.levels:
            order, is_group_start = self._merge(level.positions, batch)
            duplicate_ranks = np.flatnonzero(~is_group_start)
            matched_indices = order[duplicate_ranks] - len(level.positions)
            earliest_ids[matched_indices] = level.doc_ids[order[duplicate_ranks - 1]]
            is_new[matched_indices] = False
        return earliest_ids, is_new

    def _push(self, level: SuffixArrayLevel) -> None:
        while self.levels and self.levels[-1].n_batches == level.n_batches:
            older = self.levels.pop()
            order, _ = self._merge(older.positions, level.positions)
            level = SuffixArrayLevel(
                2 * level.n_batches,
                np.concatenate([older.positions, level.positions])[order],
                np.concatenate([older.doc_ids, level.doc_ids])[order],
            )
        self.levels.append(level)

    def _merge(
        self, older: np.ndarray, newer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # The stable sort detects the two sorted runs and merges their integer keys in one pass.
        return self._sort(np.concatenate([older, newer]), "stable")

    def _sort(self, positions: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order and a mask marking the start of each group of equal suffixes."""
        sort_keys = self._words[positions]
        order = np.argsort(sort_keys, kind=kind)
        is_group_start = run_start_mask(sort_keys[order])
        tied_ranks = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        prefixes = self._prefixes[positions[order[tied_ranks]]]
        tiebreak_order = np.argsort(prefixes, kind="stable")
        order[tied_ranks] = order[tied_ranks[tiebreak_order]]
        is_group_start[tied_ranks] = run_start_mask(prefixes.take(tiebreak_order))
        return order, is_group_start
