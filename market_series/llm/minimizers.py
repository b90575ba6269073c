"""Split texts into runs of consecutive windows that share a minimizer.

A window's minimizer is the smallest hash of its anchors, the fixed-length substrings within it.
Identical windows have the same minimizer, as do most adjacent windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from market_series.llm.common.batches import chunk_by_size, run_start_mask, splitmix64

WORD_BYTES = 8

_WINDOWS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def estimate_run_count(n_bytes: int, window_length: int) -> int:
    """Estimate the run count from a minimizer density of 2 / (anchors per window + 1)."""
    return 2 * n_bytes // (window_length - _anchor_length(window_length) + 2)


def iter_minimizer_runs(
    texts: Iterable[tuple[int, bytes]], window_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield columnar batches of runs: minimizer key, document id, start byte and window count.

    Short texts are hashed in batches and long texts in chunks, so window counts stay below 2^16.
    """
    chunks = (
        (doc_id, offset, text[offset : offset + _WINDOWS_PER_CHUNK + window_length - 1])
        for doc_id, text in texts
        for offset in range(0, len(text) - window_length + 1, _WINDOWS_PER_CHUNK)
    )
    for batch in chunk_by_size(chunks, lambda chunk: len(chunk[2]), _WINDOWS_PER_CHUNK):
        doc_ids, offsets, chunk_texts = zip(*batch)
        bounds = np.cumsum([0, *map(len, chunk_texts)])
        minimizers = _compute_minimizers(b"".join(chunk_texts), window_length)
        is_run_start = run_start_mask(minimizers)
        # Isolate windows that cross a chunk boundary in separate runs, which are dropped below.
        is_run_start[bounds[1:-1]] = is_run_start[bounds[1:-1] - window_length + 1] = (
            True
        )
        starts = np.flatnonzero(is_run_start)
        counts = np.diff(starts, append=len(minimizers))
        chunk_indices = np.searchsorted(bounds[1:], starts, "right")
        in_bounds = starts + window_length <= bounds[1:][chunk_indices]
        starts = starts[in_bounds]
        chunk_indices = chunk_indices[in_bounds]
        yield (
            splitmix64(minimizers[starts]).view(np.int64),
            np.array(doc_ids)[chunk_indices],
            starts + (offsets - bounds[:-1])[chunk_indices],
            counts[in_bounds],
        )


def _anchor_length(window_length: int) -> int:
    """Return the anchor length in bytes: about half a window, as a multiple of `WORD_BYTES`."""
    return max(1, window_length // (2 * WORD_BYTES)) * WORD_BYTES


def _compute_minimizers(text: bytes, window_length: int) -> np.ndarray:
    anchor_length = _anchor_length(window_length)
    words = np.ndarray(len(text) - WORD_BYTES + 1, "<u8", text, strides=(1,)).copy()
    words *= _HASH_MULTIPLIER
    words ^= words >> 32
    n_anchors = len(text) - anchor_length + 1
    hashes = words[:n_anchors] * _HASH_MULTIPLIER
    for offset in range(WORD_BYTES, anchor_length, WORD_BYTES):
        hashes += words[offset : offset + n_anchors]
        hashes *= _HASH_MULTIPLIER
    # Compute a sliding minimum by doubling the number of anchors that each value covers.
    n_covered = 1
    anchors_per_window = window_length - anchor_length + 1
    while n_covered < anchors_per_window:
        step = min(n_covered, anchors_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes
