"""Word shingling and partition-based set signatures (Deng, Li, Wen and Feng, 2015).

The shingle hash space is split into equal ranges called segments. By the pigeonhole principle, two
sets must match on a whole segment if there are more segments than differing shingles. The segment
count depends on a set's size band, and each pair is searched for in the band of its smaller set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import xxhash

from market_series.llm.common.batches import run_start_mask, splitmix64

BAND_RATIO = Fraction(3, 2)
# Extra segments beyond the pigeonhole minimum let a search skip high-frequency segments.
SPARE_SEGMENT_RATIO = Fraction(1, 6)
SKETCH_WORDS = 16


class SizeBand(NamedTuple):
    """Parameters of a size band for a given set."""

    n_segments: int
    # Whether the set's size falls in this band. A set is indexed only in its home band.
    is_home: bool
    # Maximum symmetric difference, in shingles, from a similar set in the band that is no larger.
    probe_distance: int
    # The same bound for any similar set it can be paired with in the band.
    any_distance: int
    salt: int


@dataclass(frozen=True)
class SignatureScheme:
    """Signature scheme for sets of `n_words`-word shingles with Jaccard similarity >= `threshold`."""

    n_words: int
    threshold: Fraction

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles. Fewer than `n_words` words form one shorter shingle."""
        words = split_words(text)
        return set(zip(*(words[i:] for i in range(min(self.n_words, len(words))))))

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, split_words(text)), np.uint64
        )
        width = min(self.n_words, len(word_hashes))
        n_shingles = len(word_hashes) - width + 1
        combined = word_hashes[:n_shingles]
        for offset in range(1, width):
            combined = (
                combined * 0x9E3779B97F4A7C15
                + word_hashes[offset : offset + n_shingles]
            )
        sorted_hashes = np.sort(splitmix64(combined))
        return sorted_hashes[run_start_mask(sorted_hashes)]

    def are_similar(self, left: set, right: set) -> bool:
        """Return whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        overlap = len(left & right)
        return overlap > 0 and overlap >= self.threshold * (
            len(left) + len(right) - overlap
        )

    def bands(self, size: int) -> Iterator[SizeBand]:
        """Yield the bands that can contain a similar set of at most `size` shingles."""
        p, q = self.threshold.as_integer_ratio()
        low = 1
        while low <= size:
            high = low * BAND_RATIO.numerator // BAND_RATIO.denominator
            if high * q >= size * p:
                min_segments = high * (q - p) // p + 1
                probe_distance = (min(high, size) + size) * (q - p) // (q + p)
                yield SizeBand(
                    n_segments=min_segments
                    + math.floor(min_segments * SPARE_SEGMENT_RATIO),
                    is_home=size <= high,
                    probe_distance=probe_distance,
                    any_distance=(
                        size * (q - p) // p if size <= high else probe_distance
                    ),
                    salt=low,
                )
            low = high + 1


def split_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return text.lower().split()


def compute_segment_keys(
    hashes: np.ndarray, band: SizeBand
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's key, plus each shingle's segment index and leave-one-out key."""
    segments = ((hashes >> 32) * band.n_segments >> 32).astype(np.int32)
    keys = splitmix64(np.arange(band.n_segments, dtype=np.uint64) + (band.salt << 32))
    np.add.at(keys, segments, hashes)
    return keys.view(np.int64), segments, (keys[segments] - hashes).view(np.int64)


def compute_parity_sketch(hashes: np.ndarray) -> list[int]:
    """Compute a parity bitmap whose Hamming distances lower-bound the sets' symmetric differences."""
    n_bits = 64 * SKETCH_WORDS
    counts = np.bincount((hashes % n_bits).astype(np.int64), minlength=n_bits)
    return np.packbits(counts % 2).view(np.int64).tolist()
