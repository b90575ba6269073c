"""Word scoring and detection of maximal-scoring segments within a text."""

import math
import re
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_REGEX = re.compile(r"\S+", re.ASCII)
# Prefix lengths used as stems, so that different forms of a word share features.
STEM_LENGTHS = (4, 5, 6)


class Segment(NamedTuple):
    """A word range `[start, end)` and the sum of its word scores."""

    start: int
    end: int
    score: float


class TailDistribution(NamedTuple):
    """Null distribution of segment scores in non-toxic text (Karlin and Altschul, 1990).

    In n words, the expected number of segments reaching `score` is `rate * n * exp(-decay * score)`,
    so the maximum score follows an extreme-value (Gumbel) distribution.
    """

    rate: float
    decay: float

    def p_value(self, score: float, n_words: int) -> float:
        """Return the probability that a segment reaches `score` in `n_words` of non-toxic text."""
        return -math.expm1(-self.rate * n_words * math.exp(-self.decay * score))

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log p-value, clamping the p-value to avoid log(0) on underflow."""
        return -math.log(max(self.p_value(score, n_words), sys.float_info.min))


class TokenizedTexts:
    """A batch of texts split into words, with features extracted once per distinct word.

    Texts are split on ASCII whitespace, and a blank text yields one empty word. A word's features
    are its lowercased alphanumeric tokens and their stems, which are marked by a trailing hyphen.
    """

    def __init__(self, texts: Sequence[str]):
        words_by_text = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pa.array(texts, pa.string()))
        )
        encoded = words_by_text.flatten().dictionary_encode()
        self.offsets = words_by_text.offsets.to_numpy()
        self.spellings = encoded.indices.to_numpy()
        self.n_spellings = len(encoded.dictionary)

        tokens_by_word = pc.split_pattern_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+"
        )
        tokens = tokens_by_word.flatten()
        word_indices = tokens_by_word.value_parent_indices()
        lengths = pc.utf8_length(tokens).to_numpy()
        forms = {1: tokens}
        for n in STEM_LENGTHS:
            forms[n] = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(tokens, 0, n), "", "-"
            )
        self.features = pa.concat_arrays(
            [form.filter(lengths >= n) for n, form in forms.items()]
        )
        self.owners = np.concatenate([word_indices.filter(lengths >= n) for n in forms])


class Lexicon(NamedTuple):
    """Scores a word by the maximum log-odds of its features, or `background` if none is listed."""

    log_odds: dict[str, float]
    background: float

    def scan(self, texts: Sequence[str]) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal-scoring segments of each text."""
        tokenized = TokenizedTexts(texts)
        feature_indices = pc.index_in(
            tokenized.features, pa.array(list(self.log_odds), pa.string())
        )
        weights = np.array([*self.log_odds.values(), self.background])
        scores = np.full(tokenized.n_spellings, self.background)
        np.maximum.at(
            scores, tokenized.owners, weights[feature_indices.fill_null(-1).to_numpy()]
        )
        for text_scores in np.split(
            scores[tokenized.spellings], tokenized.offsets[1:-1]
        ):
            yield len(text_scores), find_maximal_segments(text_scores)


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments, left to right, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those on either side of it. Ties go to
    the shorter segment.
    """
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.append(0, np.cumsum(scores))
    # Per segment: start, end, their prefix sums, and the last segment with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for i, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices],
        prefix_sums[positive_indices + 1],
    ):
        start, predecessor = i, len(stack) - 1
        while True:
            while predecessor >= 0 and stack[predecessor][2] >= low:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= high:
                break
            merge_index = predecessor
            start, _, low, _, predecessor = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, i + 1, low, high, predecessor))
    return [
        Segment(start, end, float(high - low)) for start, end, low, high, _ in stack
    ]
