"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

import os
import struct
from collections.abc import Iterable, Sequence
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from market_series.llm.common.batches import ROWS_PER_BATCH

ID_BYTES = 4
# The word cache is cleared once it exceeds this size, to bound per-task memory.
WORD_CACHE_SIZE = 400_000

# A plain word is a run of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD_REGEX = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"


def read_tokenizer(filename: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids into bytes as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes UTF-8 texts with any tokenizer, without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> Iterable[bytes]:
        """Yield the packed token ids of each text."""
        for batch in batched(texts, ROWS_PER_BATCH):
            decoded_texts = [text.decode(errors="replace") for text in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded_texts, add_special_tokens=False
            ):
                yield pack_ids(encoding.ids)


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, passing plain words directly to the tokenizer's model.

    Matches `TextEncoder` exactly for tokenizers that discard whitespace, normalize each character
    independently, and pass one run of letters at a time to the model.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._prepared = {
            ord(c): pre_tokenize(normalize(c))[0][0] for c in _LETTERS + _PUNCTUATION
        }
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> Iterable[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary)
        for word_indices in pa.ListArray.from_arrays(
            words.offsets, dict_encoded.indices
        ):
            token_ids = ids_by_word.take(word_indices.values)
            yield token_ids.buffers()[2][: token_ids.total_values_length].to_pybytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        parts = pc.extract_regex(words, _PLAIN_WORD_REGEX)
        plain_ids = pc.binary_join_element_wise(
            *map(self._encode_runs, parts.flatten()), b""
        )
        fallback_ids = super().encode(
            words.filter(plain_ids.is_null()).view(pa.binary()).to_pylist()
        )
        return pc.replace_with_mask(
            plain_ids, plain_ids.is_null(), pa.array(fallback_ids, pa.binary())
        )

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        dict_encoded = runs.dictionary_encode()
        tokenize = self._tokenizer.model.tokenize
        distinct_runs = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        normalized_runs = [run.translate(self._prepared) for run in distinct_runs]
        for run in set(normalized_runs).difference(self._known):
            self._known[run] = pack_ids([token.id for token in tokenize(run)])
        return pa.array(
            [self._known[run] for run in normalized_runs], pa.binary()
        ).take(dict_encoded.indices)
