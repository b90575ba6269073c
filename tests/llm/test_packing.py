"""Tests that sequence packing preserves each document's tokens exactly."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from market_series.llm import packing, tokenizing
from market_series.llm.settings import TOKENIZER_FILE
from tests.llm import corpus


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "encoder_type", "capacity"),
    [
        (TOKENIZER_FILE, tokenizing.WordEncoder, 4096),
        ("byte_bpe_50k.json", tokenizing.TextEncoder, 100),
    ],
)
def test_packs_every_token_once_with_low_padding_overhead(
    spark, name, encoder_type, capacity
):
    rng = random.Random(0)
    texts = [
        " ".join(corpus.random_words(n, int(rng.lognormvariate(4, 1))))
        for n in range(400)
    ]
    rows = corpus.with_edge_case_rows(
        ["It's  É́ 😀 <|endoftext|>", "long " * 30_000, *texts, *texts[:50]]
    )
    tokenizer_json = tokenizing.read_tokenizer(name)
    docs_df = corpus.make_dataframe(spark, rows)
    pieces_df = packing.tokenize_and_split(
        docs_df, tokenizer_json, 2, capacity, encoder_type=encoder_type
    )
    packed_df = packing.pack_pieces(pieces_df, capacity)
    sequences = sorted(packing.assemble_sequences(packed_df, 7, capacity).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))

    tokens_by_doc = defaultdict(list)
    filled_offsets = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        sequence = ids_of(sequences[piece.sequence_id].ids)
        tokens_by_doc[piece.doc_id] += sequence[
            piece.offset : piece.offset + piece.length
        ]
        filled_offsets[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in corpus.texts_by_id(rows).items()
    }
    for sequence_id, n_tokens, _, ids in sequences:
        assert (
            sorted(filled_offsets[sequence_id]) == list(range(n_tokens))
            and n_tokens <= capacity
        )
        assert ids_of(ids)[n_tokens:] == [7] * (n_tokens.bit_count() > 1) * (
            capacity - n_tokens
        )
    assert len(sequences) <= 1.02 * sum(map(len, tokens_by_doc.values())) / capacity + 1


def test_size_class_has_fixed_piece_count_per_sequence(spark):
    pieces_df = spark.range(60).selectExpr(
        "id AS doc_id", "0L AS start", "21 + id % 5 AS length"
    )
    by_sequence = packing.pack_pieces(
        pieces_df.selectExpr("*", "'clash' AS offset"), 100
    ).groupBy("sequence_id")
    assert dict(by_sequence.count().collect()) == dict.fromkeys(range(15), 4)


def test_empty_input(spark):
    pieces_df = packing.tokenize_and_split(
        corpus.make_dataframe(spark, []), tokenizing.read_tokenizer(TOKENIZER_FILE), 2
    )
    assert packing.pack_pieces(pieces_df).collect() == []


@given(st.integers(1, 20_000))
def test_piece_lengths_keep_slot_padding_within_tolerance(n_tokens):
    lengths = list(packing.compute_piece_lengths(n_tokens, 4096, 0.01))
    assert sum(lengths) == n_tokens and len(lengths) <= n_tokens // 4096 + 4
    assert sum(4096 // (4096 // length) for length in lengths) <= 1.01 * n_tokens


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = tokenizing.read_tokenizer(TOKENIZER_FILE)
    return tokenizing.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


EDGE_CASE_TEXT = st.sampled_from(
    [*" \t\n\x0b\x1c\x85\xa0.,!'sSΣİ1́", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
)
LATIN_TEXT = st.text(st.characters(max_codepoint=0x17F), max_size=3)


@settings(max_examples=500)
@given(st.lists(EDGE_CASE_TEXT | LATIN_TEXT | st.text(max_size=2)).map("".join))
def test_word_cache_preserves_token_ids(encoders, text):
    word_encoder, tokenizer = encoders
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert list(map(ids_of, word_encoder.encode([text.encode(), b""]))) == [
        expected,
        [],
    ]
