"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece is in size class k if a sequence fits k pieces of its length but not k + 1. Any k pieces of
that class form a sequence, so workers only need a count to assign them. Plain harmonic packing
wastes the unused part of each 1/k slot, so documents are split into pieces that nearly fill a slot.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions.expressions import named_exprs
from market_series.llm.common.batches import map_tuples, chunk_by_size
from market_series.llm.common.groups import with_shuffled_offsets
from market_series.llm.common.inputs import select_utf8_texts
from market_series.llm.common.staging import materialise
from market_series.llm.tokenizing import ID_BYTES, TextEncoder, pack_ids

SEQUENCE_LENGTH = 4096
MAX_PADDING_RATIO = 0.01
# Bytes of text that a task tokenizes per batch.
CHUNK_BYTES = 16 << 20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = "doc_id long, start long, length long, sequence_id long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING_RATIO,
    encoder_type: type[TextEncoder] = TextEncoder,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces for `pack_pieces`.

    `tokenizer` is a JSON definition. Returns `doc_id, start, length, doc_tokens, ids`, with each
    token in exactly one piece. A document's padding is limited to about `max_padding` times its
    length, and a larger value results in fewer splits.

    A null or empty text yields only the EOS token, and a long text starts with full sequences. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty
    input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = None
        for batch in chunk_by_size(
            rows, lambda row: sys.getsizeof(row[1]), CHUNK_BYTES
        ):
            encoder = encoder or encoder_type(broadcast_tokenizer.value)
            doc_ids, texts = zip(*batch)
            yield from zip(doc_ids, encoder.encode(texts))

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_ids in encode(rows):
            ids = text_ids + pack_ids([eos_id])
            start, n_tokens = 0, len(ids) // ID_BYTES
            for length in compute_piece_lengths(n_tokens, capacity, max_padding):
                end = start + length
                yield doc_id, start, length, n_tokens, ids[
                    start * ID_BYTES : end * ID_BYTES
                ]
                start = end

    return map_tuples(select_utf8_texts(docs), split_documents, _PIECE_SCHEMA)


def compute_piece_lengths(
    n_tokens: int, capacity: int, max_padding: float
) -> Iterator[int]:
    """Greedily split off the largest full slot until the remainder nearly fills its own slot."""
    remaining = n_tokens
    while remaining:
        size_class = capacity // remaining
        if size_class and capacity // size_class - remaining <= max_padding * n_tokens:
            length = remaining
        else:
            length = capacity // (size_class + 1)
        yield length
        remaining -= length


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based without gaps.

    Pieces are keyed by `doc_id` and `start`, and `length` must be between 1 and `capacity`. Other
    columns are preserved but do not affect the layout. Pieces of equal length are ordered by a
    hash of their key, so the layout is deterministic on any cluster.
    """
    staged_pieces = materialise(pieces.drop("sequence_id", "offset"))
    is_valid_length = f"length BETWEEN 1 AND {capacity}"
    size_class_expr = f"IF({is_valid_length}, {capacity} DIV length, raise_error('a piece does not fit')) AS class"
    classified = staged_pieces.selectExpr("doc_id", "start", "length", size_class_expr)
    ranked = with_shuffled_offsets(classified, ["class"], "doc_id, start", "1", "rank")
    # Safe to broadcast: there are fewer than 2 * sqrt(capacity) size classes.
    ranked = materialise(
        ranked.join(F.broadcast(_compute_sequence_id_ranges(classified)), "class")
    )
    harmonic_placements = ranked.filter("rank DIV class < n_full").selectExpr(
        "doc_id", "start", "length", "first_id + rank DIV class AS sequence_id"
    )
    remainders = ranked.filter("rank DIV class >= n_full")
    placements = harmonic_placements.unionByName(_pack_remainders(remainders, capacity))
    offset_window = (
        "PARTITION BY sequence_id ORDER BY doc_id, start ROWS UNBOUNDED PRECEDING"
    )
    layout = placements.selectExpr(
        "doc_id",
        "start",
        "sequence_id",
        f"sum(length) OVER ({offset_window}) - length AS offset",
    )
    return staged_pieces.join(layout, ["doc_id", "start"])


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into sequences: `sequence_id, n_tokens, piece_offsets, ids`.

    Sequences are padded to `capacity`, unless their token count is already a power of two.
    """
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, ids)))"
    sequences = packed.groupBy("sequence_id").agg(
        *named_exprs(n_tokens="sum(length)", pieces=sorted_pieces_expr)
    )
    pad_count_expr = f"IF(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    padding_expr = f"unhex(repeat('{pack_ids([pad_id]).hex()}', {pad_count_expr}))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS piece_offsets",
        f"concat(aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)), {padding_expr}) AS ids",
    )


def _compute_sequence_id_ranges(classified: DataFrame) -> DataFrame:
    """Return each size class's full-sequence count and first id, plus the next unused id overall."""
    counts = classified.groupBy("class").agg(F.expr("count(*) DIV class AS n_full"))
    collected_counts = counts.agg(
        F.expr("collect_list(struct(class, n_full)) AS classes")
    )
    sum_template = "aggregate(classes, 0L, (n, other) -> n + IF({}, other.n_full, 0))"
    return collected_counts.selectExpr("classes", "inline(classes)").selectExpr(
        "class",
        "n_full",
        f"{sum_template.format('other.class < class')} AS first_id",
        f"{sum_template.format('true')} AS next_id",
    )


def _pack_remainders(remainders: DataFrame, capacity: int) -> DataFrame:
    """Pack the remaining pieces using first-fit decreasing.

    Less than one sequence per size class remains, regardless of corpus size.
    """

    def pack_first_fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "descending") for name in ("length", "rank")])
        free_capacity = np.full(len(table), capacity)
        bin_indices = np.zeros(len(table), dtype=np.int64)
        for i, length in enumerate(table["length"].to_pylist()):
            bin_indices[i] = np.argmax(free_capacity >= length)
            free_capacity[bin_indices[i]] -= length
        sequence_ids = pa.array(table["next_id"].to_numpy() + bin_indices)
        pieces = table.select(["doc_id", "start", "length"])
        return pieces.append_column("sequence_id", sequence_ids)

    return remainders.groupBy("next_id").applyInArrow(pack_first_fit, _PLACEMENT_SCHEMA)
