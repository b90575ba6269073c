"""Exact substring deduplication across documents using sharded suffix arrays.

Identical windows of `min_length` bytes have the same minimizer, so sharding suffixes by minimizer
loses no matches. Consecutive windows that share a minimizer are routed together as a run. A run
whose minimizer is unique in the corpus cannot match and is never sent to a shard. Each shard adds
its suffixes in batches, in document order, to an `IncrementalSuffixIndex`, which compares raw bytes.

A document has hundreds of runs, so they are shuffled in blocks and co-located with their texts in
document buckets. A fragment is a run together with its bytes.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.llm import minimizers
from market_series.llm.common.batches import (
    chunk_by_size,
    concat_ranges,
    run_start_mask,
    splitmix64,
    iter_tuples,
)
from market_series.llm.common.blocks import (
    BLOCK_SCHEMA,
    to_structured_array,
    to_binary_array,
    group_by_target,
    compress,
    decompress,
    map_targets,
    pack_blocks,
    unpack_blocks,
)
from market_series.llm.common.collisions import (
    ENTRIES_PER_CHUNK,
    assign_shards,
    mark_duplicate_keys,
)
from market_series.llm.common.inputs import select_utf8_texts
from market_series.llm.common.staging import materialise, staging
from market_series.llm.suffix_arrays import IncrementalSuffixIndex
from market_series.operators.partitioning import get_shuffle_partitions

MIN_LENGTH = 50
SUFFIXES_PER_SHARD = 1 << 17
BATCHES_PER_SHARD = 4
# Several shards share a shuffle target to avoid tiny blocks.
SHARDS_PER_TARGET = 32
BUCKET_BYTES = 16 << 20
# Maximum number of hot keys to track. Any less frequent key is too rare to overload a task.
MAX_FREQUENT_KEYS = 1 << 16

_SAMPLES_PER_SHARD = 32
# Approximate task memory overhead per document, excluding its text.
_ROW_BYTES = 128
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_bytes", "<i8")])
# A run is `n_windows` consecutive windows of a document, beginning at byte offset `start`.
_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("n_windows", "<u2")])
_FINGERPRINTED_RUN_DTYPE = np.dtype(
    [("key", "<i8"), *_RUN_DTYPE.descr, ("settled", "?")]
)
_KEYED_RUN_DTYPE = np.dtype([("key", "<u4"), *_RUN_DTYPE.descr])
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_suffixes: int = SUFFIXES_PER_SHARD,
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes against the original input, and matches never cross document
    boundaries. Repeats within a single document are kept. Returns `doc_id, n_bytes, spans, kept`
    for every document, where `spans` lists the maximal removed ranges (end-exclusive) and `kept`
    holds the remaining bytes. A span may split a multi-byte character. `shard_suffixes` controls
    task size and does not affect the result.

    Null texts are treated as empty, texts shorter than `min_length` are unchanged, and long texts
    are not truncated. Rows with a null id are dropped, rows are deduplicated by id, and other
    columns are ignored. Empty input produces an empty result.
    """
    if min_length < minimizers.WORD_BYTES:
        raise ValueError(f"min_length must be at least {minimizers.WORD_BYTES}")
    documents = select_utf8_texts(docs)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_rows, n_bytes = documents.selectExpr(
        "count(*)", "coalesce(sum(length(text)), 0)"
    ).first()
    n_buckets = max(n_partitions, (n_bytes + n_rows * _ROW_BYTES) // BUCKET_BYTES)
    union_with_texts = partial(
        _build_text_blocks(documents, n_buckets).unionByName, allowMissingColumns=True
    )

    with staging(docs.sparkSession) as stage:
        shared_runs = stage(
            _find_shared_runs(documents, min_length, n_bytes, n_buckets)
        )
        n_shards, hot_keys = _estimate_shards_and_hot_keys(shared_runs, shard_suffixes)
        n_targets = max(n_partitions, n_shards // SHARDS_PER_TARGET)
        shard_kwargs = {
            "min_length": min_length,
            "shard_suffixes": shard_suffixes,
            "n_targets": n_targets,
        }
        route_runs = partial(_route_runs_to_shards, frequent=hot_keys, **shard_kwargs)
        fragments = map_targets(
            union_with_texts(shared_runs),
            n_buckets,
            route_runs,
            f"{BLOCK_SCHEMA}, bytes binary",
        )
        search_shards = partial(_search_shards, n_buckets=n_buckets, **shard_kwargs)
        duplicate_runs = materialise(
            map_targets(fragments, n_targets, search_shards, BLOCK_SCHEMA)
        )
    remove_spans = partial(_remove_duplicate_spans, min_length=min_length)
    return map_targets(
        union_with_texts(duplicate_runs), n_buckets, remove_spans, _RESULT_SCHEMA
    )


def _assign_buckets(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return splitmix64(doc_ids.astype(np.uint64)) % n_buckets


def _build_text_blocks(documents: DataFrame, n_buckets: int) -> DataFrame:
    """Pack document metadata and compressed texts into blocks keyed by bucket."""

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_size(
            iter_tuples(batches), lambda row: len(row[1]) + _ROW_BYTES, BUCKET_BYTES
        ):
            doc_ids, texts = zip(*rows)
            metadata = to_structured_array(
                _DOCUMENT_DTYPE, np.array(doc_ids), np.fromiter(map(len, texts), int)
            )
            targets = _assign_buckets(metadata["doc_id"], n_buckets)
            order, bounds = group_by_target(targets)
            blocks = pack_blocks(metadata, targets).rename_columns(
                ["target", "documents"]
            )
            yield blocks.append_column(
                "texts", compress([texts[i] for i in order], bounds)
            )

    return documents.mapInArrow(
        pack_documents, "target long, documents binary, texts binary"
    )


def _find_shared_runs(
    documents: DataFrame, min_length: int, n_bytes: int, n_buckets: int
) -> DataFrame:
    """Return the runs whose minimizer occurs more than once, in blocks keyed by bucket."""
    n_expected_runs = minimizers.estimate_run_count(n_bytes, min_length)
    n_targets = max(
        get_shuffle_partitions(documents.sparkSession),
        n_expected_runs // ENTRIES_PER_CHUNK,
    )

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_batches = minimizers.iter_minimizer_runs(iter_tuples(batches), min_length)
        for chunk in chunk_by_size(
            run_batches, lambda batch: len(batch[0]), ENTRIES_PER_CHUNK
        ):
            keys, *run_fields = map(np.concatenate, zip(*chunk))
            targets, is_known_duplicate = assign_shards(keys, n_targets)
            yield pack_blocks(
                to_structured_array(
                    _FINGERPRINTED_RUN_DTYPE, keys, *run_fields, is_known_duplicate
                ),
                targets,
            )

    def filter_shared_runs(blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        runs = unpack_blocks(blocks, _FINGERPRINTED_RUN_DTYPE)
        runs = runs.compress(
            mark_duplicate_keys(runs["key"].copy())[1] | runs["settled"]
        )
        # From here on the key is only used for shard assignment, so 32 bits are enough.
        shared_runs = to_structured_array(
            _KEYED_RUN_DTYPE, *(runs[name] for name in _KEYED_RUN_DTYPE.names)
        )
        yield pack_blocks(
            shared_runs, _assign_buckets(shared_runs["doc_id"], n_buckets)
        )

    return map_targets(
        documents.mapInArrow(pack_runs, BLOCK_SCHEMA),
        n_targets,
        filter_shared_runs,
        BLOCK_SCHEMA,
    )


def _estimate_shards_and_hot_keys(
    shared_runs: DataFrame, shard_suffixes: int
) -> tuple[int, np.ndarray]:
    """Sample the runs to estimate the shard count and the hot keys that would each fill a shard.

    The estimates affect only load balancing, never the result.
    """
    stride = max(1, shard_suffixes // _SAMPLES_PER_SHARD)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = unpack_blocks(pa.table(batch), _KEYED_RUN_DTYPE)
            ends = np.cumsum(runs["n_windows"], dtype=np.int64)
            sample_indices = np.searchsorted(
                ends, np.arange(0, ends.max(initial=0), stride), "right"
            )
            yield pa.record_batch({"key": runs["key"][sample_indices].astype(np.int64)})

    top_key_counts = dict(
        shared_runs.mapInArrow(sample_keys, "key long")
        .rollup("key")
        .agg(F.expr(f"count(*) * {stride} AS n_windows"))
        .filter(f"n_windows > {shard_suffixes}")
        .orderBy(F.desc("n_windows"))
        .take(MAX_FREQUENT_KEYS + 1)
    )
    n_windows = top_key_counts.pop(None, 0)
    return n_windows // shard_suffixes, np.array(sorted(top_key_counts), np.uint32)


class _BucketTexts:
    """A bucket's texts concatenated into one byte string, ordered by document id."""

    def __init__(self, bucket: pa.Table):
        metadata = unpack_blocks(bucket, _DOCUMENT_DTYPE, "documents")
        texts = to_binary_array(
            decompress(bucket["texts"]), np.append(0, np.cumsum(metadata["n_bytes"]))
        )
        order = np.argsort(metadata["doc_id"])
        self.doc_ids = metadata["doc_id"][order]
        self.offsets = np.append(0, np.cumsum(metadata["n_bytes"][order]))
        self.data = b"".join(texts.take(order).to_pylist())

    def positions(self, runs: np.ndarray) -> np.ndarray:
        """Return the start offset of each run in `data`."""
        return (
            self.offsets[np.searchsorted(self.doc_ids, runs["doc_id"])] + runs["start"]
        )

    def fragments(self, runs: np.ndarray, min_length: int) -> list[bytes]:
        """Return the bytes covered by each run."""
        data, starts = self.data, self.positions(runs)
        ends = starts + _run_byte_lengths(runs, min_length)
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _route_runs_to_shards(
    bucket: pa.Table,
    frequent: np.ndarray,
    min_length: int,
    shard_suffixes: int,
    n_targets: int,
) -> Iterator[pa.RecordBatch]:
    """Route a bucket's shared runs to their shards, along with their `bytes`.

    Runs with hot keys (`frequent`) are deduplicated locally first. Duplicates found here need no
    further search and are emitted with null `bytes`. The remaining windows are rekeyed individually
    by content hash, so that a hot minimizer does not cause skew.
    """
    texts = _BucketTexts(bucket)
    runs = unpack_blocks(bucket, _KEYED_RUN_DTYPE)
    is_hot = np.isin(runs["key"], frequent)
    cold_runs = runs.compress(~is_hot)
    hot_runs = runs.compress(is_hot)
    for cold_chunk in _chunk_runs(cold_runs, 2 * SHARDS_PER_TARGET * shard_suffixes):
        yield _build_fragment_blocks(texts, cold_chunk, min_length, n_targets)

    for hot_chunk in _chunk_runs(hot_runs, BATCHES_PER_SHARD * shard_suffixes):
        fragments = pa.array(texts.fragments(hot_chunk, min_length), pa.large_binary())
        duplicate_runs, unmatched_runs = _split_duplicate_runs(
            hot_chunk, fragments, min_length, shard_suffixes
        )
        duplicate_blocks = pack_blocks(
            duplicate_runs,
            np.full(len(duplicate_runs), bucket["target"][0].as_py() % n_targets),
        )
        yield duplicate_blocks.append_column(
            "bytes", pa.nulls(len(duplicate_blocks), pa.binary())
        )

        counts = unmatched_runs["n_windows"].astype(np.int64)
        run_fields = (
            np.repeat(unmatched_runs["doc_id"], counts),
            concat_ranges(unmatched_runs["start"], counts),
            1,
        )
        windows = texts.fragments(
            to_structured_array(_RUN_DTYPE, *run_fields), min_length
        )
        keys = np.fromiter(map(zlib.crc32, windows), np.uint32)
        yield _build_fragment_blocks(
            texts,
            to_structured_array(_KEYED_RUN_DTYPE, keys, *run_fields),
            min_length,
            n_targets,
        )


def _build_fragment_blocks(
    texts: _BucketTexts, runs: np.ndarray, min_length: int, n_targets: int
) -> pa.RecordBatch:
    targets = runs["key"] % n_targets
    order, bounds = group_by_target(targets)
    fragments = texts.fragments(runs.take(order), min_length)
    return pack_blocks(runs, targets).append_column(
        "bytes", compress(fragments, bounds)
    )


def _search_shards(
    blocks: pa.Table,
    min_length: int,
    shard_suffixes: int,
    n_targets: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate runs in one target's shards, in blocks keyed by bucket."""
    duplicate_chunks = [
        unpack_blocks(blocks.filter(blocks["bytes"].is_null()), _RUN_DTYPE)
    ]
    blocks = blocks.drop_null()
    runs = unpack_blocks(blocks, _KEYED_RUN_DTYPE)
    data = decompress(blocks["bytes"])
    fragments = to_binary_array(
        data, np.append(0, np.cumsum(_run_byte_lengths(runs, min_length)))
    )

    n_shards = 1 + int(runs["n_windows"].sum()) // shard_suffixes
    order, bounds = group_by_target(runs["key"] // n_targets % n_shards)
    for start, end in pairwise(bounds):
        shard = runs.take(order[start:end]), fragments.take(order[start:end])
        duplicate_chunks.append(
            _split_duplicate_runs(*shard, min_length, shard_suffixes)[0]
        )
    duplicate_runs = np.concatenate(duplicate_chunks)
    yield pack_blocks(
        duplicate_runs, _assign_buckets(duplicate_runs["doc_id"], n_buckets)
    )


def _split_duplicate_runs(
    runs: np.ndarray, fragments: pa.Array, min_length: int, shard_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into sub-runs that match an earlier document in `runs` and those that do not."""
    order = np.argsort(runs["doc_id"])
    doc_ids, starts, counts = (
        runs[name][order].astype(np.int64) for name in _RUN_DTYPE.names
    )
    batch_suffixes = max(1, shard_suffixes // BATCHES_PER_SHARD)
    earliest_ids = _find_earliest_documents(
        fragments.take(order), doc_ids, min_length, batch_suffixes
    )
    is_duplicate = earliest_ids < np.repeat(doc_ids, counts)

    run_offsets = np.cumsum(counts) - counts
    is_run_start = np.zeros(len(is_duplicate), dtype=bool)
    is_run_start[run_offsets] = True
    subrun_starts = np.flatnonzero(is_run_start | run_start_mask(is_duplicate))
    run_indices = np.cumsum(is_run_start[subrun_starts]) - 1
    lengths = np.diff(subrun_starts, append=len(is_duplicate))
    subruns = to_structured_array(
        _RUN_DTYPE,
        doc_ids[run_indices],
        subrun_starts + (starts - run_offsets)[run_indices],
        lengths,
    )
    return subruns.compress(is_duplicate[subrun_starts]), subruns.compress(
        ~is_duplicate[subrun_starts]
    )


def _find_earliest_documents(
    fragments: pa.Array, doc_ids: np.ndarray, min_length: int, batch_suffixes: int
) -> np.ndarray:
    """Return the id of the first document containing each window of `fragments`.

    Fragments must be in document order. Identical ones have the same suffixes and are indexed once.
    """
    encoded = fragments.dictionary_encode()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    _, offsets, data = distinct.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(distinct) + 1)
    counts = np.diff(offsets) - min_length + 1
    # Dictionary codes are assigned in order of first appearance.
    window_doc_ids = np.repeat(
        doc_ids[run_start_mask(np.maximum.accumulate(codes))], counts
    )
    positions = concat_ranges(offsets[:-1], counts)

    suffix_index = IncrementalSuffixIndex(data.to_pybytes(), min_length)
    batches = (
        slice(start, start + batch_suffixes)
        for start in range(0, len(positions), batch_suffixes)
    )
    earliest_ids = np.concatenate(
        [
            suffix_index.index(positions[batch], window_doc_ids[batch])
            for batch in batches
        ]
    )
    return earliest_ids[
        concat_ranges((np.cumsum(counts) - counts)[codes], counts[codes])
    ]


def _remove_duplicate_spans(
    bucket: pa.Table, min_length: int
) -> Iterator[pa.RecordBatch]:
    texts = _BucketTexts(bucket)
    duplicate_runs = unpack_blocks(bucket, _RUN_DTYPE)
    positions = texts.positions(duplicate_runs)
    starts = np.sort(positions)
    ends = np.sort(positions + _run_byte_lengths(duplicate_runs, min_length))
    doc_offsets = texts.offsets[np.searchsorted(texts.offsets, starts, "right") - 1]
    is_span_start = run_start_mask(doc_offsets)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    doc_offsets = doc_offsets[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, texts.offsets).astype(np.int32)
    cumulative_removed = np.append(0, np.cumsum(ends - starts))[span_offsets]
    retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), None])
    retained_bytes = b"".join(texts.data[start:end] for start, end in retained_ranges)
    yield pa.record_batch(
        {
            "doc_id": texts.doc_ids,
            "n_bytes": np.diff(texts.offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                retained_bytes, (texts.offsets - cumulative_removed).astype(np.int32)
            ),
        }
    )


def _run_byte_lengths(runs: np.ndarray, min_length: int) -> np.ndarray:
    return runs["n_windows"].astype(np.int64) + min_length - 1


def _chunk_runs(runs: np.ndarray, n_windows: int) -> list[np.ndarray]:
    """Split runs into consecutive chunks of about `n_windows` windows each."""
    chunk_ids = np.cumsum(runs["n_windows"], dtype=np.int64) // n_windows
    return np.split(runs, np.flatnonzero(run_start_mask(chunk_ids)))[1:]
