"""Find the few duplicate keys in a very large set of fingerprints.

Fingerprints are too small to shuffle efficiently as individual rows, so they are packed into
columnar blocks, one per key shard and input chunk.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from market_series.llm.common.batches import chunk_by_size, run_start_mask, iter_tuples
from market_series.operators.partitioning import get_shuffle_partitions

EntryArrays = dict[str, np.ndarray]

# Number of entries a task holds in memory at a time, on either side of the shuffle.
ENTRIES_PER_CHUNK = 500_000


def find_colliding_entries(
    df: DataFrame,
    extract_entries: Callable[..., Iterable[EntryArrays]],
    schema: str,
    n_expected: int,
) -> DataFrame:
    """Return the entries whose `key` occurs more than once across all rows.

    `extract_entries` takes a row's values and yields equal-length arrays whose names and types
    match `schema`. `key` must be a uniformly distributed long. `n_expected` is only used to size
    the shards. Keys duplicated within a chunk are flagged as `settled` before the shuffle: one
    entry goes to the key's shard and the rest are spread evenly over all shards, so hot keys do
    not cause skew.
    """
    n_shards = max(
        get_shuffle_partitions(df.sparkSession), n_expected // ENTRIES_PER_CHUNK
    )
    fields = StructType.fromDDL(f"{schema}, settled boolean")
    array_ddl = ", ".join(
        f"{f.name} array<{f.dataType.simpleString()}>" for f in fields
    )

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for row in iter_tuples(batches) for part in extract_entries(*row))
        for chunk in chunk_by_size(
            parts, lambda part: len(part["key"]), ENTRIES_PER_CHUNK
        ):
            yield _build_shard_blocks(chunk, n_shards)

    blocks = df.mapInArrow(shard_entries, f"shard long, {array_ddl}")
    return blocks.groupBy("shard").applyInArrow(_filter_collisions, schema)


def _build_shard_blocks(portion: list[EntryArrays], n_shards: int) -> pa.RecordBatch:
    entries = {
        name: np.concatenate([part[name] for part in portion]) for name in portion[0]
    }
    shards, entries["settled"] = assign_shards(entries["key"], n_shards)
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    starts = np.flatnonzero(run_start_mask(shards[order]))
    offsets = np.append(starts, len(order)).astype(np.int32)
    columns = {
        name: pa.ListArray.from_arrays(offsets, v[order]) for name, v in entries.items()
    }
    return pa.record_batch({"shard": shards[order[starts]], **columns})


def _filter_collisions(blocks: pa.Table) -> pa.Table:
    names = blocks.drop_columns("shard").column_names
    entries = pa.table(
        {name: blocks[name].combine_chunks().flatten() for name in names}
    )
    _, is_duplicate = mark_duplicate_keys(entries["key"].to_numpy())
    return entries.filter(is_duplicate | entries["settled"].to_numpy()).drop_columns(
        "settled"
    )


def assign_shards(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's shard and a mask of entries whose key is duplicated within the chunk."""
    is_representative, is_duplicate = mark_duplicate_keys(keys)
    return (
        np.where(is_representative, keys, keys + np.arange(len(keys))) % n_shards,
        is_duplicate,
    )


def mark_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one representative entry per key, and all entries with a duplicate key."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_representative = np.empty_like(is_run_start)
    is_duplicate = np.empty_like(is_run_start)
    is_representative[order] = is_run_start
    is_duplicate[order] = ~(is_run_start & np.append(is_run_start[1:], True))
    return is_representative, is_duplicate
