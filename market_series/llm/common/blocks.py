"""Pack many small records into a few binary rows to reduce shuffle overhead.

A block holds the records for one `target` bucket from one chunk of a task's input. Spark then
copies raw bytes instead of serialising, sorting and storing a row per record.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from market_series.llm.common.batches import run_start_mask
from market_series.operators.partitioning import get_shuffle_partitions

BLOCK_SCHEMA = "target long, records binary"
TARGETS_PER_TASK = 4


def group_by_target(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort `targets`, and the group bounds in sorted order."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    return order, np.append(np.flatnonzero(run_start_mask(targets[order])), len(order))


def pack_blocks(records: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Pack one block per target, in `group_by_target` order. Targets must be non-negative."""
    order, bounds = group_by_target(targets)
    offsets = (bounds * records.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "target": targets[order[bounds[:-1]]].astype(np.int64),
            "records": to_binary_array(records.take(order).view(np.uint8), offsets),
        }
    )


def unpack_blocks(
    blocks: pa.Table, dtype: np.dtype, column: str = "records"
) -> np.ndarray:
    """Deserialise blocks into a single array of records, skipping nulls."""
    return np.frombuffer(b"".join(blocks[column].drop_null().to_pylist()), dtype)


def compress(payloads: list[bytes], bounds: np.ndarray) -> pa.Array:
    """Compress each block's payloads into a zstd frame. Inputs must be in `group_by_target` order.

    Spark's default codec compresses text far less, and shuffled text dominates a job's disk usage.
    """
    encode = zstandard.ZstdCompressor(level=1).compress
    frames = [
        encode(b"".join(payloads[start:end]))
        for start, end in pairwise(bounds.tolist())
    ]
    return pa.array(frames, pa.binary())


def decompress(frames: pa.ChunkedArray) -> bytes:
    """Decompress and concatenate frames produced by `compress`, skipping nulls."""
    return b"".join(
        map(zstandard.ZstdDecompressor().decompress, frames.drop_null().to_pylist())
    )


def to_structured_array(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column per field. All but the first may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and 32-bit or 64-bit `offsets`."""
    arrow_type = pa.binary() if offsets.dtype == np.int32 else pa.large_binary()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def map_targets(
    blocks_df: DataFrame,
    n_targets: int,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each target's rows. Task count scales with `n_targets` to bound task size."""

    def map_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(pa.Table.from_batches(batches))

    n_tasks = max(
        get_shuffle_partitions(blocks_df.sparkSession), n_targets // TARGETS_PER_TASK
    )
    return (
        blocks_df.repartition(n_tasks, "target")
        .groupBy("target")
        .applyInArrow(map_group, schema)
    )
