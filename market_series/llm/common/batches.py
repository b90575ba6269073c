"""Task-side helpers for converting between Arrow batches, Python values and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows can contain entire documents, so limit how many are materialised as Python objects at once.
ROWS_PER_BATCH = 256


def map_tuples(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition as a stream of tuples, using Arrow batches for transfer."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(func(iter_tuples(batches)), ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            columns = batch.slice(start, ROWS_PER_BATCH).columns
            yield from zip(*(column.to_pylist() for column in columns))


def chunk_by_size(
    items: Iterable, size_func: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once its total size reaches `limit`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += max(1, size_func(item))
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
