"""Helpers for Arrow UDFs that process many complete series per batch.

Arrow aggregate and window UDFs make one Python round trip per group, which costs more than the
computation for short series. These helpers use regular batches of partitioned, sorted rows instead.
A task holds one batch plus one series in memory, which suits bounded series such as daily bars.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from market_series.functions.series import Series

ROW_NUMBER_COLUMN = "_position"


def partition_and_sort(df: DataFrame, series: Series) -> tuple[DataFrame, Series]:
    """Partition by series, sort and add row numbers, unless `series.position` is already set.

    Spark loses partitioning and ordering metadata once rows pass through Python, and would shuffle
    again for every UDF. The returned `Series` records the layout. It stays valid across projections
    and caching, but not after a filter, join, shuffle or write.
    """
    if series.position:
        return df, series
    numbered_df = df.selectExpr(
        "*", f"row_number() OVER {series.ordered} AS {ROW_NUMBER_COLUMN}"
    )
    return numbered_df, replace(series, position=ROW_NUMBER_COLUMN)


def transform_series(
    func: Callable[[pa.RecordBatch, np.ndarray], pa.Array],
    result_type: DataType | str,
    series: Series,
    **columns: Column,
) -> Column:
    """Compute a value per row by applying `func` to `columns` of complete series and their bounds.

    `series` must come from `partition_and_sort`.
    """
    names = [ROW_NUMBER_COLUMN, *columns]

    def transform_batches(inputs: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch, bounds in _align_batches_to_series(
            pa.record_batch(list(arrays), names) for arrays in inputs
        ):
            yield func(batch, bounds)

    # Each value depends on other rows, so prevent Spark from pushing filters below the UDF.
    udf = F.arrow_udf(transform_batches, result_type).asNondeterministic()
    return udf(series.position, *columns.values())


def aggregate_series(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], list[pa.Array]],
    fields: StructType,
    series: Series,
    **columns: Column,
) -> DataFrame:
    """Aggregate `columns` with `func`, returning one row per series with its keys and `fields`."""
    df, series = partition_and_sort(df, series)
    keys = list(series.keys)
    schema = StructType([*df.select(*keys).schema, *fields])

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _align_batches_to_series(batches):
            key_batch = batch.select(keys).take(bounds[:-1])
            yield pa.record_batch(
                [*key_batch.columns, *func(batch, bounds)], schema.names
            )

    inputs = {ROW_NUMBER_COLUMN: F.col(series.position), **columns}
    return (
        df.withColumns(inputs)
        .select(*keys, *inputs)
        .mapInArrow(aggregate_batches, schema)
    )


def cast_to_doubles(*names: str) -> dict[str, Column]:
    """Cast columns to double, keyed by name, for `transform_series` or `aggregate_series`."""
    return {name: F.expr(f"DOUBLE({name})") for name in names}


def batch_to_matrix(batch: pa.RecordBatch, names: Iterable[str]) -> np.ndarray:
    """Stack the named double columns into a matrix, converting nulls to NaN."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in names]
    )


def _align_batches_to_series(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so no series spans two batches, yielding each batch with its series bounds."""
    buffer = []
    for batch in filter(len, batches):
        starts = _starts(batch)
        if len(starts) and (buffer or starts[-1]):
            yield _concat_with_bounds([*buffer, batch.slice(0, starts[-1])])
            buffer, batch = [], batch.slice(starts[-1])
        buffer.append(batch)
    if buffer:
        yield _concat_with_bounds(buffer)


def _concat_with_bounds(
    batches: list[pa.RecordBatch],
) -> tuple[pa.RecordBatch, np.ndarray]:
    [batch] = pa.Table.from_batches(batches).combine_chunks().to_batches()
    row_num = batch[ROW_NUMBER_COLUMN].to_numpy()
    if np.any((row_num != 1) & (np.diff(row_num, prepend=0) != 1)):
        raise ValueError(
            "rows were moved or dropped after their series had been arranged"
        )
    return batch, np.append(_starts(batch), len(batch))


def _starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch[ROW_NUMBER_COLUMN].to_numpy() == 1)
