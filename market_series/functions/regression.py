"""Spark aggregates for multiple linear regression.

Each takes observations: arrays of the features followed by the label. The aggregates load a whole
group into memory, which suits daily series because they have at most one row per day. For unbounded
groups use `summarise_runs` and `fit_from_summaries`.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from market_series.functions.least_squares import Summary

_VECTOR_ARROW_TYPE = pa.list_(pa.float64())
_SUMMARY_ARROW_TYPE = pa.struct(
    {"n": pa.int64(), "mean": _VECTOR_ARROW_TYPE, "factor": _VECTOR_ARROW_TYPE}
)
_MODEL_ARROW_TYPE = pa.struct(
    {
        "coefficients": _VECTOR_ARROW_TYPE,
        "intercept": pa.float64(),
        "n_train": pa.int64(),
        "train_rmse": pa.float64(),
    }
)
SUMMARY_TYPE = from_arrow_type(_SUMMARY_ARROW_TYPE)
MODEL_TYPE = from_arrow_type(_MODEL_ARROW_TYPE)


def build_observation(feature_cols: Sequence[str], label_col: str) -> Column:
    """Combine the features and label into one array. Rows with a null label are not fitted."""
    return F.expr(
        f"CAST(array({', '.join([*feature_cols, label_col])}) AS ARRAY<DOUBLE>)"
    )


def least_squares_agg(observations: Column, penalty_col: str | None = None) -> Column:
    """Fit a model per group as a struct of `coefficients`, `intercept`, `n_train` and `train_rmse`.

    `penalty_col` optionally names the column that holds the group's ridge penalty.
    """

    def fit_group(*arrays: pa.Array) -> pa.Scalar:
        penalty = arrays[1][0].as_py() if penalty_col else 0.0
        return pa.scalar(
            _fit_model_row(Summary.of(_to_matrix(arrays[0])), penalty),
            _MODEL_ARROW_TYPE,
        )

    return F.arrow_udf(fit_group, MODEL_TYPE)(
        observations, *([penalty_col] if penalty_col else [])
    )


def fit_per_group(observations: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Fit a model, as in `least_squares_agg`, to each group of rows delimited by `bounds`."""
    groups = np.split(observations, bounds[1:-1])
    return pa.array(
        [_fit_model_row(Summary.of(rows)) for rows in groups], _MODEL_ARROW_TYPE
    )


def cross_validation_errors(observations: Column, fold_col: str) -> Column:
    """Aggregate each fold's squared error, using a model trained on all other folds."""

    def cross_validate(rows: np.ndarray, folds: np.ndarray) -> Iterator[tuple]:
        summaries = {
            key: Summary.of(rows[indices])
            for key, indices in _group_indices_by_key(folds)
        }
        for key, test in summaries.items():
            if train_folds := [
                summary for fold, summary in summaries.items() if fold != key
            ]:
                train = Summary.merge(train_folds)
                yield key, train.n, test.n, test.squared_error(
                    train.fit()
                ), test.label_scatter()

    fields = "fold int, n_train bigint, n_test bigint, sse double, sst double"
    return _table_aggregate(cross_validate, fields, observations, fold_col)


def walk_forward_errors(
    observations: Column, start_col: str, baseline_col: str
) -> Column:
    """Aggregate each test window's squared error, using a model trained on all earlier windows.

    `start_col` holds the start date of each row's window. `baseline_col` holds a baseline
    prediction of the label, whose squared error is reported for comparison.
    """

    def walk_forward(
        rows: np.ndarray, starts: np.ndarray, baseline: np.ndarray
    ) -> Iterator[tuple]:
        baseline_errors = (rows[:, -1] - baseline) ** 2
        train = Summary.of(rows[:0])
        for key, indices in _group_indices_by_key(starts):
            test = Summary.of(rows[indices])
            sse = test.squared_error(train.fit())
            yield key, train.n, test.n, sse, baseline_errors[indices].sum()
            train = Summary.merge([train, test])

    fields = (
        "start date, n_train bigint, n_test bigint, sse double, baseline_sse double"
    )
    return _table_aggregate(walk_forward, fields, observations, start_col, baseline_col)


def holdout_errors(
    observations: Column, is_train_col: str, penalties: Sequence[float] = (0.0,)
) -> Column:
    """Aggregate the squared error on the holdout set for each ridge penalty, in order."""

    def evaluate_holdout(rows: np.ndarray, train_mask: np.ndarray) -> Iterator[tuple]:
        train = Summary.of(rows[train_mask])
        test = Summary.of(rows[~train_mask])
        for penalty in penalties:
            yield train.n, test.n, test.squared_error(
                train.fit(penalty)
            ), test.label_scatter()

    fields = "n_train bigint, n_test bigint, sse double, sst double"
    return _table_aggregate(evaluate_holdout, fields, observations, is_train_col)


def summarise_runs(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Reduce each run of consecutive rows with the same `key` to its last row, for `mapInArrow`.

    Adds a `summary` of the run's `observation` column to that row. Memory usage is independent of
    run length.
    """
    for _, chunks in itertools.groupby(
        _split_batches_by_key(batches, key), itemgetter(0)
    ):
        merged = None
        for _, chunk in chunks:
            partial = Summary.of(_to_matrix(chunk["observation"]))
            merged = partial if merged is None else Summary.merge([merged, partial])
        summary = pa.array(
            [(merged.n, merged.mean, merged.factor.ravel())], _SUMMARY_ARROW_TYPE
        )
        yield chunk.slice(len(chunk) - 1).append_column("summary", summary)


def fit_from_summaries(summaries: Column) -> Column:
    """Merge an array of partial summaries and fit a model, as in `least_squares_agg`."""

    def to_summary(n: int, mean: list[float], factor: list[float]) -> Summary:
        return Summary(n, np.array(mean), np.reshape(factor, (-1, len(mean))))

    def merge_and_fit(groups: pa.Array) -> pa.Array:
        merged = (
            Summary.merge([to_summary(**part) for part in group.as_py()])
            for group in groups
        )
        return pa.array(
            [_fit_model_row(summary) for summary in merged], _MODEL_ARROW_TYPE
        )

    return F.arrow_udf(merge_and_fit, MODEL_TYPE)(summaries)


def _table_aggregate(
    func: Callable[..., Iterator[tuple]],
    fields: str,
    observations: Column,
    *extra_cols: str,
) -> Column:
    """Apply `func` to each group's matrix and extra columns, collecting its rows into an array."""
    result_type = ArrayType(StructType.fromDDL(fields))
    arrow_type = to_arrow_type(result_type)

    def aggregate(*arrays: pa.Array) -> pa.Scalar:
        vectors = (column.to_numpy(zero_copy_only=False) for column in arrays[1:])
        return pa.scalar(list(func(_to_matrix(arrays[0]), *vectors)), arrow_type)

    return F.arrow_udf(aggregate, result_type)(observations, *extra_cols)


def _to_matrix(observations: pa.Array) -> np.ndarray:
    return (
        observations.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(observations), -1)
    )


def _fit_model_row(summary: Summary, penalty: float = 0.0) -> dict:
    model = summary.fit(penalty)
    rmse = (summary.squared_error(model) / summary.n) ** 0.5 if summary.n else None
    return {**model._asdict(), "n_train": summary.n, "train_rmse": rmse}


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[object, np.ndarray]]:
    """Return `(key, row indices)` for each distinct key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    return zip(distinct_keys.tolist(), np.split(order, starts[1:]), strict=True)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Split batches wherever `key` changes, yielding each key value with its slice."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for value, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
            yield value, batch.slice(start, end - start)
