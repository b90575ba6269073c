"""Helpers for partitioning rows across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from market_series.functions.series import Series

# Minimum rows needed to justify an extra task once all cores are in use.
MIN_TASK_ROWS = 100_000
# Maximum rows for a task that holds all its rows in memory to hash or sort them.
MAX_TASK_ROWS = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distribute(
    rows: DataFrame, keys: Sequence[str] = ("symbol",), n_rows: int | None = None
) -> DataFrame:
    """Repartition by `keys` so that downstream windows, aggregations and joins share one shuffle.

    The partition count is explicit because adaptive query execution sizes partitions by bytes and
    would coalesce these narrow but compute-heavy rows into too few tasks. It defaults to the
    session setting, and a small `n_rows` estimate can lower it to as few as one per core.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if n_rows is not None:
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(num_partitions, max(num_cores, n_rows // MIN_TASK_ROWS))
    return rows.repartition(num_partitions, *keys)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions for `n_rows`, unless they fit in one task.

    A later aggregation on these keys then builds its hash tables only after the shuffle. Map-side
    hash tables would hold a whole input split, with no benefit when keys are mostly unique.
    """
    if n_rows <= MAX_TASK_ROWS:
        return rows
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(n_rows / MAX_TASK_ROWS)
    )
    return rows.repartition(num_partitions, *keys)


def ensure_min_parallelism(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of compute-heavy rows if it has fewer input splits than cores."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores, key)
        if scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def deduplicate_series(rows: DataFrame, series: Series, n_rows: int) -> DataFrame:
    """Repartition by series and drop duplicates, which are adjacent after sorting.

    This reuses the shuffle and sort that window functions already need, whereas `dropDuplicates`
    would add another full shuffle. The input must have been processed by `HotKeys.collapse`.
    """
    is_duplicate = " AND ".join(
        f"{c} <=> lag({c}) OVER {series.ordered}" for c in series.order
    )
    flagged_df = distribute(rows, series.keys, n_rows).selectExpr(
        "*", f"{is_duplicate} AS _copy"
    )
    return flagged_df.filter("NOT _copy").drop("_copy")
