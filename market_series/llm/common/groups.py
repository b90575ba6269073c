"""Window aggregates that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.operators.partitioning import get_shuffle_partitions


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add per-key aggregates to every row. Keys must not be null.

    Each aggregate is `name=(function, expression)`, where the function is `min`, `max` or `sum`.
    Rows are salted by `salt_by`, so the task that merges a key only receives one partial aggregate
    per salt. `df` is read twice.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(
        "_salt", F.expr(f"int(pmod(xxhash64({salt_by}), {n_salts}))")
    )
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(
            F.expr(f"{func}({expr}) AS {name}")
            for name, (func, expr) in aggregates.items()
        )
    )
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    merge_exprs = (
        f"{func}({name}) {window} AS {name}" for name, (func, _) in aggregates.items()
    )
    final_aggs = partial_aggs.selectExpr(*keys, "_salt", *merge_exprs)
    return salted.join(final_aggs, [*keys, "_salt"]).drop("_salt")


def with_shuffled_offsets(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: str,
    size: str,
    output_column: str,
    seed: int = 0,
) -> DataFrame:
    """Add the per-key exclusive prefix sum of `size` as `output_column`, in seeded random order.

    Rows are ordered by a hash of `id_columns`, a comma-separated list of columns that uniquely
    identifies a row within its key. The hash's leading bits define range buckets, which are summed
    independently and then offset by the totals of the preceding buckets. Keys must not be null,
    and `df` is read twice.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    hashed = df.withColumn("_draw", F.expr(f"xxhash64({int(seed)}L, {id_columns})"))
    bucketed = hashed.withColumn("_slice", F.shiftright("_draw", 64 - bucket_bits))
    key_list = ", ".join(keys)
    totals = bucketed.groupBy(*keys, "_slice").agg(F.expr(f"sum({size}) AS _total"))
    base_offset = (
        f"sum(_total) OVER (PARTITION BY {key_list} ORDER BY _slice) - _total AS _base"
    )
    window = f"PARTITION BY {key_list}, _slice ORDER BY _draw, {id_columns} ROWS UNBOUNDED PRECEDING"
    return (
        bucketed.join(
            totals.selectExpr(*keys, "_slice", base_offset), [*keys, "_slice"]
        )
        .withColumn(
            output_column, F.expr(f"_base + sum({size}) OVER ({window}) - {size}")
        )
        .select(*df.columns, output_column)
    )


def compute_sum(df: DataFrame, expr: str) -> int:
    """Return the sum of an integer expression over all rows, or 0 if `df` is empty."""
    return df.selectExpr(f"sum({expr})").first()[0] or 0
