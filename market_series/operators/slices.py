"""Exact window functions over series that are too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_series.functions.expressions import named_exprs
from market_series.functions.series import Series
from market_series.operators.partitioning import deduplicate_series
from market_series.operators.skew import HotKeys

# Samples per slice: enough to balance the slices and keep the overlap to about a tenth of a slice.
MIN_SAMPLES_PER_SLICE = 64
SAMPLES_PER_OVERLAP_ROW = 10


class SeriesSlicer:
    """Range-partitions oversized series into slices so window functions can run in parallel.

    Slice boundaries come from a sample of the sort keys, so slices are balanced even when rows are
    clustered in time. Sampling is hash-based, so a retried task computes the same boundaries.

    To support lookback window frames, each slice overlaps the previous one by at least `lead_in`
    rows, flagged as `borrowed`. The overlap starts `lead_in` sampled rows before the boundary,
    which guarantees that it contains at least that many rows.
    """

    def __init__(self, df: DataFrame, series: Series, lead_in: int = 0):
        """Plan the slices for `df`, which may contain duplicates."""
        self._rows = df
        self._whole = series
        self._lead_in = lead_in
        self._position = f"struct({', '.join(series.order)})"
        self._hot = HotKeys.find(df, series.keys)
        self.series = series.split_by("slice") if self._hot else series

    def split(self) -> DataFrame:
        """Return deduplicated rows with `slice` and `borrowed`, partitioned for `self.series`."""
        if not self._hot:
            single_slice = self._rows.selectExpr("*", "0 AS slice", "false AS borrowed")
            return deduplicate_series(single_slice, self.series, self._hot.n_rows)
        df = self._hot.collapse(self._rows, self._whole.identity)
        in_overlap = f"{self._position} >= get(_cuts, _own).lead_in"
        sliced = (
            self._locate(df)
            .selectExpr(
                "*", f"explode(IF({in_overlap}, array(0, 1), array(0))) AS _ahead"
            )
            .selectExpr(*df.columns, "_own + _ahead AS slice", "_ahead = 1 AS borrowed")
        )
        return deduplicate_series(sliced, self.series, self._hot.n_rows)

    def carry(self, sliced: DataFrame, agg_func: str, value_expr: str) -> DataFrame:
        """Add `carried`: the `sum`, `min` or `max` of `value_expr` over a series' prior slices."""
        if not self._hot:
            typed_null = f"IF(false, {value_expr}, NULL)"
            return sliced.select("*", *named_exprs(carried=typed_null))
        preceding_window = Series(self._whole.keys, ("slice",)).before
        slice_aggregates = (
            sliced.filter(self._hot.is_hot)
            .groupBy(*self.series.keys)
            .agg(
                *named_exprs(
                    own=f"{agg_func}({value_expr}) FILTER (WHERE NOT borrowed)"
                )
            )
            .selectExpr(
                *self.series.keys, f"{agg_func}(own) OVER {preceding_window} AS carried"
            )
        )
        return _broadcast_left_join(sliced, slice_aggregates, self.series.keys)

    def _locate(self, df: DataFrame) -> DataFrame:
        """Add the slice boundaries (`_cuts`) and each row's slice index (`_own`).

        The index is the number of boundaries at or before the row, found by binary search.
        """
        indexed = _broadcast_left_join(df, self._cuts(), self._whole.keys).withColumn(
            "_own", F.lit(0)
        )
        for bit in reversed(range(max(self._hot.parts.values()).bit_length())):
            probe_index = f"_own + {2**bit}"
            reached_boundary = (
                f"try_element_at(_cuts, {probe_index}).start <= {self._position}"
            )
            indexed = indexed.withColumn(
                "_own", F.expr(f"IF({reached_boundary}, {probe_index}, _own)")
            )
        return indexed

    def _cuts(self) -> DataFrame:
        """Return each hot key's sorted array of slice boundaries and overlap start positions."""
        series = self._whole
        samples_per_slice = max(
            MIN_SAMPLES_PER_SLICE, SAMPLES_PER_OVERLAP_ROW * self._lead_in
        )
        sample_interval = math.ceil(self._hot.part_rows / samples_per_slice)
        return (
            self._rows.filter(self._hot.is_hot)
            .filter(
                f"pmod(xxhash64({', '.join(series.identity)}), {sample_interval}) = 0"
            )
            .select(*series.identity)
            .distinct()
            .selectExpr(
                *series.keys,
                f"row_number() OVER {series.ordered} AS rank",
                f"{self._position} AS start",
                f"lag({self._position}, {self._lead_in}) OVER {series.ordered} AS lead_in",
            )
            .filter(
                f"rank % {samples_per_slice} = 0 AND rank DIV {samples_per_slice} < {self._hot.part_count}"
            )
            .groupBy(*series.keys)
            .agg(*named_exprs(_cuts="sort_array(collect_list(struct(start, lead_in)))"))
        )


def _broadcast_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join to `lookup`, which has at most one row per hot key part.

    `HotKeys` bounds the number of parts by the partition count, so `lookup` is safe to broadcast.
    """
    aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    broadcast_lookup = F.broadcast(lookup.withColumnsRenamed(aliases))
    return df.join(broadcast_lookup, join_condition, "left").drop(*aliases.values())
