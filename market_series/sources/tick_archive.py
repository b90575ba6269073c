"""Deduplicated tick storage, partitioned by date and hour."""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from market_series.functions.expressions import SECONDS_PER_DAY, named_exprs
from market_series.operators.ticks import HAS_PRICE, with_date
from market_series.sources import schemas
from market_series.sources.folders import Folder

# Maximum range predicates in an archive lookup. Above this, adjacent hours are merged into one range.
MAX_RANGES = 32

_STATUSES = ("archived", "quarantined")
_PARTITION_COLUMNS = ("status", "date", "hour")
_HOUR_SQL = f"INT(pmod(unix_seconds(ts), {SECONDS_PER_DAY}) DIV 3600) AS hour"


class TickArchive:
    """Parquet under `status=archived/date=.../hour=...`; unpriced ticks are `status=quarantined`.

    Duplicates can arrive arbitrarily late, so a watermark could never safely evict streaming state.
    The archive serves as the deduplication state instead, which also makes batch retries idempotent,
    even after a partial write. Lookups list only the relevant hourly partitions, and files are
    sorted so that Parquet statistics can skip data outside the requested `ts` and `seq` ranges.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read all stored ticks with their `status` and `date`."""
        archived_df, quarantined_df = (
            self._read([f"status={status}"]).selectExpr("*", f"'{status}' AS status")
            for status in _STATUSES
        )
        return with_date(archived_df.unionByName(quarantined_df))

    def read_possible_copies(self, ticks_df: DataFrame) -> DataFrame:
        """Read a superset of the stored ticks duplicated in `ticks_df`. Triggers a Spark job."""
        return self._read_around(
            ticks_df, "{during} AND seq >= {first_seq}L AND seq <= {last_seq}L"
        )

    def read_minutes_of(self, ticks_df: DataFrame) -> DataFrame:
        """Read a superset of the stored ticks in the minutes `ticks_df` covers. Triggers a Spark job."""
        return self._read_around(ticks_df, "{during}")

    def append(self, new_ticks_df: DataFrame) -> None:
        """Append the output of `ticks.filter_new_ticks`, rebalanced to write few files per hour."""
        status_expr = f"IF({HAS_PRICE}, 'archived', 'quarantined') AS status"
        df = (
            with_date(new_ticks_df)
            .selectExpr("*", status_expr, _HOUR_SQL)
            .hint("rebalance", *_PARTITION_COLUMNS)
        )
        writer = df.sortWithinPartitions(*_PARTITION_COLUMNS, "ts").write.partitionBy(
            *_PARTITION_COLUMNS
        )
        writer.parquet(self._folder.path, mode="append")

    def inventory(self) -> DataFrame:
        """Return tick counts and the archived time range per symbol and date."""
        is_archived = "status = 'archived'"
        agg_exprs = named_exprs(
            n_archived=f"count_if({is_archived})",
            n_quarantined=f"count_if(NOT {is_archived})",
            first_ts=f"min(ts) FILTER (WHERE {is_archived})",
            last_ts=f"max(ts) FILTER (WHERE {is_archived})",
        )
        return self.read().groupBy("symbol", "date").agg(*agg_exprs)

    def _read(self, partition_paths: list[str]) -> DataFrame:
        return self._folder.read(
            list(filter(self._folder.has, partition_paths)), schemas.TICKS
        )

    def _read_around(self, ticks_df: DataFrame, predicate_template: str) -> DataFrame:
        epoch_minute = "floor(unix_seconds(ts) / 60)"
        bounds = named_exprs(
            start=f"min({epoch_minute}) * 60",
            end=f"max({epoch_minute}) * 60 + 60",
            first_seq="min(seq)",
            last_seq="max(seq)",
        )
        # One row per hour, so the result is small enough to collect to the driver.
        hourly_df = (
            with_date(ticks_df)
            .selectExpr("*", _HOUR_SQL)
            .groupBy("date", "hour")
            .agg(*bounds)
        )
        hours = sorted(hourly_df.collect())
        predicates = [
            predicate_template.format(
                during=f"ts >= timestamp_seconds({chunk[0].start}) "
                f"AND ts < timestamp_seconds({chunk[-1].end})",
                first_seq=min(hour.first_seq for hour in chunk),
                last_seq=max(hour.last_seq for hour in chunk),
            )
            for chunk in batched(hours, math.ceil(len(hours) / MAX_RANGES) or 1)
        ]
        partition_paths = [
            f"status={s}/date={h.date}/hour={h.hour}" for h in hours for s in _STATUSES
        ]
        return self._read(partition_paths).filter(" OR ".join(predicates) or "false")
