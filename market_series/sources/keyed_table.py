"""Upserts on plain Parquet directories, for tables maintained by batch and streaming jobs."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from market_series.functions import expressions as sql
from market_series.sources.folders import Folder

# Above MAX_CHANGE_SETS, the newest change sets are compacted. An older part is included unless it
# exceeds MERGE_RATIO times their size, so a large snapshot is rewritten only for large changes.
MAX_CHANGE_SETS = 8
MERGE_RATIO = 4
# A superseded part stays readable for this many further writes.
RETAINED_WRITES = 3


class Clustering(NamedTuple):
    """A key column to sort by, and a SQL expression that derives a coarse partition from it."""

    column: str
    span: str = "0"


BY_DATE = Clustering("date", "year(date)")


class _Part(NamedTuple):
    """A numbered directory that supersedes earlier parts from `since` on (0 for a snapshot)."""

    number: int
    since: int

    @classmethod
    def parse(cls, name: str) -> "_Part":
        number, kind, *since = name.split("-")
        return cls(
            int(number), 0 if kind == "snapshot" else int(since[0] if since else number)
        )

    @property
    def name(self) -> str:
        kinds = {0: "snapshot", self.number: "changes"}
        return f"{self.number:010d}-{kinds.get(self.since, f'merged-{self.since}')}"


class KeyedTable:
    """A merge-on-read table made of a snapshot and a bounded number of later change sets.

    Reads return the most recently written rows for each key. Every write goes to a new directory
    that is committed by Spark's `_SUCCESS` marker, so an interrupted write leaves the table
    unchanged. An instance deletes its own parts once they have been superseded for
    `RETAINED_WRITES` writes, but never deletes parts from earlier runs. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        clustering: Clustering | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, _version int"
        self._key = list(key)
        self._clustering = clustering
        self._written: list[_Part] = []

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self._live_parts())

    def size(self) -> int:
        """Return the total size in bytes of the live parts."""
        return sum(self._folder.size(part.name) for part in self._live_parts())

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._overlay(self._live_parts(), self._scan)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return the current rows within the min/max range of the clustering column in `df`.

        Partitions absent from `df` are pruned without being listed. Triggers a Spark job on `df`.
        """
        parts = self._live_parts()
        return self._overlay(parts, self._scan_near(df) if parts else self._scan)

    def read_matching(self, wanted: DataFrame) -> DataFrame:
        """Semi-join the current rows with `wanted`, which must contain only key columns."""
        keys_df = wanted.distinct()
        parts = self._live_parts()
        can_prune = (
            parts and self._clustering and self._clustering.column in wanted.columns
        )
        scan = self._scan_near(wanted) if can_prune else self._scan
        return self._overlay(
            parts,
            lambda subset: scan(subset).join(keys_df, keys_df.columns, "left_semi"),
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace the rows for each key in `df`, and return the rows as stored."""
        parts = self._live_parts()
        new_part = self._write(df, since=None if parts else 0)
        if len(parts) > MAX_CHANGE_SETS:
            self._merge(self._due_for_merging([*parts, new_part]))
        return self._scan([new_part]).drop("_version")

    def replace_all(self, df: DataFrame) -> None:
        """Write `df` as a new snapshot that supersedes all earlier parts."""
        self._write(df, since=0)

    def _due_for_merging(self, parts: list[_Part]) -> list[_Part]:
        sizes = [self._folder.size(part.name) for part in parts]
        start_index = len(parts) - 2
        while start_index and sizes[start_index - 1] <= MERGE_RATIO * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        return parts[start_index:]

    def _merge(self, parts: list[_Part]) -> None:
        rebalance_col = self._clustering.column if self._clustering else self._key[0]
        self._write(
            self._overlay(parts, self._scan).hint("rebalance", rebalance_col),
            parts[0].since,
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self._folder.read([part.name for part in parts], self._schema)

    def _scan_near(self, df: DataFrame) -> Callable[[list[_Part]], DataFrame]:
        column, partition_expr = self._clustering
        bounds_df = df.selectExpr(
            f"collect_set({partition_expr})", f"min({column})", f"max({column})"
        )
        partition_values, low, high = (
            values[0].as_py() for values in bounds_df.toArrow().columns
        )

        def scan(parts: list[_Part]) -> DataFrame:
            paths = (
                f"{part.name}/span={value}"
                for part in parts
                for value in partition_values
            )
            stored_df = self._folder.read(
                list(filter(self._folder.has, paths)), self._schema
            )
            return stored_df.filter(
                f"{column} BETWEEN {sql.sql_literal(low)} AND {sql.sql_literal(high)}"
            )

        return scan

    def _overlay(
        self, parts: list[_Part], scan: Callable[[list[_Part]], DataFrame]
    ) -> DataFrame:
        """Apply later parts as upserts to the base part, the only one that can be large."""
        base_df = scan(parts[:1])
        if len(parts) < 2:
            return base_df.drop("_version")
        changes_df = scan(parts[1:])
        unchanged_df = base_df.join(changes_df, self._key, "left_anti")
        if len(parts) > 2:
            max_version_expr = (
                f"max(_version) OVER (PARTITION BY {', '.join(self._key)}) AS _newest"
            )
            changes_df = (
                changes_df.selectExpr("*", max_version_expr)
                .filter("_version = _newest")
                .drop("_newest")
            )
        return changes_df.unionByName(unchanged_df).drop("_version")

    def _write(self, df: DataFrame, since: int | None) -> _Part:
        """Write `df` in the table schema under an unused part number. Missing columns are null."""
        number = 1 + max((part.number for part in self._all_parts()), default=0)
        part = _Part(number, number if since is None else since)
        versioned_df = df.withColumn("_version", F.lit(number)).to(
            StructType.fromDDL(self._schema)
        )
        writer = versioned_df.write
        if self._clustering:
            with_partition_df = versioned_df.withColumn(
                "span", F.expr(self._clustering.span)
            )
            sorted_df = with_partition_df.sortWithinPartitions(
                "span", self._clustering.column
            )
            writer = sorted_df.write.partitionBy("span")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self._folder.path}/{part.name}")
        self._written.append(part)
        self._retire()
        return part

    def _retire(self) -> None:
        older_parts = self._written[:-RETAINED_WRITES]
        for part in older_parts:
            if any(later.since <= part.number < later.number for later in older_parts):
                Folder(self._spark, f"{self._folder.path}/{part.name}").remove()
                self._written.remove(part)

    def _all_parts(self) -> list[_Part]:
        return [_Part.parse(name) for name in self._folder.matches("[0-9]*-*")]

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts that have not been superseded, starting with a snapshot."""
        live_parts: list[_Part] = []
        for part in self._all_parts():
            is_superseded = live_parts and part.number >= live_parts[-1].since
            if not is_superseded and self._folder.has(f"{part.name}/_SUCCESS"):
                live_parts.append(part)
        return live_parts[::-1] if live_parts and not live_parts[-1].since else []
