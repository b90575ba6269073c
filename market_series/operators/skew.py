"""Data skew mitigation through hot key detection and salting.

Key frequencies are estimated once, up front, and no steps are added to the query plan if there are
no hot keys. The estimates affect only load balancing across tasks, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_series.functions.expressions import named_exprs
from market_series.operators.partitioning import distribute, get_shuffle_partitions

# Keys with at most this many rows are never split. The session config overrides the default.
MIN_HOT_ROWS_SETTING = "spark.market_series.minHotRows"
MIN_HOT_ROWS = 100_000
# The sampling rate is chosen to yield about this many rows for the smallest possible hot key.
SAMPLES_PER_HOT_KEY = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a task, and the number of parts to split each into.

    A key is hot if it has more rows than an average shuffle partition. Each part has `part_rows`
    rows, a quarter of an average partition. This bounds the totals at one hot key and five parts
    per partition, regardless of data size. Keys are identified by hash. `n_rows` is the estimated
    input row count, or 0 if the input is too small to contain a hot key.
    """

    keys: tuple[str, ...]
    n_rows: int
    part_rows: int
    parts: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str] = ("symbol",)) -> "HotKeys":
        """Detect hot keys by sampling `df`.

        Triggers a Spark job, so pass a plain scan rather than an expensive query.
        """
        n_partitions = get_shuffle_partitions(df.sparkSession)
        min_hot_rows = int(
            df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS))
        )
        sample_interval = math.ceil(min_hot_rows / SAMPLES_PER_HOT_KEY)
        key_counts = dict(
            df.select(*keys)
            .sample(1 / sample_interval, seed=0)
            .selectExpr(f"xxhash64({', '.join(keys)}) AS key")
            .rollup("key")
            .agg(*named_exprs(n=f"count(*) * {sample_interval}"))
            .filter(f"n > {min_hot_rows}")
            .orderBy(F.desc("n"))
            .take(n_partitions + 1)
        )
        # The rollup's grand total has a null key, which cannot collide with a hash.
        total_rows = key_counts.pop(None, 0)
        rows_per_partition = total_rows / n_partitions
        part_rows = math.ceil(rows_per_partition / 4)
        parts = {
            key: math.ceil(n / part_rows)
            for key, n in key_counts.items()
            if n > rows_per_partition
        }
        return cls(tuple(keys), total_rows, part_rows, parts)

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def part_count(self) -> str:
        """SQL expression for the number of parts a row's key is split into (1 unless it is hot)."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.parts.items():
            hashes_by_count[count].append(f"{key_hash}L")
        cases = (
            f"WHEN xxhash64({', '.join(self.keys)}) IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in hashes_by_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END" if self else "1"

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true for rows with a hot key."""
        return f"({self.part_count} > 1)"

    def collapse(self, df: DataFrame, dedup_cols: Sequence[str]) -> DataFrame:
        """Deduplicate only the rows with hot keys, whose duplicates could overload a task."""
        if not self:
            return df
        hot_rows = df.filter(self.is_hot).dropDuplicates(list(dedup_cols))
        return df.filter(f"NOT {self.is_hot}").unionByName(hot_rows)

    def spread(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Repartition by key, salting hot keys with a hash of `salt_cols`."""
        if not self:
            return distribute(df, self.keys)
        return distribute(
            df.withColumn("_salt", self._salt(salt_cols)), [*self.keys, "_salt"]
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join that splits hot keys across tasks.

        `facts` is salted with a hash of `salt_cols`, and each hot key's `lookup` rows are
        replicated for every salt value. `on` must include `self.keys`.
        """
        if not self:
            return facts.join(lookup, list(on), how)
        salt_values = F.expr(f"explode(sequence(0L, {self.part_count} - 1L))")
        join_keys = [*on, "_salt"]
        # Repartition explicitly to spread the replicas across tasks even if Spark broadcasts `facts`.
        replicated_lookup = distribute(
            lookup.withColumn("_salt", salt_values), join_keys
        )
        salted_facts = facts.withColumn("_salt", self._salt(salt_cols))
        return salted_facts.join(replicated_lookup, join_keys, how).drop("_salt")

    def _salt(self, salt_cols: Sequence[str]) -> Column:
        return F.expr(f"pmod(xxhash64({', '.join(salt_cols)}), {self.part_count})")
