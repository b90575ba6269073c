"""Storage for job output datasets."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from market_series.sources.folders import Folder
from market_series.sources.keyed_table import Clustering, KeyedTable

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return a directory all executors can access. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"give an output folder, or set {CHECKPOINT_DIR_SETTING} to shared storage"
        )
    return _create_temp_dir()


@cache
def _create_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="market-series-")


class Outputs:
    """Manages named datasets in one directory without modifying its other contents."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        """Use `output_dir`, or default to a new directory in the session's shared storage."""
        self._spark = spark
        base_dir = (
            output_dir or f"{shared_folder(spark)}/market-series-{uuid.uuid4().hex}"
        )
        self._folder = Folder(spark, str(base_dir).rstrip("/"))

    def path(self, name: str) -> str:
        """Return the path of the dataset `name`."""
        return f"{self._folder.path}/{name}"

    def claim(self, name: str) -> str:
        """Mark a dataset as safe to overwrite and return its path. Raise if it has unmanaged data."""
        marker = f"_{name}.claimed"
        if not self._folder.has(marker):
            if self._folder.has(name):
                raise FileExistsError(
                    f"{self.path(name)} was not written by a market-series job"
                )
            self._folder.touch(marker)
        return self.path(name)

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        keep_other_partitions: bool = False,
        varied: Sequence[str] = (),
    ) -> DataFrame:
        """Write `df` as Parquet, overwriting previous output, and return the stored dataset.

        `varied` lists high-cardinality columns, where dictionary encoding would slow the write.
        """
        overwrite_mode = "dynamic" if keep_other_partitions else "static"
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer = writer.options(
            **{f"parquet.enable.dictionary#{c}": False for c in varied}
        )
        writer.parquet(self.claim(name), partitionBy=list(partition_by))
        stored_df = self._spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(*df.columns) if partition_by else stored_df

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        clustering: Clustering | None = None,
    ) -> KeyedTable:
        """Return a table that supports upserts by key across runs."""
        return KeyedTable(self._spark, self.path(name), schema, key, clustering)
