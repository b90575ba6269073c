"""Truncate lineage by staging DataFrames as Parquet in storage shared by all executors."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from market_series.session import changed_settings
from market_series.sources.folders import Folder
from market_series.sources.outputs import shared_folder

StageFunction = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. The files persist as long as the shared folder."""
    return _write(df, new_staging_path(df.sparkSession))


@contextmanager
def staging(spark: SparkSession) -> Iterator[StageFunction]:
    """Yield a function like `materialise` that writes to a temporary folder, removed on exit."""
    folder = Folder(spark, new_staging_path(spark))
    try:
        yield lambda df: _write(df, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.remove()


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
