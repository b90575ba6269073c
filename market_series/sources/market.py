"""Readers for the market data input tables."""

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from market_series.operators import bars, indicators
from market_series.parameters import FULL_HISTORY_PERIOD, validate_period
from market_series.sources import schemas
from market_series.sources.folders import Folder

# Approximate micro-batch size per core, used when no file limit is set.
BATCH_BYTES_PER_CORE = 256 << 20


class Market:
    """Reads input tables, each stored as a Parquet file or directory named `<table>.parquet`.

    If `period` is set, the history is filtered to that period before any further computation.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, period: str = FULL_HISTORY_PERIOD
    ):
        validate_period(period)
        self._period = period
        self._spark = spark
        self._folder = str(data_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a raw input table, including any duplicates and NaNs."""
        reader = self._spark.read.schema(schemas.INPUT_SCHEMAS[name])
        return _select_schema_columns(
            reader.parquet(f"{self._folder}/{name}.parquet"), name
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a file stream that also picks up files added later."""
        # By default, Spark skips files a week older than the newest, but data can be arbitrarily late.
        reader = self._spark.readStream.schema(schemas.INPUT_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            n_cores = self._spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", n_cores * BATCH_BYTES_PER_CORE)
        # The file source only accepts a single file as a glob, hence the braces. Using a glob for
        # a directory would break partition discovery.
        table_path = f"{name}.parquet"
        if Folder(self._spark, self._folder).has_file(table_path):
            table_path = f"{{{table_path}}}"
        return _select_schema_columns(
            reader.parquet(f"{self._folder}/{table_path}"), name
        )

    def bars(self) -> DataFrame:
        """Return the cleaned daily bars."""
        return bars.clean_bars(self.table("daily_bars"))

    def history(self) -> DataFrame:
        """Return the cleaned daily bars, partitioned for per-symbol time series operations."""
        bars_df = self.table("daily_bars")
        if self._period != FULL_HISTORY_PERIOD:
            bars_df = bars.filter_period(bars_df, self._period, self.as_of)
        return bars.clean_history(bars_df)

    def closes(self) -> DataFrame:
        """Return the closing price history."""
        return self.history().select("symbol", "date", "close")

    def enriched(self) -> DataFrame:
        """Return the history with indicators added and missing values filled."""
        return indicators.add_indicators(self.history())

    @cached_property
    def as_of(self) -> datetime.date | None:
        """The latest date of any bar."""
        return bars.get_latest_date(self.table("daily_bars"))


def _select_schema_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the schema's columns in order, since partition discovery can add or reorder columns."""
    return df.selectExpr(*StructType.fromDDL(schemas.INPUT_SCHEMAS[table_name]).names)
