"""Readers for downloaded single-symbol and multi-symbol CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_series.parameters import PROVIDER_DATE


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the `<symbol>.csv` files under `path` as rows of the `bar_files` table.

    The file modification time is used as `fetched_at`. Each file holds one symbol's daily bars, so
    it is small enough to fit in a single row.
    """
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    # File names are percent-encoded. Escape literal plus signs so they are not decoded as spaces.
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        f"regexp_replace({file_name_expr}, '[.]csv$', '') AS symbol",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def read_wide_download(spark: SparkSession, path: str) -> DataFrame:
    """Read a multi-symbol CSV file into a `Date` column and `<field>_<symbol>` string columns.

    The first header row holds the fields and the second the symbols. Rows with no date are dropped.
    """
    raw_df = spark.read.csv(path)
    fields, symbols = raw_df.take(2)
    column_names = (
        f"{field}_{symbol or ''}" for field, symbol in zip(fields[1:], symbols[1:])
    )
    wide_df = raw_df.toDF(PROVIDER_DATE, *column_names)
    parsed_df = wide_df.withColumn(
        PROVIDER_DATE, F.expr(f"try_cast(left({PROVIDER_DATE}, 10) AS DATE)")
    )
    return parsed_df.dropna(subset=PROVIDER_DATE)
