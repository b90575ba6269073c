"""Export forecasts as downloadable UTF-8 CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from market_series.execution import cached, run_concurrently
from market_series.operators.partitioning import distribute, get_shuffle_partitions
from market_series.session import changed_settings
from market_series.sources.outputs import Outputs

# Maps forecast columns to their CSV header names.
CSV_HEADERS = {
    "date": "Date",
    "predicted_close": "Predicted_Close",
    "bb_upper": "BB_Upper",
    "bb_lower": "BB_Lower",
    "rsi": "RSI",
}
FORECAST_DATASET = "forecast_csv"
SYMBOLS_DATASET = "forecast_csv_symbols"

# Partition names combine a sanitized symbol prefix, for readability, and a hash of the full symbol.
_PARTITION_NAME_SQL = """concat_ws(
    '_', regexp_replace(left(symbol, 32), '[^A-Za-z0-9.-]', '-'), left(sha2(symbol, 256), 32),
    'forecast')"""
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "partitionOverwriteMode": "static",
}


def write_per_symbol(forecast_df: DataFrame, outputs: Outputs) -> None:
    """Write one file per symbol, in date order, to `forecast_csv/name=<name>`.

    Partition names have a bounded length. `forecast_csv_symbols` maps them to the original symbols.
    """
    export_df = distribute(forecast_df).selectExpr(
        "symbol", f"{_PARTITION_NAME_SQL} AS name", *_header_aliases(forecast_df)
    )
    with cached(export_df):
        sorted_df = export_df.drop("symbol").sortWithinPartitions(
            "name", CSV_HEADERS["date"]
        )
        writer = sorted_df.write.partitionBy("name").options(**_CSV_OPTIONS)
        run_concurrently(
            forecast_df.sparkSession,
            lambda: writer.csv(outputs.claim(FORECAST_DATASET), mode="overwrite"),
            lambda: outputs.save(
                SYMBOLS_DATASET, export_df.select("name", "symbol").distinct()
            ),
        )


def read_per_symbol(
    spark: SparkSession, outputs: Outputs, columns: Sequence[str] = tuple(CSV_HEADERS)
) -> DataFrame:
    """Read a forecast written by `write_per_symbol`. `columns` must match the exported columns."""
    fields = (
        f"{CSV_HEADERS[c]} {'date' if c == 'date' else 'double'}" for c in columns
    )
    reader = spark.read.schema(f"{', '.join(fields)}, name string").options(
        **_CSV_OPTIONS
    )
    # Cap listing parallelism, or Spark would start a task per directory just to list a single file.
    with changed_settings(
        spark, {_LISTING_PARALLELISM_SETTING: str(get_shuffle_partitions(spark))}
    ):
        csv_df = reader.csv(
            outputs.path(FORECAST_DATASET), mode="FAILFAST", enforceSchema=False
        )
    symbols_df = spark.read.schema("name string, symbol string").parquet(
        outputs.path(SYMBOLS_DATASET)
    )
    alias_exprs = (f"{CSV_HEADERS[name]} AS {name}" for name in columns)
    return csv_df.join(symbols_df, "name").selectExpr("symbol", *alias_exprs)


def write_keyed(forecast_df: DataFrame, outputs: Outputs, keys: Sequence[str]) -> None:
    """Write multiple forecasts per file, with `keys` as leading columns, sorted by key and date."""
    export_df = forecast_df.selectExpr(*keys, *_header_aliases(forecast_df))
    writer = export_df.sortWithinPartitions(*keys, CSV_HEADERS["date"]).write
    writer.options(**_CSV_OPTIONS).csv(
        outputs.claim(FORECAST_DATASET), mode="overwrite"
    )


def _header_aliases(forecast_df: DataFrame) -> list[str]:
    return [
        f"{name} AS {CSV_HEADERS[name]}"
        for name in CSV_HEADERS
        if name in forecast_df.columns
    ]
