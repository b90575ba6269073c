"""Ingestion of price provider downloads."""

from pyspark.sql import DataFrame, SparkSession

from market_series.execution import cached, run_concurrently
from market_series.operators import downloads, ticks, versions
from market_series.operators.partitioning import ensure_min_parallelism
from market_series.parameters import BAR_VALUE_COLUMNS
from market_series.sources import schemas
from market_series.sources.csv_downloads import read_downloads, read_wide_download
from market_series.sources.keyed_table import BY_DATE
from market_series.sources.market import Market
from market_series.sources.outputs import Outputs

LOADED_BARS_SCHEMA = (
    f"{schemas.BARS}, fetched_at timestamp, file_id bigint, line_no int"
)
REJECTED_LINES_SCHEMA = (
    "file_id bigint, line_no int, symbol string, reason string, line_text string"
)


def load_bar_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "table",
) -> DataFrame:
    """Load downloaded CSV files into a typed bar table and quarantine invalid input.

    `source` is 'table' to read `bar_files`, or 'files' to read `<symbol>.csv` files in `data_dir`.
    Upserts into `loaded_bars`, keeping the latest download per symbol and date, and into
    `rejected_lines`. Loads are idempotent, and older downloads never overwrite newer ones.
    """
    if source == "table":
        files = Market(spark, data_dir).table("bar_files")
    elif source == "files":
        files = read_downloads(spark, str(data_dir))
    else:
        raise ValueError(f"source must be table or files, not {source!r}")
    outputs = Outputs(spark, output_dir)
    table = outputs.table("loaded_bars", LOADED_BARS_SCHEMA, versions.BAR_KEY, BY_DATE)
    quarantine = outputs.table(
        "rejected_lines", REJECTED_LINES_SCHEMA, ["file_id", "line_no"]
    )
    with cached(_parse(files)) as parsed:
        accepted_lines = downloads.get_accepted_lines(parsed)
        latest_versions = versions.get_latest_versions(
            accepted_lines, downloads.LINEAGE_COLUMNS
        )
        existing_bars = table.read_near(accepted_lines)
        run_concurrently(
            spark,
            lambda: table.upsert(
                versions.filter_newer_versions(
                    latest_versions, existing_bars, downloads.LINEAGE_COLUMNS
                )
            ),
            lambda: quarantine.upsert(downloads.get_rejected_lines(parsed)),
        )
    return table.read().select("symbol", "date", *BAR_VALUE_COLUMNS, "file_id")


def rejected_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded files and lines that fail validation, with the rejection reason."""
    return downloads.get_rejected_lines(
        _parse(Market(spark, data_dir).table("bar_files"))
    )


def flatten_wide_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot multi-symbol downloads into one bar per download, symbol and date."""
    return downloads.unpivot_wide_rows(Market(spark, data_dir).table("wide_bars"))


def load_wide_download(spark: SparkSession, data_dir: str, file: str) -> DataFrame:
    """Read bars from a wide CSV `file` with two header rows: fields and symbols."""
    return downloads.unpivot_wide_columns(
        read_wide_download(spark, f"{data_dir}/{file}")
    )


def consolidate_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all bar sources into one history and report discrepancies between them.

    Source precedence is updated bars, then downloads, then ticks. Writes `rejected_lines`,
    `rejected_updates` and `daily_bars.parquet`, so `output_dir` can be used as the `data_dir` of
    the bar jobs.
    """
    market = Market(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    updates = market.table("bar_updates")
    unpivoted_bars = downloads.unpivot_wide_rows(market.table("wide_bars")).filter(
        "close IS NOT NULL"
    )
    with cached(_parse(market.table("bar_files"))) as parsed:
        bars = versions.consolidate_sources(
            history=versions.merge_bars(market.table("daily_bars"), updates),
            file=versions.get_latest_versions(
                downloads.get_accepted_lines(parsed), downloads.LINEAGE_COLUMNS
            ),
            wide=versions.get_latest_versions(unpivoted_bars, ["download_id"]),
            ticks=ticks.daily_bars(market.table("ticks")),
        )
        saved_bars, *_ = run_concurrently(
            spark,
            lambda: outputs.save("daily_bars.parquet", bars),
            lambda: outputs.save(
                "rejected_lines", downloads.get_rejected_lines(parsed)
            ),
            lambda: outputs.save(
                "rejected_updates", versions.get_rejected_updates(updates)
            ),
        )
    return saved_bars


def _parse(files: DataFrame) -> DataFrame:
    return downloads.parse_files(ensure_min_parallelism(files, "file_id"))
