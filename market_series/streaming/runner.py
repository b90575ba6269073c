"""Helpers for running streaming queries with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from market_series.session import changed_settings
from market_series.sources.outputs import Outputs

# Spark's default timestamp type has no usable Parquet statistics, which prevents data skipping.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    By default, a job processes all available files and returns. If `every` is set, e.g. to
    '30 seconds', it runs at that interval until stopped. Micro-batches are limited by
    `files_per_batch` if set, otherwise by a byte limit that scales with the number of cores.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    outputs: Outputs,
    config: Pace,
) -> None:
    """Call `process_batch` on each micro-batch of `stream`, resuming from the job's checkpoint."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", outputs.path(f"checkpoints/{name}"))
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .trigger(**trigger)
    )
    with changed_settings(stream.sparkSession, _TIMESTAMP_PUSHDOWN_SETTINGS):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
