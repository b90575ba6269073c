"""Recommended Spark session settings. The library works without them, but more slowly."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Each window frame generates its own classes, so a job overflows the default codegen cache of
    # 100 entries. A streaming query would then recompile and warm them up for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with `SETTINGS`, which cannot be changed once a session has started."""
    return SparkSession.builder.config(map=SETTINGS)


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
