"""Tests for function serialization, concurrent jobs and Spark session cleanup."""

import subprocess
import sys
import threading

import pytest
from pyspark import cloudpickle

from market_series.execution import cached, run_concurrently
from market_series.functions import recurrence, regression
from market_series.session import changed_settings


def test_arrow_functions_deserialize_without_package_installed():
    pickled_functions = cloudpickle.dumps(
        [recurrence.future_bars, regression.summarise_runs]
    )
    script = "import pickle, sys; sys.modules['market_series'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled_functions, check=True)


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail_write():
        failure_event.set()
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(
            spark,
            fail_write,
            lambda: failure_event.wait() and results.append(spark.range(5).count()),
        )
    assert results == [5]


def test_context_managers_unpersist_and_restore_config_on_error(spark):
    df = spark.range(5)
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    with pytest.raises(OSError), cached(df), changed_settings(spark, {config_key: "3"}):
        raise OSError
    assert not df.is_cached
    assert spark.conf.get(config_key) == original_value
