import os
from functools import partial
from pathlib import Path

import pytest

from market_series.operators.skew import MIN_HOT_ROWS_SETTING
from market_series.session import changed_settings, session_builder
from tests.support import awkward_market, tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write(
        tmp_path_factory.mktemp("awkward"), **awkward_market.build_tables()
    )


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides session settings."""
    return partial(changed_settings, spark)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    writer_cls = type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def capture_plan_and_write(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def low_skew_threshold(settings):
    """Lower the hot key threshold so that small test inputs trigger skew handling."""
    with settings({MIN_HOT_ROWS_SETTING: "2"}):
        yield
