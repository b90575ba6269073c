import pytest

from market_series.session import changed_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
