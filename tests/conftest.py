"""Shared fixtures: a local Spark session and input data directories."""

from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tallymill.session import SESSION_SETTINGS
from tallymill.settings import configured
from tests.support import LARGE_DATA_CONF, get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Fail on implicit cross joins in any plan, including those of intermediate tables.
        .config("spark.sql.crossJoin.enabled", False)
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "1m")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return a directory of generated data for every table, with realistic data quality issues."""
    return get_sample_dir("sf0.01")


@pytest.fixture
def tables(tmp_path):
    """Provide a writer that appends a file per ``name=rows`` table and returns the data directory."""
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force small inputs through the code paths for large, skewed tables."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request, spark) -> Iterator[None]:
    """Run the test twice: with the default thresholds and with the large-data code paths forced."""
    with configured(spark, LARGE_DATA_CONF if request.param == "huge" else {}):
        yield
