"""Shared Spark session and test fixtures."""

import pytest

from rxmart.session import build_session
from rxmart.sources.database import Database
from tests.odd_extract import write_empty_extract, write_edge_case_extract
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rxmart-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset so jobs that depend on the session time zone fail their tests.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database(spark):
    return Database.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_path(request):
    """Run a test on both the default and the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return request.param


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_extract(tmp_path_factory.mktemp("empty"))
