"""Fixtures for the shared Spark session and for forcing the query plans used on large data."""

from __future__ import annotations

import pytest

from shelfrank.session import build_session, session_settings
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.log.level": "ERROR",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable broadcasting and treat every repeated key as a hot key."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request, spark):
    """Run a test with both the default and the large-data query plans."""
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large" else {}
    ):
        yield


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)
