"""Shared fixtures for the Spark session and test snapshot directories."""

import os
from pathlib import Path

import pytest

from larder.session import build_session
from tests.awkward import write_edge_case_snapshot
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "larder-tests",
        {
            "spark.master": "local[*]",
            # The tables are tiny, and a small heap warms up much faster.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    """Return the path of the snapshot used by most tests (a few thousand recipes)."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write a small edge-case snapshot with nulls, ties, duplicates, orphan rows and malformed text."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Write a snapshot with empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    """Parametrize a test over the sample, edge-case and empty snapshots."""
    return request.getfixturevalue(request.param)
