"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from skyweave import build_session
from skyweave.operators import boxes, grid


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny stages, where the optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseTransparentHugePages"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(params=["sparse", "crowded"])
def crowding(request, monkeypatch):
    """Run a test with default thresholds, then with lower ones so a few dozen rows trigger dense-region handling."""
    if request.param == "crowded":
        monkeypatch.setattr(grid, "CROWDED_ROWS", 20)
        monkeypatch.setattr(boxes, "POINTS_PER_BOX", 4)
        monkeypatch.setattr(boxes, "BOXES_PER_PARENT", 4)
    return request.param
