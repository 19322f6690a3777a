"""Shared fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest

from balancete import storage
from balancete.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler; its overhead outweighs the gain on thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.codegen.cache.maxEntries": 2000,
            "spark.ui.showConsoleProgress": False,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the code paths used for inputs too large for a single task."""
    monkeypatch.setattr(storage, "TASK_BYTES", -1)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return _get_sample_dir("sf0.1")
