"""Shared fixtures for the Spark session and sample snapshots."""

import os
from pathlib import Path

import pytest

from lotbook.operators.skew import MAX_BROADCAST_BYTES, MIN_BLOCK_ROWS
from lotbook.session import build_session

# Tests are too short to benefit from the optimising JIT compiler.
JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a DST time zone, since no result may depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshot() -> str:
    """Return the path to a sample snapshot with about 34,000 ledger rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    originals = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(originals.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_blocks(settings):
    """Force histories into small blocks that can span Arrow batches, and disable broadcasts."""
    settings(
        {
            MIN_BLOCK_ROWS: "3",
            MAX_BROADCAST_BYTES: "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


@pytest.fixture(params=["whole", "split"])
def any_blocks(request) -> bool:
    """Run a test with and without splitting histories into blocks. Return True when split."""
    if request.param == "split":
        request.getfixturevalue("tiny_blocks")
    return request.param == "split"
