from __future__ import annotations

import os
from pathlib import Path

import pytest

from lotline.session import start_session
from lotline.sources.protected import PASSPHRASE_ENV_VAR
from tests.support.city import make_edge_case_city, write_tables
from tests.support.deliveries import PASSPHRASE, make_edge_case_landed_files
from tests.support.settings import changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test data is tiny, so more tasks and file listing jobs would only add overhead.
        "spark.default.parallelism": "2",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Prevent Python workers from importing the library from the working directory, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = start_session("lotline tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def passphrase_in_environment():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(PASSPHRASE_ENV_VAR, PASSPHRASE)
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    """Write the tables and landed files of a small city dataset full of edge cases, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        {**make_edge_case_city(), "landed_files": make_edge_case_landed_files(spark)},
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so small data is processed like large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, settings):
        yield
