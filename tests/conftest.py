"""Shared fixtures: one local Spark session and the table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadlens.session import build_session


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    extra = {"spark.ui.showConsoleProgress": "false"}
    session = build_session("local[4]", app_name="roadlens-tests", shuffle_partitions=8,
                            driver_memory="6g", extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        # Only where the environment names no shared checkpoint folder.
        scratch = tempfile.mkdtemp(prefix="roadlens-tests-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return str(data_dir() / "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
