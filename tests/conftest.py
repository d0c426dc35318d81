"""Shared fixtures: a local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from support import data_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerfold-test-")
    session = (SparkSession.builder.master("local[8]")
               .appName("ledgerfold-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


