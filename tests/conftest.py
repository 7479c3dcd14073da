from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # The session's checkpoint folder is used as scratch space; when none is
    # configured, a local-mode session gets a fresh temporary one.
    session = build_session(
        "local[4]", app_name="ledgerflow-tests", shuffle_partitions=8, conf={"spark.ui.enabled": "false"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workdir() -> str:
    return tempfile.mkdtemp(prefix="ledgerflow-test-")
