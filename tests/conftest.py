"""Shared fixtures: one local Spark session, scratch folders, and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidymart.session import build_session


@pytest.fixture(scope="session")
def scratch_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch_root):
    session = build_session("local[4]", "tidymart-tests", shuffle_partitions=4,
                            conf={"spark.sql.warehouse.dir": f"{scratch_root}/warehouse"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch_root}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(tables_root) -> str:
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(tables_root) -> str:
    return f"{tables_root}/sf0.01"


@pytest.fixture()
def scratch(scratch_root) -> str:
    return tempfile.mkdtemp(prefix="case-", dir=scratch_root)
