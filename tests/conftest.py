"""Shared fixtures: one local Spark session and the test table folders."""

import os
import shutil
import tempfile

import pytest

from mentiongraph.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mentiongraph-tests-")
    session = build_session("local[4]", app_name="mentiongraph-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.checkpoint.dir": os.path.join(scratch, "shared")})
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path
