"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from taxaframe.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package too; make it importable for them.
    tests = os.path.join(REPO, "tests")
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in (REPO, tests, os.environ.get("PYTHONPATH", "")) if p)
    scratch = tempfile.mkdtemp(prefix="taxaframe-tests-")
    session = build_session(
        "taxaframe-tests", master="local[8]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="taxaframe-case-")
