"""Shared fixtures: one local session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1; it has
no default, so a run without it fails loudly instead of reading elsewhere.
"""

from __future__ import annotations

import os

import pytest

from tidewire.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/sf0.01"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]", app="tidewire-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
               })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
