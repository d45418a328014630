"""Shared fixtures: one local Spark session and the sample data folders.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) and the odd
sample comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from catchflow.session import build_session, shared_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="catchflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    shared_folder(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
