"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from formsight.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("checkpoints"))
    session = local_session(cores="4", shuffle_partitions=8, checkpoint_dir=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
