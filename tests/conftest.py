"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path[:0] = [os.path.dirname(os.path.abspath(__file__)), os.path.dirname(os.path.dirname(os.path.abspath(__file__)))]

from dealcast.session import local_session
from dealcast_compare import sf_dir


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(8, ck)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return sf_dir("odd")
