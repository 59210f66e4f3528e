"""The smallest corpus."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
