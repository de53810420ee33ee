"""Shared dataset fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def largest_dir() -> str:
    """Return the path to a provided corpus with enough labels to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
