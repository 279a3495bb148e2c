"""Fixtures for the directory and document rows of the smallest sample corpus."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(sample_lakes: Path) -> str:
    return str(sample_lakes / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
