"""Shared corpus fixtures for end-to-end query tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(samples_root):
    """Directory of a 1,000-document corpus with its labels, benchmark, pages and embeddings."""
    return str(samples_root / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus_dir):
    """The corpus documents as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
