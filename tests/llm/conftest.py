"""Fixtures that load the sample tables as plain Python values."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_tables):
    rows = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
