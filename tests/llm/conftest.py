import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(request, data_root):
    """Return the path to the sample tables directory."""
    return str(data_root / (request.config.getoption("--tables", None) or "sf0.01"))


@pytest.fixture(scope="session")
def texts(corpus):
    """Return the sample documents as (doc_id, text) pairs."""
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
