import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample documents as a mapping from `doc_id` to text."""
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*table.to_pydict().values()))
