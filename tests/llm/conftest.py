"""Sample documents as Python rows."""

import pytest


@pytest.fixture(scope="session")
def sample_docs(spark, odd_dir):
    """(doc_id, text) of a sample with null and repeated texts."""
    return [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
