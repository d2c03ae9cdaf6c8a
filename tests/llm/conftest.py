import os

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from viewmart.llm.corpus import configure_local_worker_path
from viewmart.sources.datasets import table_path


@pytest.fixture(scope="session")
def spark(spark):
    configure_local_worker_path(spark)
    return spark


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_rows(corpus_dir):
    """The sample corpus as a list of (doc_id, text) tuples."""
    table = pq.read_table(table_path(corpus_dir, "documents"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
