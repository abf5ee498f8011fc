import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_dirty_docs_df


@pytest.fixture
def odd_docs(spark):
    return create_dirty_docs_df(spark, EDGE_CASE_TEXTS)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_documents")
    documents = pa.table(
        {"doc_id": list(EDGE_CASE_TEXTS), "text": list(EDGE_CASE_TEXTS.values())}
    )
    pq.write_table(documents, data_dir / "documents.parquet")
    return str(data_dir)
