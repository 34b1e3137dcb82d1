import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_documents, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return make_documents(spark, [])
