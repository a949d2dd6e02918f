import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd(spark):
    return make_documents_df(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def empty(spark):
    return make_documents_df(spark, [])
