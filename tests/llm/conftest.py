import pytest

from tests.llm.support import table


@pytest.fixture
def docs(spark):
    """Return a factory that builds a multi-partition DataFrame from (doc_id, text) rows."""
    return lambda rows: table(spark, "doc_id bigint, text string", rows)


@pytest.fixture
def pages(spark):
    """Return a factory that builds a multi-partition DataFrame from (page_id, url, html) rows."""
    return lambda rows: table(spark, "page_id bigint, url string, html string", rows)
