"""Compare the named queries with their reference SQL, run independently in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text
from tests.support import make_arrow_table, collect_sorted_rows
from tillflow.llm.corpus import CORPUS_TABLES
from tillflow.llm.queries import QUERIES, sql_statement

QUERIES_WITH_SQL = [query for query in QUERIES if sql_statement(query.__name__)]


def write_corpus(folder: Path, **rows_by_table) -> str:
    for table in CORPUS_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            table.path(str(folder)),
        )
    return str(folder)


@pytest.fixture
def odd_corpus(tmp_path) -> str:
    leaked_text = generate_text(14, "leak")
    texts = [
        None,
        "",
        "\n",
        leaked_text.upper(),
        f"Éa\n {leaked_text}\r\n{leaked_text}",
        "short item!",
        "😀" * 10,
        "😀" * 10,
    ]
    htmls = [None, "", "é" * 500, "é" * 500, "é" * 500, "x" * 999, "x" * 999]
    return write_corpus(
        tmp_path,
        documents=[(n, text, None, None, None) for n, text in enumerate(texts, -2)],
        pages=[(n, None, html) for n, html in enumerate(htmls, 7)],
        benchmark=[
            (9, leaked_text),
            (10, leaked_text),
            (11, "Short, item"),
            (12, None),
        ],
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "sample_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        expected = connection.sql(sql_statement(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert collect_sorted_rows(query(spark, write_corpus(tmp_path))) == []
