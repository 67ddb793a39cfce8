"""Compare each named query with its reference SQL, run on an independent engine."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillflow.plans.catalog import discover_queries, sql_statement

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql_statement(name)]

# These queries sum floating-point values, so their last digits depend on summation order.
QUERIES_WITH_FLOAT_TOLERANCE = {
    "balance_product_weights",
    "price_response",
    "product_mix_drift",
    "smoothed_hourly_sales",
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the results the selected tests need, keyed by query name and dataset fixture.

    A query over tiny tables leaves most cores idle, so several run concurrently, each in its own session.
    """

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    result_keys = (
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(
                run_query, name, request.getfixturevalue(tables)
            )
            for name, tables in dict.fromkeys(result_keys)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(results, request, name, tables):
    expected = run_sql(sql_statement(name), request.getfixturevalue(tables))
    actual = results[name, tables].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(
        collect_sorted_rows(actual),
        collect_sorted_rows(expected),
        1e-9 if name in QUERIES_WITH_FLOAT_TOLERANCE else 0.0,
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_input(results, name, tables):
    rows = collect_sorted_rows(results[name, tables].result())
    if name == "watermark_sweep":
        assert [row[1:] for row in rows] == [(0, 0, 0.0, 0)] * 7
    else:
        assert rows == []


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_returns_documented_columns(results, request, name, tables):
    docs = (request.config.rootpath / "docs" / "queries.md").read_text()
    columns = ", ".join(results[name, tables].result().schema.names)
    assert re.search(rf"^\| `{name}` \| .+ \| {columns} \|$", docs, re.MULTILINE)


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
