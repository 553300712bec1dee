"""Compare catalog queries with their reference SQL on realistic, edge-case and empty tables; smoke-test the rest."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beatledger.plans import catalog
from tests.comparing import assert_same_table, connect_duckdb

QUERIES = catalog.get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if catalog.has_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, since query planning dominates runtime on tables this small."""

    def run_query(name, tables):
        return QUERIES[name](spark.newSession(), data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, data_dirs, name, tables):
    expected = (
        connect_duckdb(data_dirs[tables])
        .sql(catalog.build_duckdb_sql(QUERIES[name]))
        .to_arrow_table()
    )
    assert expected.num_rows or tables == "empty"
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_tables(results, name, tables):
    result = results[name, tables].result()
    assert tables != "empty" or result.num_rows == 0
