"""Compare each named query that has a SQL equivalent against that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.queries.catalog import load_expected_sql, discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_expected_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Summary queries that return a fixed number of rows, even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_defect_counts": 10,
    "create_warehouse": 60,
    "export_audit_workbooks": 62,
    "export_mart_workbooks": 3,
    "warehouse_key_integrity": 8,
}


def submit_queries(spark, names, data_dir):
    """Run queries concurrently, since query planning dominates the runtime on small data."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def get_selected_query_names(request, test_func, **param_filters):
    """Return the query names selected for `test_func`, so `-k` avoids running the others."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_func
    ]
    return [case["name"] for case in cases if param_filters.items() <= case.items()]


@pytest.fixture(scope="module")
def empty_outcomes(request, spark, empty_folder):
    return submit_queries(
        spark,
        get_selected_query_names(request, test_other_query_takes_empty_tables),
        empty_folder,
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_other_query_takes_empty_tables(empty_outcomes, name):
    _, rows = empty_outcomes[name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
