"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from pathlib import Path

import pytest

import smeltery
from smeltery.queries import PACKAGES, all_queries, get_sql_definition
from smeltery.session import BackgroundExecutor
from tests.support import (
    AT_SCALE_SETTINGS,
    assert_matches_definition,
    get_executed_plan,
)

QUERIES_WITH_SQL = [
    query for query in all_queries().values() if get_sql_definition(query)
]
QUERIES_WITHOUT_SQL = [
    query for query in all_queries().values() if query not in QUERIES_WITH_SQL
]


@pytest.fixture(scope="module")
def checks(request, spark, test_data, messy_extract, empty_extract):
    """Run the selected comparisons concurrently, since each one uses only a single core."""
    data_dirs = {
        "usual": str(test_data / "sf0.001"),
        "messy": messy_extract,
        "empty": empty_extract,
    }

    def check_query(query, dataset):
        session = spark.newSession()
        if dataset == "messy":
            for name, value in AT_SCALE_SETTINGS.items():
                session.conf.set(name, value)
        result_df = query(session, data_dirs[dataset])
        assert_matches_definition(result_df, query, data_dirs[dataset])
        return get_executed_plan(result_df)

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_its_definition
    ]
    with BackgroundExecutor(spark, threads=6) as executor:
        yield {case: executor.start(check_query, *case) for case in selected_cases}
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["usual", "messy", "empty"])
def test_query_matches_its_definition(checks, query, tables):
    plan = checks[query, tables].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(
    spark, empty_extract, query
):
    assert query(spark, empty_extract).collect() == []


def test_every_sql_file_belongs_to_a_query():
    root = Path(smeltery.__file__).parent
    files = (
        file for package in PACKAGES for file in (root / package).glob("sql/*.sql")
    )
    assert sorted(file.stem for file in files) == sorted(
        query.__name__ for query in QUERIES_WITH_SQL
    )
