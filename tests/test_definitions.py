"""Tests that every deterministic query matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymart.catalog import get_named_queries
from tallymart.definitions import get_sql_definition
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_sql_definition(query)
}

# Physical operators that collect all rows into one task, compare every pair of rows or run Python code.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "CollectLimit",
    "Python",
    "InPandas",
)


def check(spark, name, folder):
    result_df = QUERIES_WITH_SQL[name](spark, folder)
    assert_matches_sql(result_df, get_sql_definition(QUERIES_WITH_SQL[name]), folder)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module", params=["sample_tables", "awkward_tables"])
def checks(request, spark):
    """Yield a future per selected query. Checks run concurrently because one small query leaves most cores idle."""
    folder = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check, spark, name, folder)
            for name in QUERIES_WITH_SQL
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(checks, name):
    checks[name].result()
