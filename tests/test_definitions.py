"""Every exact query matches its SQL definition, without cross joins or row-at-a-time Python UDFs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.definitions import all_queries, get_sql_definition
from playmart.sources.scratch import scratch_scope
from tests.support import assert_same_table, get_executed_plan, run_sql

EXACT_QUERIES = {
    name: query for name, query in all_queries().items() if get_sql_definition(query)
}
# Queries that use a different plan when the catalog is too large to broadcast.
SALTED_JOIN_QUERIES = [
    "fact_songplays",
    "top_songs",
    "daily_load_reconciliation",
    "stream_songplays",
]


def check(spark, name: str, data_dir: str) -> int:
    expected = run_sql(data_dir, get_sql_definition(EXACT_QUERIES[name]))
    with scratch_scope(spark):
        result = EXACT_QUERIES[name](spark, data_dir)
        assert_same_table(result.toArrow(), expected)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_executed_plan(result)
    )
    return expected.num_rows


@pytest.fixture(scope="class", params=["medium_dir", "awkward_dir"])
def checks(spark, request):
    """Yield futures checking each selected query on one dataset. Small queries finish sooner in parallel."""
    data_dir = request.getfixturevalue(request.param)
    tests = (test for test in request.session.items if "checks" in test.fixturenames)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check, spark, name, data_dir) for name in query_names}
        pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_query_matches_sql_definition(self, checks, name):
        assert checks[name].result() > 0
