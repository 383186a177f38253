"""Tests that compare queries with their SQL specifications and run every query on empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pantrylens.cli import QUERIES
from pantrylens.specification import list_specified_queries
from tests.support import assert_matches_specification, collect_rows

SPECIFIED_QUERIES = list_specified_queries()

QUERY_DOCS = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", QUERY_DOCS, re.MULTILINE)
)

# Physical operators that compare all pairs of rows or serialize rows to Python workers.
SLOW_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# Matches a window that shuffles all rows into a single partition.
UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"- Window .*\n(.*- Sort .*\n)?.*- Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def outcomes(request, spark, messy, empty):
    """Yield a future for each selected test case, keyed by (query, tables).

    The checks run concurrently because small jobs spend most of their time in query planning.
    """
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "outcomes" in item.fixturenames
    ]
    sources = {"messy": messy, "shuffled": messy, "empty": empty}
    if any(tables == "sample" for _, tables in cases):
        sources["sample"] = str(request.getfixturevalue("data_dir") / "sf0.001")
    # Disable automatic broadcast joins so that small tables get the same plans as large ones.
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def check_query(query: str, tables: str) -> None:
        result = QUERIES[query](
            no_broadcast_spark if tables == "shuffled" else spark, sources[tables]
        )
        assert ", ".join(result.columns) == DOCUMENTED_COLUMNS[query]
        plan = result._jdf.queryExecution().executedPlan().toString()
        if query in SPECIFIED_QUERIES:
            assert_matches_specification(result, query, sources[tables])
        else:
            collect_rows(result)
        assert not [operator for operator in SLOW_PLAN_OPERATORS if operator in plan]
        assert not UNPARTITIONED_WINDOW_PATTERN.search(plan)

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["messy", "shuffled", "empty", "sample"])
@pytest.mark.parametrize("query", SPECIFIED_QUERIES)
def test_query_matches_sql_specification(outcomes, query, tables):
    outcomes[query, tables].result()


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", sorted(set(QUERIES) - set(SPECIFIED_QUERIES)))
def test_query_without_specification_runs_on_empty_tables(outcomes, query, tables):
    outcomes[query, tables].result()


def test_specifications_and_docs_are_consistent_with_registered_queries():
    assert set(SPECIFIED_QUERIES) <= set(QUERIES) == set(DOCUMENTED_COLUMNS)
