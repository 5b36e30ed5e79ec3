"""Test that every report and job with a DuckDB reference query matches its columns, types and rows.

Each comparison runs on sample tables, edge-case tables with large-data planner settings, and empty tables.
"""

from __future__ import annotations

import importlib
import importlib.util
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from procurelens.registry import discover_queries
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, get_executed_plan

CROSS_JOIN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin"
PYTHON_UDF_PATTERN = r"EvalPython"
UNPARTITIONED_WINDOW_PATTERN = r"Window \[.*\n.*Sort .*\n(.*(QueryStage|ShuffleRead).*\n)*.*Exchange SinglePartition"


def _find_reference_sql(name, query):
    module = f"{query.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), f"{name.upper()}_SQL", None
    )


QUERIES = discover_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := _find_reference_sql(name, query))
}


def _assert_query_matches_sql(spark, name, data_dir, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    # Load jobs create catalog tables, so isolate each concurrent comparison in its own database.
    database = f"test_{uuid.uuid4().hex}"
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    result_df = QUERIES[name](session, data_dir)
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL[name])
    assert not re.search(
        "|".join(
            [CROSS_JOIN_PATTERN, PYTHON_UDF_PATTERN, UNPARTITIONED_WINDOW_PATTERN]
        ),
        get_executed_plan(result_df),
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query on this little data leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_agrees_with_sql"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            _assert_query_matches_sql,
            spark,
            case["name"],
            request.getfixturevalue(f"{case['tables']}_dir"),
            LARGE_DATA_SETTINGS if case["tables"] == "awkward" else {},
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_agrees_with_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_plan_patterns_detect_unpartitioned_windows_and_cross_joins(spark):
    df = spark.range(10, numPartitions=2)
    assert re.search(
        UNPARTITIONED_WINDOW_PATTERN,
        get_executed_plan(df.selectExpr("rank() OVER (ORDER BY id)")),
    )
    assert re.search(CROSS_JOIN_PATTERN, get_executed_plan(df.join(df.toDF("other"))))
