"""Test that every query matches its reference SQL, where defined, and handles empty tables."""

import inspect

import pytest

from lanewatch.queries.catalog import get_all_queries
from tests.compare import assert_same_rows, run_sql
from tests.conftest import parametrize_queries

QUERIES = get_all_queries().values()
SUMMARY_ROW_COUNTS = {
    "nested_anomaly_report": 1,
    "stream_kpi_overview": 1,
    "metric_exposition": 6,
}


def sql_of(query) -> str | None:
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


@parametrize_queries(*filter(sql_of, QUERIES))
def test_query_matches_reference_sql(query, data_dir, result, plan):
    expected = run_sql(data_dir, sql_of(query))
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@parametrize_queries(*QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(query, data_dir, result):
    if sql_of(query):
        assert_same_rows(result, run_sql(data_dir, sql_of(query)))
    else:
        assert result.num_rows == SUMMARY_ROW_COUNTS.get(query.__name__, 0)
