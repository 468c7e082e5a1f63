"""Check each catalog query against its reference SQL on typical, edge-case and empty tables."""

import inspect

import pytest

from millwright.queries.__main__ import main
from millwright.queries.catalog import all_queries
from tests.compare import assert_matches_sql

ORDERED_QUERIES = {
    "top_vibration_machines",
    "machines_gone_quiet",
    "machines_with_open_high_orders",
}
REFERENCE_SQL = {
    query: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in all_queries().items()
}
QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=query.__name__)
    for query, sql in REFERENCE_SQL.items()
    if sql
]
QUERIES_WITHOUT_SQL = [query for query, sql in REFERENCE_SQL.items() if not sql]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_matches_sql_on_typical_tables(spark, small_snapshot, query, statement):
    assert_matches_sql(
        query(spark, small_snapshot),
        small_snapshot,
        statement,
        ordered=query.__name__ in ORDERED_QUERIES,
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_large_scale_code_paths(
    spark, awkward_snapshot, query, statement
):
    assert_matches_sql(
        query(spark, awkward_snapshot),
        awkward_snapshot,
        statement,
        ordered=query.__name__ in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_snapshot, query, statement):
    assert_matches_sql(query(spark, empty_snapshot), empty_snapshot, statement)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_estimates_from_empty_tables_are_empty(spark, empty_snapshot, query):
    assert query(spark, empty_snapshot).collect() == []


def test_cli_runs_query_by_name(spark, small_snapshot, tmp_path):
    main(["top_vibration_machines", small_snapshot, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5
