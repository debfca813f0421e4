"""Check that every query with a reference SQL statement returns the same result as that statement."""

import inspect

import pytest

from routegraph.queries import catalog
from tests.support.tables import assert_rows, run_sql

ORDERED_QUERIES = {
    "active_carriers",
    "betweenness",
    "busiest_pairs",
    "competing_carriers",
    "equipment_diversity",
    "pagerank",
    "route_scope_counts",
    "schema_profile",
    "top_hubs",
    "top_k",
}
QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.all_queries().items()
    if catalog.get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_query_matches_reference_sql(answer, data_dirs, tables, name):
    columns, expected = run_sql(
        data_dirs[tables], catalog.get_reference_sql(QUERIES_WITH_SQL[name])
    )
    result = answer(QUERIES_WITH_SQL[name], tables)
    assert result.columns == columns
    assert_rows(result, expected, ordered=name in ORDERED_QUERIES)


@pytest.mark.parametrize(
    ("name", "column"), [("audit_conflicts", "name"), ("filter_by_values", "country")]
)
def test_partially_sorted_queries_use_code_point_order(answer, name, column):
    values = [row[column] for row in answer(QUERIES_WITH_SQL[name], "odd").collect()]
    assert len(set(values)) > 1
    assert values == sorted(values)


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in catalog.all_queries().values())
