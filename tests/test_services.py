"""Tests for the service aggregates used to diff a delivery against the graph. All names are fictional."""

from routegraph.operators.services import service_differences, aggregate_services
from tests.support.tables import assert_rows, make_graph, table


def test_service_with_multiple_equipment_types_aggregates_to_one_row_in_one_shuffle(
    spark,
):
    graph = make_graph(
        spark,
        [(1, "Alder"), (2, "Birch")],
        [(1, 7, 1, 2, "J1;J0"), (2, 7, 1, 2)],
        [(7, "Ace")],
    )
    equipment = ["J3;J2", " J1 ;", "J3;J2", None, "J4"]
    records = [
        (n, "Ace", None, "Alder", None, None, "Birch", None, None, types)
        for n, types in enumerate(equipment)
    ]
    aggregates = aggregate_services(graph, table(spark, "route_records", records))
    differences = service_differences(aggregates)
    assert (
        differences._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning(airline_name")
        == 1
    )
    assert aggregates.count() == 1
    assert_rows(
        differences, [("Ace", "Alder", "Birch", "changed", 2, 5, "J2;J3;J4", "J0")]
    )
