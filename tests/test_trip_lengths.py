"""What the searches for the fewest flights keep."""

from routegraph.algorithms import trip_lengths
from routegraph.core.reshaping import create_literal_table
from tests.support.tables import assert_rows


def test_search_does_not_materialize_final_frontier(spark, monkeypatch):
    original_stage = trip_lengths.stage
    visited_counts = []

    def stage_spy(df, **metrics):
        staged = original_stage(df, **metrics)
        if "met" in df.columns:
            visited_counts.append(staged.count)
        return staged

    monkeypatch.setattr(trip_lengths, "stage", stage_spy)
    monkeypatch.setattr(trip_lengths, "N_HUBS", 1)
    hub_arcs = [arc for spoke in range(1, 300) for arc in ((0, spoke), (spoke, 0))]
    endpoint_arcs = [
        *((1, dst) for dst in range(10, 60)),
        *((src, 2) for src in range(100, 160)),
    ]
    arcs = create_literal_table(
        spark, hub_arcs + endpoint_arcs, "src bigint, dst bigint"
    )
    pairs = create_literal_table(
        spark, [(1, 2), (1, 10)], "origin bigint, destination bigint"
    )
    assert_rows(trip_lengths.fewest_hops(arcs, pairs), [(1, 2, 2), (1, 10, 1)])
    assert max(visited_counts) == 4


def test_adjacency_input_has_no_redundant_aggregation(spark, monkeypatch):
    original_adjacency = trip_lengths.adjacency
    plans = []

    def adjacency_spy(arcs):
        plans.append(arcs._jdf.queryExecution().optimizedPlan().toString())
        return original_adjacency(arcs)

    monkeypatch.setattr(trip_lengths, "adjacency", adjacency_spy)
    dirty_arcs = [(1, 2), (1, 2), (2, 3), (4, 4), (3, None), (None, 1)]
    arcs = create_literal_table(spark, dirty_arcs, "src bigint, dst bigint")
    pairs = create_literal_table(
        spark, [(1, 3), (3, 1), (4, 1)], "origin bigint, destination bigint"
    )
    assert_rows(
        trip_lengths.fewest_hops(arcs, pairs), [(1, 3, 2), (3, 1, None), (4, 1, None)]
    )
    assert len(plans) == 1 and "Aggregate" not in plans[0]
