"""Tests for model accuracy on held-out rows and the absence of label leakage."""

import re
from collections import defaultdict
from dataclasses import replace
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, lit, when

from routegraph.core.reshaping import create_literal_table
from routegraph.learning import airports, links, routes
from routegraph.learning.backoff import predict_with_backoff, median_label
from routegraph.queries import predictions
from routegraph.sources.tables import read_graph
from tests.support.brute_force import Network
from tests.support.tables import (
    assert_rows,
    make_graph,
    tables_from_edges,
    read_rows,
    collect_rows,
)


def read_valid_edges(folder):
    known_airports = Network.read(folder).airports
    return [
        route
        for route in read_rows(folder, "routes")
        if route[2] in known_airports and route[3] in known_airports
    ]


def durations(folder):
    return {
        route[0]: route[5] if route[5] and route[5] > 0 else None
        for route in read_valid_edges(folder)
    }


def main_types(folder):
    equipment_by_route = {
        route[0]: map(str.strip, (route[4] or "").split(";"))
        for route in read_valid_edges(folder)
    }
    return {
        key: next(filter(None, aircraft_types), None)
        for key, aircraft_types in equipment_by_route.items()
    }


def countries(folder):
    return {airport[0]: airport[3] for airport in read_rows(folder, "airports")}


def held_out_pairs(predictions_df, labels):
    """Assert that exactly the held-out and unlabelled rows are predicted; return (prediction, label) pairs."""
    rows = collect_rows(predictions_df)
    expected = [
        (key, key % 5 == 0) for key in labels if key % 5 == 0 or labels[key] is None
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(row[2] is not None for row in rows)
    return [
        (prediction, labels[key])
        for key, _, prediction in rows
        if labels[key] is not None
    ]


def test_duration_prediction_error_is_within_tolerance(spark, data_dirs):
    result = routes.predict_flight_duration(
        read_graph(spark, data_dirs["medium"]), col("route_id") % 5 == 0
    )
    errors = [
        abs(pred - label) / label
        for pred, label in held_out_pairs(result.rows, durations(data_dirs["medium"]))
    ]
    assert median(errors) < 0.08
    assert (result.score, result.n_tested) == (
        pytest.approx(median(errors), abs=0.001),
        len(errors),
    )
    assert_rows(
        spark.table("duration_error_report"),
        [("score", result.score), ("n_tested", len(errors))],
    )


def test_null_context_falls_back_to_global_prediction_without_join_skew(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (0, "a", 10),
        (1, "b", 20),
        (2, "b", 20),
        (3, "a", None),
        *((key, None, None) for key in range(4, 3000)),
    ]
    df = create_literal_table(
        spark, rows, "id bigint, kind string, label int"
    ).withColumn("held_out", lit(False))
    predictions_df = predict_with_backoff(
        df, ["id"], [["kind"], []], median_label
    ).select("id", "prediction")
    assert_rows(predictions_df, [(3, 10), *((key, 20) for key in range(4, 3000))])
    plan = predictions_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"Exchange hashpartitioning\(context.*\n.*Filter \(isnotnull\(context#\w+\) AND NOT",
        plan,
    )


@pytest.mark.parametrize(
    ("query", "labels", "least"),
    [
        (predictions.predict_equipment, main_types, 0.8),
        (predictions.predict_airport_country, countries, 0.6),
    ],
    ids=["equipment", "country"],
)
def test_classifiers_meet_minimum_accuracy(answer, data_dirs, query, labels, least):
    pairs = held_out_pairs(answer(query, "medium"), labels(data_dirs["medium"]))
    assert mean(pred == label for pred, label in pairs) >= least


@pytest.mark.parametrize(
    ("predict", "labels", "table", "column", "decoy"),
    [
        (routes.predict_flight_duration, durations, "routes", "flight_duration", 777),
        (routes.predict_equipment, main_types, "routes", "equipment", "Decoy"),
        (airports.predict_airport_country, countries, "airports", "country", "Decoy"),
    ],
    ids=["duration", "equipment", "country"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_dirs, predict, labels, table, column, decoy
):
    graph = read_graph(spark, data_dirs["odd"])
    df = graph.tables()[table]
    held_out = col(df.columns[0]) % 5 == 0
    baseline_df = predict(graph, held_out).rows
    assert held_out_pairs(baseline_df, labels(data_dirs["odd"]))
    perturbed_df = df.withColumn(column, when(held_out, decoy).otherwise(col(column)))
    assert_rows(
        predict(replace(graph, **{table: perturbed_df}), held_out).rows,
        collect_rows(baseline_df),
    )


@pytest.mark.parametrize(
    "predict",
    [
        routes.predict_flight_duration,
        routes.predict_equipment,
        airports.predict_airport_country,
    ],
)
def test_predicts_null_without_training_data(spark, predict):
    graph = make_graph(
        spark, [(1, "A", "City", "X")], [(1, 1, 1, 1, "J1", 30)], [(1, "Ace", "X")]
    )
    assert_rows(predict(graph, lit(True)).rows, [(1, True, None)])


@pytest.mark.parametrize(
    ("tables", "least_found"), [("medium", 0.45), ("odd", 0), ("empty", 0)]
)
def test_recommended_routes_are_new_and_meet_minimum_recall(
    answer, data_dirs, tables, least_found
):
    network = Network.read(data_dirs[tables])
    train = {
        node: {dst for dst in adjacent if (node + dst) % 10}
        for node, adjacent in network.neighbours.items()
    }
    recommendations = defaultdict(list)
    for node, *recommendation in sorted(
        collect_rows(answer(predictions.predict_new_routes, tables))
    ):
        recommendations[node].append(recommendation)
    assert recommendations.keys() == {node for node in train if train[node]}
    predicted_edges = set()
    for node, node_recommendations in recommendations.items():
        ranks, candidates, scores = zip(*node_recommendations)
        assert ranks == (1, 2, 3, 4, 5)
        assert (
            len(set(candidates) & network.airports.keys() - train[node] - {node}) == 5
        )
        assert list(scores) == sorted(scores, reverse=True)
        predicted_edges |= {frozenset((node, dst)) for dst in candidates}
    held_out_edges = {
        frozenset((node, dst))
        for node in train
        for dst in network.neighbours[node] - train[node]
    }
    assert len(held_out_edges & predicted_edges) >= least_found * len(held_out_edges)


def test_recommends_all_candidates_in_small_graph(spark):
    recommended = links.recommend_routes(
        make_graph(spark, *tables_from_edges([(1, 2), (1, 3)], isolated=[4]))
    )
    assert_rows(
        recommended.drop("score"),
        [(1, 1, 4), (2, 1, 3), (2, 2, 4), (3, 1, 2), (3, 2, 4)],
    )


def test_reattribution_selects_airline_with_matching_equipment(spark):
    airport_rows = [
        (1, "A", None, "X"),
        (2, "B", None, "X"),
        (3, "C", None, "X"),
        (4, "D", None, "Z"),
    ]
    airlines = [(10, "Jets", "X"), (11, "Props", "X"), (12, "Faraway", "Y")]
    trusted = [
        (10, 1, 2, "Jet"),
        (10, 2, 1, "Jet"),
        (11, 1, 2, "Prop"),
        (11, 2, 1, "Prop"),
        (10, 4, 4, "Jet"),
    ]
    suspect = [(12, 2, 1, "Prop"), (12, 3, 2, "Jet"), (12, 4, 4, "Jet")]
    graph = make_graph(
        spark,
        airport_rows,
        [(key, *route) for key, route in enumerate(trusted + suspect)],
        airlines,
    )
    result = routes.reattribute_route_airlines(graph, col("route_id") == 0)
    assert_rows(
        result.rows.drop("confidence"), [(5, 12, 11), (6, 12, 10), (7, 12, None)]
    )
    assert (result.score, result.n_tested) == (1.0, 1)


def test_reattribution_ignores_case_handles_unknown_airlines_and_refits_with_held_out_routes(
    spark,
):
    airport_rows = [(1, "A", None, "Xland"), (2, "B", None, "Xland")]
    route_rows = [
        (10, 1, 2, "Jet"),
        (11, 1, 2, "Prop"),
        (None, 2, 1, "Prop"),
        (99, 1, 2, "Jet"),
    ]
    airlines = [(10, "Jets", "XLAND"), (11, "Props", "Xland")]
    graph = make_graph(
        spark,
        airport_rows,
        [(key, *route) for key, route in enumerate(route_rows)],
        airlines,
    )
    result = routes.reattribute_route_airlines(graph, col("route_id") == 1)
    assert_rows(result.rows.drop("confidence"), [(2, None, 11), (3, 99, 10)])
    assert (result.score, result.n_tested) == (0.0, 1)


def test_reattribution_recovers_most_corrupted_airline_ids(spark, data_dirs):
    graph = read_graph(spark, data_dirs["medium"])
    country = countries(data_dirs["medium"])
    home_country = {
        airline[0]: airline[2] for airline in read_rows(data_dirs["medium"], "airlines")
    }
    edges = [
        row
        for row in read_valid_edges(data_dirs["medium"])
        if row[0] % 10 == 3 and home_country.get(row[1])
    ]
    expected = {
        row[0]: row[1]
        for row in edges
        if home_country[row[1]] in (country[row[2]], country[row[3]])
    }
    corrupted_id = when(col("route_id") % 10 == 3, -1).otherwise(col("airline_id"))
    corrupted_graph = graph.with_routes(
        graph.routes.withColumn("airline_id", corrupted_id)
    )
    result = routes.reattribute_route_airlines(corrupted_graph, lit(False))
    proposed = {row.route_id: row.proposed_airline_id for row in result.rows.collect()}
    assert mean(proposed[key] == airline for key, airline in expected.items()) > 0.7


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_proposed_airline_country_matches_a_route_endpoint(answer, data_dirs, tables):
    country = {
        key: name and name.upper() for key, name in countries(data_dirs[tables]).items()
    }
    route_countries = {
        r[0]: {country[r[2]], country[r[3]]} - {None}
        for r in read_valid_edges(data_dirs[tables])
    }
    home_country = {
        row[0]: row[2] and row[2].upper()
        for row in read_rows(data_dirs[tables], "airlines")
    }
    for row in answer(predictions.reattribute_route_airlines, tables).collect():
        assert home_country.get(row.airline_id) not in route_countries[row.route_id]
        assert (
            row.proposed_airline_id is None
            or home_country[row.proposed_airline_id] in route_countries[row.route_id]
        )
