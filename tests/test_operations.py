"""Tests for jobs on a loaded graph: outputs, failure handling, and edge cases checked against plain Python.

All names, locations and change records are synthetic.
"""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from routegraph.algorithms import trip_lengths
from routegraph.cli import main
from routegraph.core import skew
from routegraph.core.reshaping import create_literal_table
from routegraph.errors import DataQualityError
from routegraph.operators import nearest
from routegraph.operators.history import routes_as_of
from routegraph.operators.merging import merge_routes
from routegraph.plans import contingency, handover, history, intake
from routegraph.queries import operations, operations_sql
from routegraph.queries.parameters import CLOSED_COUNTRY
from routegraph.sources.store import TableStore
from routegraph.sources.tables import read_graph, read_table
from tests.support import brute_force
from tests.support.brute_force import Network
from tests.support.tables import (
    assert_rows,
    make_graph,
    read_rows,
    collect_rows,
    run_sql,
    table,
    write_tables,
)

OUTCOMES = ("unserved", "end_closed", "cut_off", "longer", "unaffected")


def day(offset):
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def test_handover_preserves_special_characters_and_can_be_rerun(spark, tmp_path):
    texts = ["a,b", '"', 'x""\n"y', "cr\r", "\rcr", "crlf\r\n", "\n\n", " NA "]
    texts += ["\t", "#1", "\\", "\ufeffx", "\x00", "🙂"]
    airports = [(2**62 + i, text, "", text) for i, text in enumerate(texts)]
    routes = [
        (i, None, 2**62, 2**62 + i, text) for i, text in enumerate([*texts, "dangling"])
    ]
    for _ in range(2):
        graph = make_graph(spark, airports, routes, operates=[(None, None)])
        imported = handover.run_graph_handover(
            graph, f"{tmp_path}/export", f"{tmp_path}/graph"
        )
        assert_rows(
            imported.airports,
            [(key, name, None, country) for key, name, _, country in airports],
        )
        assert_rows(imported.routes.drop("flight_duration"), routes[:-1])
    latest = (tmp_path / "export" / "_LATEST").read_text().strip()
    assert latest.startswith("000000000001") and list(
        (tmp_path / "export" / latest / "airports").glob("*.csv")
    )


def test_handover_does_not_commit_on_duplicate_id_or_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    output_dirs = (f"{tmp_path}/export", f"{tmp_path}/graph")
    export_graph = handover.export_graph
    with pytest.raises(DataQualityError, match="not unique"):
        handover.run_graph_handover(
            make_graph(spark, [(1, "Alder"), (1, "Birch")]), *output_dirs
        )
    monkeypatch.setattr(
        handover,
        "export_graph",
        lambda _, path: export_graph(make_graph(spark, [(1, "Alder")]), path),
    )
    with pytest.raises(DataQualityError, match="1 records instead of 2"):
        handover.run_graph_handover(
            make_graph(spark, [(1, "Alder"), (2, "Birch")]), *output_dirs
        )
    assert TableStore(spark, output_dirs[1]).last_version() is None


def test_delivery_diff_matches_on_names_and_reports_excluded_rows(spark, tmp_path):
    routes = [
        (1, 7, 1, 2, "J1;J2"),
        (2, 7, 3, 2, "J2"),
        (3, 7, 2, 1),
        (4, 7, 2, 2, "J1"),
        (5, 8, 1, 2),
        (6, 7, 1),
    ]
    graph = make_graph(
        spark, [(1, "Alder"), (2, "Birch"), (3, " Alder\t")], routes, [(7, "Ace")]
    )
    services = [("Alder", "Birch", " J2;;J3"), ("Alder ", "Birch", "j1")]
    services += [("Birch", "Birch", "J1;J1"), (" ", "Birch", "")]
    records = [
        (0, "Ace", None, dep, None, None, arr, None, None, types)
        for dep, arr, types in services
    ] + [(1, "Ace")]
    assert_rows(
        intake.run_delivery_diff(
            graph, table(spark, "route_records", records), str(tmp_path)
        ),
        [
            ("Ace", "Alder", "Birch", "changed", 2, 2, "J3;j1", "J1"),
            ("Ace", "Birch", "Alder", "withdrawn", 1, 0, "", ""),
            ("Ace", "", "Birch", "added", 0, 1, "", ""),
        ],
    )
    assert_rows(
        TableStore(spark, str(tmp_path)).read("no_service_report"),
        [("n_stored", 2.0), ("n_delivered", 1.0)],
    )


def test_name_merge_clusters_misspellings_transitively_and_updates_records(
    spark, tmp_path
):
    raw_names = [
        ("Aldér", "A"),
        (" ALDE\u0301R", "A"),
        ("Aldérs", "A"),
        ("Aldérs", "B"),
        ("Baldérs", "B"),
    ]
    raw_names += [
        ("Aldérz", "C"),
        ("Aldéry", ""),
        ("Adlér", "A"),
        (None, "A"),
        ("", "A"),
    ]
    raw_names += [(f"Gate {chr(0x4E00 + i)}", "D") for i in range(2000)]
    records = [
        (i, "Ace", None, name, city, "X") for i, (name, city) in enumerate(raw_names)
    ]
    name_mapping = intake.run_name_merge(
        table(spark, "route_records", records), str(tmp_path)
    )
    clusters = [
        (1, "Adlér", 1),
        (2, "Aldérs", 4),
        (3, "Aldéry", 1),
        (4, "Aldérz", 1),
        (5, "Gate 一", 2000),
    ]
    assert_rows(name_mapping.groupBy("airport_id", "merged_name").count(), clusters)
    merged_names = (
        ["Aldérs"] * 5 + ["Aldérz", "Aldéry", "Adlér", None, ""] + ["Gate 一"] * 2000
    )
    updated_records = TableStore(spark, str(tmp_path)).read("route_records")
    assert_rows(
        updated_records.select("src_order", "dep_name"), enumerate(merged_names)
    )


def test_route_history_is_independent_of_batching_and_supports_as_of_queries(
    spark, data_dirs, tmp_path
):
    routes, changes = (
        read_table(spark, data_dirs["odd"], name)
        for name in ("routes", "route_changes")
    )
    for batch_filter in ("change_id % 3 = 2", "change_id % 3 < 2", "true"):
        versions = history.run_route_history(
            routes, changes.filter(batch_filter), str(tmp_path)
        )
    assert_rows(
        versions, run_sql(data_dirs["odd"], operations_sql.ROUTE_HISTORY_JOB)[1]
    )
    assert TableStore(spark, str(tmp_path)).last_version() == 1
    for as_of in (day(-1), day(1), day(9)):
        merged = merge_routes(routes, changes.filter(col("changed_at") <= as_of))
        assert_rows(routes_as_of(versions, as_of), collect_rows(merged.drop("status")))


def test_late_arriving_change_turns_noop_upsert_into_new_version(spark, tmp_path):
    def ingest_change(change_id, duration, day_offset):
        (batch_dir := tmp_path / str(change_id)).mkdir()
        change = (
            change_id,
            1,
            "upsert",
            7,
            1,
            2,
            None,
            duration,
            day(day_offset),
            day(9),
        )
        data_dir = write_tables(
            batch_dir, {"routes": [(1, 7, 1, 2, None, 10)], "route_changes": [change]}
        )
        assert (
            main(
                [
                    "history",
                    data_dir,
                    f"{data_dir}/route_changes.parquet",
                    f"{tmp_path}/history",
                ],
                spark,
            )
            == 0
        )
        return history.read_route_history(spark, f"{tmp_path}/history").select(
            "version", "flight_duration", "ended_by"
        )

    assert_rows(ingest_change(1, duration=10, day_offset=5), [(1, 10, None)])
    assert_rows(
        ingest_change(2, duration=20, day_offset=3),
        [(1, 10, "update"), (2, 20, "update"), (3, 10, None)],
    )
    assert (
        main(
            [
                "as-of",
                f"{tmp_path}/history",
                f"{tmp_path}/then",
                "--time",
                "2025-01-04",
            ],
            spark,
        )
        == 0
    )
    assert_rows(
        TableStore(spark, f"{tmp_path}/then").read("routes"), [(1, 7, 1, 2, None, 20)]
    )


def expected_outcomes(data_dir, closed_country):
    network = Network.read(data_dir)
    closed = {
        node
        for node, (_, _, country) in network.airports.items()
        if country == closed_country
    }
    for request_id, origin, destination, _ in read_rows(data_dir, "trip_requests"):
        if (
            origin == destination
            or not {origin, destination} <= network.airports.keys()
        ):
            yield request_id, None, None, "invalid"
            continue
        before = brute_force.bfs_distances([origin], network.successors).get(
            destination
        )
        after = brute_force.bfs_distances(
            {origin} - closed, network.successors, closed
        ).get(destination)
        conditions = (
            before is None,
            bool({origin, destination} & closed),
            after is None,
            after != before,
            True,
        )
        yield request_id, before, after, OUTCOMES[conditions.index(True)]


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_closure_outcomes_match_per_request_bfs(answer, data_dirs, tables):
    assert_rows(
        answer(operations.airspace_closure_job, tables),
        expected_outcomes(data_dirs[tables], CLOSED_COUNTRY),
    )


def test_closure_outcomes_when_most_paths_bypass_hubs(
    spark, data_dirs, tmp_path, monkeypatch
):
    monkeypatch.setattr(trip_lengths, "N_HUBS", 3)
    graph = read_graph(spark, data_dirs["medium"])
    requests = read_table(spark, data_dirs["medium"], "trip_requests")
    expected = list(expected_outcomes(data_dirs["medium"], CLOSED_COUNTRY))
    assert len({row[-1] for row in expected}) >= 5
    assert_rows(
        contingency.run_airspace_closure(
            graph, requests, CLOSED_COUNTRY, str(tmp_path)
        ),
        expected,
    )


def test_closure_outcomes_with_hot_keys_split_across_tasks(
    spark, data_dirs, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(trip_lengths, "N_HUBS", 1)
    outcomes = operations.airspace_closure_job(spark, data_dirs["odd"])
    assert_rows(outcomes, expected_outcomes(data_dirs["odd"], CLOSED_COUNTRY))


def haversine_km(point_a, point_b):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(math.sqrt(haversine), 1))


def test_nearest_points_handles_poles_antimeridian_and_distant_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "BROADCAST_BOXES", 10)
    rng = random.Random(1)
    coords = [(48.0, 11.0)] * 300 + [
        (rng.gauss(48, 0.01), rng.gauss(11, 0.01)) for _ in range(500)
    ]
    coords += [
        (90.0, 10.0),
        (90.0, -70.0),
        (89.9, 180.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (0.0, 179.0),
        (0.0, -179.0),
    ]
    rng.shuffle(coords)
    queries = {(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(99)}
    queries |= {*coords[::5], (90.0, 0.0), (0.0, 180.0)}
    point_rows = [(*coord, point_id) for point_id, coord in enumerate(coords)]
    points = create_literal_table(
        spark, point_rows, "latitude double, longitude double, point_id int"
    )
    actual = nearest.find_nearest_points(
        create_literal_table(spark, list(queries), points.drop("point_id").schema),
        points,
        k=4,
    )
    expected = []
    for query in queries:
        ranked = sorted(
            range(len(coords)),
            key=lambda i: (round(haversine_km(query, coords[i]), 6), i),
        )
        expected += [
            (*query, i, haversine_km(query, coords[i]), rank)
            for rank, i in enumerate(ranked[:4], 1)
        ]
    assert_rows(actual, expected)


def test_airports_without_valid_registry_entry_are_reported_as_unlocated(
    spark, tmp_path
):
    airports = [
        (1, "Alder", None, "X"),
        (2, "Birch", None, "X"),
        (3, "Cedar", None, "X"),
        (4, "Birch"),
    ]
    entries = [
        ("Alder", "closed", 9.0),
        ("Alder", None, 0.0),
        ("Alder", None, 5.0),
        ("Birch", "small", 1.0),
    ]
    entries += [("Cedar", None, 91.0), ("Cedar", None, math.nan)]
    registry = [
        (i, name, kind, None, "X", latitude, 0.0)
        for i, (name, kind, latitude) in enumerate(entries)
    ]
    routes = [
        (i, 7, *endpoints)
        for i, endpoints in enumerate([(1, 2), (1, 3), (1, 4), (2, 3), (2, 2)])
    ]
    data_dir = write_tables(
        tmp_path, {"airports": airports, "routes": routes, "airport_registry": registry}
    )
    assert (
        main(
            [
                "alternates",
                data_dir,
                f"{data_dir}/airport_registry.parquet",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    store = TableStore(spark, f"{tmp_path}/out")
    km_per_degree = math.radians(6371)
    assert_rows(
        store.read("alternates"),
        [(1, 1, 2, km_per_degree, 3, 2), (2, 1, 1, km_per_degree, 1, 1)],
    )
    assert_rows(store.read("unlocated").select("airport_id"), [(3,), (4,)])
