"""Tests for batch job outputs, reporting, failure handling and recovery."""

import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from routegraph.cli import main
from routegraph.errors import DataQualityError
from routegraph.graph import EDGE_TYPES, NODE_LABELS
from routegraph.operators.degrees import degree_summary
from routegraph.operators.metadata import graph_counts
from routegraph.plans import etl, graph_import, updates
from routegraph.plans.report import ReportParameters, run_network_report
from routegraph.plans.validation import run_graph_validation
from routegraph.schemas import ROUTE_FILE_HEADERS, TABLE_SCHEMAS
from routegraph.sources.store import PendingVersion, TableStore
from routegraph.sources.tables import read_graph, read_table
from tests.support.tables import assert_rows, make_graph, collect_rows, table

# Synthetic input file. The last line is intentionally truncated.
DELIVERY = [
    ",".join(ROUTE_FILE_HEADERS.values()),
    'Ace,X, Alder ,Aville,X,"Birch, Old",Bville,W,J1;J2',
    'Bolt,Y,"Birch, Old",Bville,X,Cedar,Cville,Y,NA',
    "Bolt,Y,Cedar,Sea Ville,Y,NULL,,,J3",
    'Bolt,Y,"Ced',
]


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "routes.csv").write_text("\n".join(DELIVERY))
    (tmp_path / "corrections.csv").write_text(
        'name,country,city\n"Birch, Old",X,Bville\n'
    )
    return str(tmp_path / "routes.csv"), str(tmp_path / "corrections.csv")


def read_csv_rows(output_dir, name):
    """Return the sorted data lines from a table's latest CSV files, without using Spark."""
    files = (output_dir / (output_dir / "_LATEST").read_text().strip() / name).glob(
        "*.csv"
    )
    return sorted(line for file in files for line in file.read_text().splitlines()[1:])


def test_cli_end_to_end_from_csv_to_report(spark, tmp_path, delivery, caplog):
    export_dir, graph_dir, report_dir = (
        tmp_path / name for name in ("export", "graph", "report")
    )
    assert main(["etl", *delivery, str(export_dir)], spark) == 0
    assert read_csv_rows(export_dir, "airports") == [
        "1,Alder,Aville,X",
        '2,"Birch, Old",Bville,X',
        "3,Cedar,Sea Ville,Y",
    ]
    assert read_csv_rows(export_dir, "airlines") == ["1,Ace,X", "2,Bolt,Y"]
    assert read_csv_rows(export_dir, "routes") == [
        "1,1,1,2,J1;J2",
        "2,2,2,3,",
        "3,2,3,,J3",
    ]
    assert read_csv_rows(export_dir, "operates") == ["1,1", "2,2", "2,3"]
    assert read_csv_rows(export_dir, "correction_log") == ['"Birch, Old",Bville,X,1,1']
    report_names = ("conflicts_before", "conflicts_after", "damaged_lines")
    assert [len(read_csv_rows(export_dir, name)) for name in report_names] == [4, 2, 1]
    assert "conflicting names after correction,1," in read_csv_rows(
        export_dir, "summary"
    )
    sample = 'airlines: 2 [[1, "Ace", "X"], [2, "Bolt", "Y"]]'
    for message in (
        "1 of 4 lines are damaged",
        "'missing_arr': 1",
        "places fixed: 1",
        sample,
    ):
        assert message in caplog.text

    assert main(["import", str(export_dir), str(graph_dir), "--strict"], spark) == 0
    assert main(["validate", str(graph_dir), str(report_dir), "--strict"], spark) == 0
    report_args = ["--country", "X", "--source", "Alder", "--target", "Cedar"]
    assert main(["report", str(graph_dir), str(report_dir), *report_args], spark) == 0
    report_store = TableStore(spark, str(report_dir))
    assert_rows(
        report_store.read("route_scope_counts"),
        [(1, "Domestic", 1), (2, "International", 1)],
    )
    assert_rows(report_store.read("bounded_path_count"), [(1, 1, 0, 1, 0)])


def test_cli_end_to_end_from_multiline_csv_to_rankings(spark, tmp_path, delivery):
    export_dir, graph_dir, ranking_dir = (
        str(tmp_path / name) for name in ("export", "graph", "ranked")
    )
    csv_path = tmp_path / "multiline.csv"
    csv_path.write_text(
        "\n".join([*DELIVERY[:3], 'Ace,X,"Cedar\n",Cville,Y,Alder,Aville,X,J1'])
    )
    assert (
        main(["etl", str(csv_path), delivery[1], export_dir, "--multiline"], spark) == 0
    )
    assert main(["import-batches", export_dir, graph_dir, "--batches", "2"], spark) == 0
    assert main(["rank", graph_dir, ranking_dir], spark) == 0
    assert main(["communities", graph_dir, ranking_dir], spark) == 0
    store = TableStore(spark, ranking_dir)
    assert_rows(
        store.read("airport_ranking").drop("name"),
        [(key, 2, 1, 1.0, 1) for key in (1, 2, 3)],
    )
    assert_rows(store.read("communities"), [(1, 1), (2, 1), (3, 1)])
    assert_rows(store.read("report"), [("modularity", 0)])
    assert main(["rank", ranking_dir, ranking_dir], spark) == 1


def test_failed_job_returns_nonzero_exit_code(spark, data_dirs, tmp_path):
    assert main(["validate", data_dirs["odd"], str(tmp_path), "--strict"], spark) == 1
    assert TableStore(spark, str(tmp_path)).read("checks").count() == 10


def test_cli_publishes_named_query(spark, data_dirs, tmp_path):
    assert (
        main(
            ["query", data_dirs["small"], "top_hubs", "--output", str(tmp_path)], spark
        )
        == 0
    )
    assert TableStore(spark, str(tmp_path)).read("top_hubs").count() == 10


def test_cli_streams_and_merges_change_feed(spark, data_dirs, tmp_path):
    data_dir = data_dirs["odd"]
    stream_dir = str(tmp_path / "followed")
    merged_dir = str(tmp_path / "merged")
    assert main(["follow", data_dir, stream_dir, "--job", "route-states"], spark) == 0
    assert (
        main(
            ["merge-routes", data_dir, f"{data_dir}/route_changes.parquet", merged_dir],
            spark,
        )
        == 0
    )
    active_ids = {
        row.route_id for row in TableStore(spark, merged_dir).read("routes").collect()
    }
    states = TableStore(spark, stream_dir).read("route_states", ["route_id"]).collect()
    assert {(row.deleted, row.route_id in active_ids) for row in states} == {
        (True, False),
        (False, True),
    }


def test_rejects_multiple_corrections_for_same_name(spark, tmp_path):
    corrections = table(
        spark, "airport_corrections", [("Alder", "A", "X"), ("Alder", "B", "Y")]
    )
    with pytest.raises(DataQualityError, match="Alder"):
        etl.normalize_records(
            table(spark, "route_records", []), corrections, str(tmp_path)
        )


def test_import_reconciles_row_counts_and_is_idempotent(spark, data_dirs, tmp_path):
    csv_lines = read_table(spark, data_dirs["odd"], "graph_csv_lines")
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(DataQualityError, match="not unique"):
        graph_import.run_graph_import(spark, csv_lines, store.folder, strict=True)
    assert store.last_version() is None

    graph_import.run_graph_import(spark, csv_lines, store.folder)
    summary = graph_import.run_graph_import(spark, csv_lines, store.folder).collect()
    quarantine = store.read("quarantine").collect()
    assert Counter(row.label for row in quarantine) == {
        row.label: row.n_rejected + row.n_damaged for row in summary
    }
    assert all(row.line_text for row in quarantine)
    reasons = {
        "bad_quoting",
        "too_many_fields",
        "repeated_id",
        "missing_source",
        "missing_target",
        "missing_both",
    }
    assert {row.reason for row in quarantine} == reasons
    stored_counts = {
        entity.name: store.read(entity.table).count()
        for entity in (*NODE_LABELS, *EDGE_TYPES)
    }
    assert stored_counts == {row.label: row.n_loaded for row in summary}


def test_batched_import_resumes_after_mid_batch_failure(
    spark, data_dirs, tmp_path, monkeypatch
):
    csv_lines = read_table(spark, data_dirs["small"], "graph_csv_lines")
    full_store = TableStore(spark, str(tmp_path / "whole"))
    batch_store = TableStore(spark, str(tmp_path / "batched"))
    graph_import.run_graph_import(spark, csv_lines, full_store.folder)
    assert (
        graph_import.import_in_batches(
            spark, csv_lines, batch_store.folder, batches=4, stop_after=2
        )
        == 2
    )
    committed_rows = collect_rows(batch_store.read("routes"))
    committed_paths = batch_store.paths("routes")
    assert 0 < len(committed_rows) < full_store.read("routes").count()

    original_append = PendingVersion.append

    def append_and_crash(pending_version, name, df):
        original_append(pending_version, name, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PendingVersion, "append", append_and_crash)
        graph_import.import_in_batches(spark, csv_lines, batch_store.folder)
    assert_rows(batch_store.read("routes"), committed_rows)
    with pytest.raises(DataQualityError, match="different export"):
        graph_import.import_in_batches(
            spark, csv_lines.filter("folder != 'operates'"), batch_store.folder
        )

    assert graph_import.import_in_batches(spark, csv_lines, batch_store.folder) == 0
    assert graph_import.import_in_batches(spark, csv_lines, batch_store.folder) == 0
    assert batch_store.paths("routes")[2:] == committed_paths
    for name in ("airports", "airlines", "routes", "operates", "quarantine"):
        assert_rows(batch_store.read(name), collect_rows(full_store.read(name)))


def test_export_import_round_trip_preserves_quoted_newlines(spark, tmp_path):
    airports = [(1, "A\nB", 'say "x"\r\n\ny', None), (2, '"\n', "\r", "X")]
    graph = make_graph(
        spark, airports, [(1, 1, 1, 2, "J1;\nJ2", None)], [(1, "Ace", "X")], [(1, 1)]
    )
    export_dir = etl.export_graph(graph, str(tmp_path / "export"))
    assert (
        main(
            [
                "import",
                str(tmp_path / "export"),
                str(tmp_path / "graph"),
                "--multiline",
            ],
            spark,
        )
        == 0
    )
    for name, df in (
        graph_import.read_imported_graph(spark, str(tmp_path / "graph"))
        .tables()
        .items()
    ):
        assert_rows(df, collect_rows(graph.tables()[name]))

    # This file is intentionally truncated inside a quoted field.
    Path(export_dir, "airlines", "cut.csv").write_text(
        'airline_id,name,country\r\n2,"Bo'
    )
    with pytest.raises(DataQualityError, match="cut.csv has a quote"):
        graph_import.run_graph_import(
            spark, export_dir, str(tmp_path / "graph"), multiline=True
        )


@pytest.mark.parametrize("merged_into", ["graph", "elsewhere"])
def test_endpoints_are_revalidated_after_merge_into_imported_graph(
    spark, data_dirs, tmp_path, merged_into
):
    import_dir = str(tmp_path / "graph")
    merged_dir = str(tmp_path / merged_into)
    graph_import.run_graph_import(
        spark, read_table(spark, data_dirs["small"], "graph_csv_lines"), import_dir
    )
    before = graph_import.read_imported_graph(spark, import_dir)
    assert before.ends_checked
    assert (
        main(
            [
                "merge-routes",
                import_dir,
                f"{data_dirs['small']}/route_changes.parquet",
                merged_dir,
            ],
            spark,
        )
        == 0
    )
    after = graph_import.read_imported_graph(spark, merged_dir)
    assert degree_summary(after).first().total_airports == before.airports.count()
    assert_rows(
        graph_counts(after),
        collect_rows(graph_counts(replace(after, ends_checked=False))),
    )
    assert after.edges().count() < after.routes.count()
    assert (
        TableStore(spark, merged_dir).read("routes").columns
        == TABLE_SCHEMAS["routes"].names
    )


def test_time_zone_enrichment_publishes_coverage_report(spark, tmp_path):
    airports = table(
        spark, "airports", [(1, "A", None, "X"), (2, "B", None, "X"), (3, "A")]
    )
    registry = table(
        spark, "airport_registry", [(1, "A", None, None, "X", None, None, "UTC+02:00")]
    )
    updates.run_time_zone_enrichment(airports, registry, str(tmp_path))
    coverage = [("total", 3), ("has_time_zone", 1), ("missing_time_zone", 2)]
    assert_rows(TableStore(spark, str(tmp_path)).read("time_zone_report"), coverage)


def test_validation_reports_schema_drift(spark, tmp_path):
    graph = make_graph(
        spark, [(1, "A", "City", "X")], [(1, 1, 1, 1)], [(1, "Ace")], [(1, 1)]
    )
    routes = graph.routes.withColumnRenamed("equipment", "plane")
    routes = routes.withColumn("airline_id", col("airline_id").cast("string"))
    with pytest.raises(
        DataQualityError, match="routes.airline_id is string instead of bigint"
    ):
        run_graph_validation(replace(graph, routes=routes), str(tmp_path), strict=True)
    report_store = TableStore(spark, str(tmp_path))
    assert all(row.passed for row in report_store.read("checks").collect())
    assert_rows(
        report_store.read("schema_differences").drop("table_name"),
        [
            ("airline_id", "bigint", "string"),
            ("equipment", "string", None),
            ("plane", None, "string"),
        ],
    )


def test_report_warns_on_unknown_airport_and_rejects_unknown_query(
    spark, tmp_path, caplog
):
    graph = make_graph(spark, [(1, "A")])
    parameters = ReportParameters("X", "A", "Nowhere")
    results = run_network_report(
        graph, str(tmp_path), parameters, ["bounded_path_count"]
    )
    assert list(results) == ["bounded_path_count"]
    assert [
        record.args for record in caplog.records if record.levelno == logging.WARNING
    ] == [("Nowhere",)]
    with pytest.raises(ValueError, match="weather"):
        run_network_report(graph, str(tmp_path), parameters, ["weather"])


def test_airport_merge_is_idempotent(spark, data_dirs, tmp_path):
    airports = table(spark, "airports", [(7, "Zed", "Old", "Old"), (3, "Undelivered")])
    source_dfs = [
        read_table(spark, data_dirs["odd"], name)
        for name in ("route_records", "airport_corrections")
    ]
    first_run = updates.run_airport_merge(airports, *source_dfs, str(tmp_path))
    assert {row.status for row in first_run.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    second_run = updates.run_airport_merge(first_run, *source_dfs, str(tmp_path))
    assert_rows(
        second_run, collect_rows(first_run.withColumn("status", lit("unchanged")))
    )

    with pytest.raises(DataQualityError, match="airport_id"):
        updates.run_airport_merge(airports.union(airports), *source_dfs, str(tmp_path))
    assert_rows(
        TableStore(spark, str(tmp_path)).read("airports"),
        collect_rows(second_run.drop("status")),
    )


def test_route_merge_is_idempotent_and_keeps_operates_in_sync(
    spark, data_dirs, tmp_path
):
    changes = read_table(spark, data_dirs["odd"], "route_changes")
    first_run = updates.run_route_merge(
        read_graph(spark, data_dirs["odd"]).routes, changes, str(tmp_path)
    )
    second_run = updates.run_route_merge(first_run, changes, str(tmp_path))
    assert_rows(
        second_run, collect_rows(first_run.withColumn("status", lit("unchanged")))
    )
    assert_rows(
        TableStore(spark, str(tmp_path)).read("operates"),
        {row[1:3] for row in collect_rows(first_run)},
    )
