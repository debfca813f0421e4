"""Check that stored streaming results match the reference SQL regardless of batching, restarts or crashes."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from routegraph.queries import feeds_sql
from routegraph.sources import store as store_module
from routegraph.sources.tables import read_graph, read_table, stream_table
from routegraph.streaming import changes, deliveries, trips
from tests.support.tables import (
    arrow_table,
    assert_rows,
    read_rows,
    run_sql,
    write_tables,
)


def corrections(spark, folder):
    return read_table(spark, folder, "airport_corrections")


FEEDS = {
    "states": (
        changes.follow_route_states,
        "route_changes",
        [],
        feeds_sql.STREAM_ROUTE_UPSERTS,
    ),
    "degrees": (
        changes.follow_degrees,
        "route_changes",
        [read_graph],
        feeds_sql.STREAM_AIRPORT_DEGREES,
    ),
    "daily": (
        changes.follow_daily_changes,
        "route_changes",
        [],
        feeds_sql.STREAM_DAILY_CHANGES,
    ),
    "conflicts": (
        deliveries.follow_conflicts,
        "route_records",
        [corrections],
        feeds_sql.STREAM_CONFLICT_AUDIT,
    ),
    "coverage": (
        trips.follow_trip_coverage,
        "trip_requests",
        [read_graph],
        feeds_sql.STREAM_TRIP_COVERAGE,
    ),
}


def simulate_crash(monkeypatch, start_job, after_commit):
    """Run a stream that fails immediately before or after committing its next micro-batch."""
    create_marker = store_module.create_marker

    def crash_on_commit(spark, path):
        if after_commit:
            create_marker(spark, path)
        raise InterruptedError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(store_module, "create_marker", crash_on_commit)
        start_job().finish()


@pytest.mark.parametrize("feed", FEEDS)
def test_stream_matches_reference_sql_across_batches_restarts_and_crashes(
    spark, data_dirs, tmp_path, monkeypatch, feed
):
    job_factory, name, side_input_readers, reference_sql = FEEDS[feed]
    monkeypatch.setattr(store_module, "MAX_PIECES", 2)
    rows = read_rows(data_dirs["odd"], name)
    (tmp_path / f"{name}.parquet").mkdir()

    def write_parts(*parts):
        for part in parts:
            pq.write_table(
                arrow_table(name, rows[part::4]),
                tmp_path / f"{name}.parquet" / f"{part}.parquet",
            )

    def start_job():
        stream = stream_table(spark, str(tmp_path), name, files_per_batch=1)
        return job_factory(
            stream,
            *[read(spark, data_dirs["odd"]) for read in side_input_readers],
            str(tmp_path / "out"),
        )

    write_parts(0)
    assert start_job().finish().count() > 0
    write_parts(1, 2, 3)
    simulate_crash(monkeypatch, start_job, after_commit=False)
    simulate_crash(monkeypatch, start_job, after_commit=True)
    job = start_job()
    assert_rows(job.finish(), run_sql(data_dirs["odd"], reference_sql)[1])
    assert job.store.last_version() == 4
    if feed == "daily":
        late_sql = "SELECT DISTINCT change_id FROM route_changes WHERE received_at > changed_at + INTERVAL 24 HOURS"
        assert_rows(
            job.store.read("late_changes").select("change_id"),
            run_sql(data_dirs["odd"], late_sql)[1],
        )


@pytest.mark.parametrize(("feed", "most_buckets"), [("degrees", 5), ("conflicts", 2)])
def test_single_row_batch_prunes_buckets(
    spark, data_dirs, tmp_path, monkeypatch, configure, feed, most_buckets
):
    configure({"spark.sql.shuffle.partitions": "12"})
    job_factory, name, side_input_readers, reference_sql = FEEDS[feed]
    rows = read_rows(data_dirs["small"], name)
    buckets_read = set()
    (tmp_path / f"{name}.parquet").mkdir()

    def run_batch(part, batch_rows, side_inputs):
        pq.write_table(
            arrow_table(name, batch_rows),
            tmp_path / f"{name}.parquet" / f"{part}.parquet",
        )
        job = job_factory(
            stream_table(spark, str(tmp_path), name),
            *side_inputs,
            str(tmp_path / "out"),
        )
        job.query.awaitTermination()
        return job

    def read_folders_spy(
        store, table, folders, read_folders=store_module.TableStore.read_folders
    ):
        buckets_read.update(
            (table, folder.rpartition("/")[2].removesuffix(".added"))
            for folder in folders
        )
        return read_folders(store, table, folders)

    side_inputs = [read(spark, data_dirs["small"]) for read in side_input_readers]
    run_batch(0, rows[:-1], side_inputs)
    monkeypatch.setattr(store_module.TableStore, "read_folders", read_folders_spy)
    job = run_batch(
        1,
        rows[-1:],
        [read_graph(spark, data_dirs["empty"])] if feed == "degrees" else side_inputs,
    )
    assert 0 < len(buckets_read) <= most_buckets
    assert_rows(job.current(), run_sql(data_dirs["small"], reference_sql)[1])


def test_route_states_batch_writes_one_file_per_bucket(spark, tmp_path):
    # Synthetic change events: each is duplicated, and one has a null route_id.
    now = datetime(2025, 1, 1, tzinfo=timezone.utc)
    route_ids = [None, *range(60)]
    rows = [
        (change_id, route_id, "upsert", 7, 1, 2, None, None, now, now)
        for change_id, route_id in enumerate(route_ids)
    ]
    stream = stream_table(
        spark, write_tables(tmp_path, {"route_changes": rows * 2}), "route_changes"
    )
    job = changes.follow_route_states(stream, str(tmp_path / "out"))
    states = job.finish()
    assert_rows(
        states.select("change_id", "route_id", "equipment"),
        [(*row[:2], None) for row in rows],
    )
    assert len(states.inputFiles()) == job.store.buckets("route_states").count


def test_csv_files_in_landing_dir_are_appended_exactly_once(
    spark, data_dirs, tmp_path, monkeypatch
):
    lines = sorted(read_rows(data_dirs["odd"], "route_csv_lines"))
    file_names = sorted({name for _, name, _ in lines})
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_files(names):
        for name in names:
            (landing_dir / name).write_text(
                "".join(f"{text}\n" for _, file, text in lines if file == name), "utf-8"
            )

    def start_job():
        corrections_df = corrections(spark, data_dirs["odd"])
        return deliveries.follow_route_files(
            str(landing_dir), corrections_df, str(tmp_path / "out"), files_per_batch=2
        )

    assert start_job().finish().count() == 0
    write_files(file_names[4:])
    simulate_crash(monkeypatch, start_job, after_commit=False)
    simulate_crash(monkeypatch, start_job, after_commit=True)
    write_files(file_names[:4])
    job = start_job()
    _, expected = run_sql(data_dirs["odd"], feeds_sql.STREAM_ROUTE_FILES)
    assert_rows(
        job.finish(),
        [
            ((landing_dir / name).as_uri().replace("///", "/"), *fields)
            for name, *fields in expected
        ],
    )
    header_lines = {
        min(line for line in lines if line[1] == name) for name in file_names
    }
    n_data_lines = sum(
        bool(line[2].strip()) for line in lines if line not in header_lines
    )
    assert job.store.read("damaged_lines").count() == n_data_lines - len(expected)
