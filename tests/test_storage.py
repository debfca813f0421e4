"""Tests for the table store, staged intermediate results and file sources."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from routegraph.core.reshaping import create_literal_table
from routegraph.core.scratch import (
    scratch_scope,
    shared_folder,
    stage,
    stage_with_cleanup,
)
from routegraph.schemas import ROUTE_FILE_HEADERS
from routegraph.sources import store as store_module
from routegraph.sources.csv_lines import read_lines
from routegraph.sources.csv_tables import read_raw_csv
from routegraph.sources.store import TableStore
from tests.support.tables import assert_rows


def pairs(spark, *rows):
    return create_literal_table(spark, rows, "key bigint, value string")


def test_commits_are_atomic(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish({"a": pairs(spark, (1, "old")), "b": pairs(spark, (2, "old"))})
    with pytest.raises(InterruptedError), store.commit() as txn:
        txn.replace("a", pairs(spark, (1, "lost")))
        raise InterruptedError
    assert_rows(TableStore(spark, str(tmp_path)).read("a"), [(1, "old")])

    store.publish({"a": pairs(spark, (3, "new"))})
    assert_rows(store.read("a"), [(3, "new")])
    assert_rows(store.read("b"), [(2, "old")])
    assert store.superseded() == []
    with pytest.raises(FileNotFoundError):
        store.read("c")


def test_publish_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    store = TableStore(spark, str(tmp_path), csv=True)
    first_version = store.publish({"a": pairs(spark, (1, "old"))})["a"]
    store.publish({"a": pairs(spark, (1, "new"))})
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert_rows(first_version, [(1, "old")])


def test_upsert_keeps_latest_row_and_compacts_buckets(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(store_module, "MAX_PIECES", 3)
    store = TableStore(spark, str(tmp_path))
    expected = {}
    for version in range(6):
        rows = {
            version % 4: f"v{version}",
            None: f"n{version}",
            9: None if version else "first",
        }
        with store.commit() as txn:
            txn.upsert("a", pairs(spark, *rows.items()), ["key"])
        expected |= rows
        assert len(store.buckets("a").paths[0]) <= 3
    assert [Path(folder).name[:12] for folder in store.superseded()] == [
        f"{number:012d}" for number in (2, 1, 0)
    ]
    assert_rows(store.read("a", ["key"]), expected.items())
    assert_rows(
        store.read("a", ["key"], pairs(spark, (None,), (2,), (7,)).select("key")),
        [(None, "n5"), (2, "v2")],
    )


def test_single_key_lookup_and_upsert_touch_only_one_bucket(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(store_module, "MAX_PIECES", 2)
    store = TableStore(spark, str(tmp_path))
    expected = {}
    for n_partitions, rows in [
        (8, dict.fromkeys(range(200), "old")),
        (2, {7: "new"}),
        (3, {7: "newer"}),
    ]:
        configure({"spark.sql.shuffle.partitions": str(n_partitions)})
        with store.commit() as txn:
            txn.upsert("a", pairs(spark, *rows.items()), ["key"])
        expected |= rows
    (rewritten_bucket,) = Path(txn.folder, "a.keyed").glob("bucket=*")
    assert rewritten_bucket.name.endswith("of8")
    result = store.read("a", ["key"], pairs(spark, (7,)).select("key"))
    assert {Path(urlparse(file).path).parent for file in result.inputFiles()} == {
        rewritten_bucket
    }
    assert_rows(result, [(7, "newer")])
    assert_rows(TableStore(spark, str(tmp_path)).read("a", ["key"]), expected.items())


@pytest.mark.parametrize("shuffled_at_first", [False, True])
def test_table_retains_initial_bucket_hash_function(
    spark, tmp_path, monkeypatch, shuffled_at_first
):
    monkeypatch.setattr(store_module, "MAX_PIECES", 2)
    expected = {}
    lookup_keys = pairs(spark, (None,), (7,), (25,)).select("key")
    for version, n_keys in enumerate([30, 20, 10]):
        store = TableStore(spark, str(tmp_path))
        rows = dict.fromkeys([None, *range(n_keys)], f"v{version}")
        with store.commit() as txn:
            txn.upsert(
                "a",
                pairs(spark, *rows.items()),
                ["key"],
                shuffled=shuffled_at_first == (version == 0),
            )
        expected |= rows
    assert_rows(store.read("a", ["key"]), expected.items())
    assert_rows(
        store.read("a", ["key"], lookup_keys), [(None, "v2"), (7, "v2"), (25, "v0")]
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        " a ",
        "\t",
        "NA",
        '"',
        '""',
        'a"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "\\",
        '\\"',
        "#x",
        "\x00",
        "\\N",
    ]
    rows = [(value, value) for value in [*values, chr(0xFEFF), "x" * 100_000, None]]
    df = create_literal_table(spark, rows, "one string, other string")
    assert_rows(
        TableStore(spark, str(tmp_path), csv=True).publish({"a": df})["a"], rows
    )


def test_staged_results_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        staged = stage(pairs(spark, (1, "a"), (2, "b")))
        folder = Path(urlparse(staged.folder.path).path)
        assert staged.count == 2
        assert folder.parent == Path(urlparse(shared_folder(spark)).path)
        assert folder.exists()
    assert not folder.exists()


def test_stage_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def compute():
        intermediates.append(stage(pairs(spark, (1, "a"))))
        return intermediates[0].rows

    with scratch_scope():
        result = stage_with_cleanup(compute)
        assert_rows(result.rows, [(1, "a")])
        assert not Path(urlparse(intermediates[0].folder.path).path).exists()
    assert not Path(urlparse(result.folder.path).path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    files = {
        "big.csv": [f"line {n}" * (n % 3) for n in range(400)],
        "small.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode("utf-8-sig")
        )
    expected = [
        (n, f"file:{tmp_path}/{name}", line)
        for name in files
        for n, line in enumerate(files[name], start=1)
    ]
    assert_rows(read_lines(spark, str(tmp_path)), expected)


def test_read_raw_csv_handles_multiline_values_and_padded_or_missing_headers(
    spark, tmp_path
):
    header = f" {ROUTE_FILE_HEADERS['equipment']} ,Remarks,{ROUTE_FILE_HEADERS['airline_name']}\t"
    (tmp_path / "b.csv").write_text(f"{header}\nNA,x, NA\n")
    (tmp_path / "a.csv").write_text(f'{header}\n"J1;\nJ2",x,"Ace ""A"""\nJ3,x,\n')
    nulls = [None] * 7
    expected = [
        (1, 'Ace "A"', *nulls, "J1;\nJ2"),
        (2, None, *nulls, "J3"),
        (3, " NA", *nulls, None),
    ]
    assert_rows(read_raw_csv(spark, str(tmp_path)), expected)
