"""Versioned output folders with atomic multi-table commits.

A job writes its tables to a new version subfolder and then adds a commit marker. Readers ignore
subfolders without the marker, so an interrupted job always leaves the previous output readable, and
replacing output never deletes anything::

    output/000000000007-3f9c1a2b/_COMMITTED
    output/000000000007-3f9c1a2b/routes/          replaces the table
    output/000000000008-77d0e4c5/routes.added/    appends to the table
    output/_LATEST                                points to the latest version, for readers outside Spark

An upserted table is bucketed by a hash of its first key column, and these rules apply to each bucket independently::

    output/000000000009-5b21c7d8/degrees.keyed/bucket=3of8/
    output/000000000009-5b21c7d8/degrees.keyed/bucket=5of8.added/

Buckets named like ``3mod8`` use Spark's shuffle hash, so each task of a stateful stream holds exactly one bucket.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, min_by, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from routegraph.core.concurrency import run_concurrently
from routegraph.core.filesystem import create_marker, list_names, write_text
from routegraph.core.reshaping import create_literal_table, union_all
from routegraph.core.scratch import materialize
from routegraph.core.skew import get_shuffle_partitions
from routegraph.sources.csv_tables import read_csv_table, write_csv_table

_MARKER = "_COMMITTED"
_POINTER = "_LATEST"
_ADDED = ".added"
_KEYED = ".keyed"
_VERSION = re.compile(r"(\d{12})-[0-9a-f]{8}")
_OWN_HASH, _SHUFFLE_HASH = "of", "mod"
_HASHES = {_OWN_HASH: xxhash64, _SHUFFLE_HASH: F.hash}

# A bucket is compacted once it has this many segments, which bounds the cost of reading it.
MAX_PIECES = 12


@dataclass(frozen=True)
class BucketLayout:
    """An upserted table's bucket count, segment folders per bucket (newest first) and hash scheme."""

    count: int
    paths: Mapping[int, list[str]]
    scheme: str = _OWN_HASH

    def of(self, key: Sequence[str]) -> Column:
        """Return an expression that computes a row's bucket ID from its first key column."""
        return pmod(_HASHES[self.scheme](key[0]), lit(self.count))

    def touched(self, rows: DataFrame, key: Sequence[str]) -> BucketLayout:
        """Return the layout pruned to the buckets that ``rows`` hash to."""
        bucket_ids = (
            rows.select(self.of(key)).distinct().collect() if self.paths else []
        )
        return replace(
            self,
            paths={
                bucket: self.paths[bucket]
                for (bucket,) in bucket_ids
                if bucket in self.paths
            },
        )

    def layers(self) -> list[list[str]]:
        """Group folders into layers: each bucket's newest, then second newest, etc. Keys are unique within a layer."""
        return [
            list(filter(None, layer)) for layer in zip_longest(*self.paths.values())
        ]


class TableStore:
    """A versioned store of Parquet or CSV tables in one output folder. Assumes a single writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        csv: bool = False,
        schemas: Mapping[str, StructType] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._csv = csv
        self._schemas = dict(schemas or {})
        self._committed: dict[str, list[str]] = {}

    def last_version(self) -> int | None:
        """Return the latest committed version number, if any."""
        return next((number for number, _, _ in self._versions()), None)

    def last_folder(self) -> str | None:
        """Return the subfolder of the latest committed version, if any."""
        return next((folder for _, folder, _ in self._versions()), None)

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[PendingVersion]:
        """Yield a pending version, and commit it only if the block exits without an exception."""
        if number is None:
            latest = self.last_version()
            number = 0 if latest is None else latest + 1
        pending = PendingVersion(
            self, f"{self.folder}/{number:012d}-{uuid.uuid4().hex[:8]}"
        )
        yield pending
        create_marker(self.spark, f"{pending.folder}/{_MARKER}")
        write_text(
            self.spark,
            f"{self.folder}/{_POINTER}",
            pending.folder.rpartition("/")[2] + "\n",
        )

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables in one commit, and return them read back from storage."""
        with self.commit() as pending:
            return pending.replace_all(tables)

    def paths(self, table: str) -> list[str]:
        """Return a table's current segment folders, newest first, or an empty list if it was never written."""
        appended_paths = []
        for _, folder, names in self._versions():
            if table + _ADDED in names:
                appended_paths.append(f"{folder}/{table}{_ADDED}")
            if table in names:
                return [*appended_paths, f"{folder}/{table}"]
        return appended_paths

    def buckets(self, table: str) -> BucketLayout:
        """Return an upserted table's layout. Its bucket count is the shuffle partition count at its first write."""
        schemes = "|".join(_HASHES)
        pattern = re.compile(
            rf"{re.escape(table + _KEYED)}/bucket=(\d+)({schemes})(\d+)({re.escape(_ADDED)})?"
        )
        count = get_shuffle_partitions(self.spark)
        scheme = _OWN_HASH
        paths = defaultdict(list)
        compacted = set()
        for _, folder, names in self._versions():
            for match in filter(None, map(pattern.fullmatch, names)):
                bucket = int(match[1])
                scheme = match[2]
                count = int(match[3])
                if bucket not in compacted:
                    paths[bucket].append(f"{folder}/{match[0]}")
                if not match[4]:
                    compacted.add(bucket)
        return BucketLayout(count, dict(paths), scheme)

    def superseded(self) -> list[str]:
        """Return the committed subfolders that no current table uses, for a retention policy to delete."""
        replaced: set[str] = set()
        unused = []
        for _, folder, names in self._versions():
            segments = set(names) - {_MARKER}
            if replaced and all(
                segment.removesuffix(_ADDED) in replaced for segment in segments
            ):
                unused.append(folder)
            replaced |= segments
        return unused

    def read(
        self, table: str, key: Sequence[str] = (), matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a table's committed rows. A table with a declared schema is empty until its first write.

        For an upserted table, pass ``key`` to get the latest row per key. ``matching`` holds the key values to
        filter by and must include the first key column; only the buckets for those values are read.
        """
        if key:
            layout = self.buckets(table)
            layers = (
                layout if matching is None else layout.touched(matching, key)
            ).layers()
        else:
            layers = [self.paths(table)]
        if not any(layers) and table not in self._schemas:
            raise FileNotFoundError(
                f"No committed rows of the table {table!r} in {self.folder}"
            )
        return get_latest_per_key(
            [self.read_folders(table, folders) for folders in layers or [[]]],
            key,
            matching,
        )

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """Read the given segments of a table in the store's format."""
        if not folders:
            return create_literal_table(self.spark, [], self._schemas[table])
        if self._csv:
            return read_csv_table(self.spark, folders, self._schemas[table])
        reader = (
            self.spark.read.schema(self._schemas[table])
            if table in self._schemas
            else self.spark.read
        )
        return reader.parquet(*folders)

    def write_folder(self, table: str, rows: DataFrame, folder: str) -> int:
        """Write one segment of a table in the store's format, and return its row count."""
        self._schemas[table] = rows.schema
        observation = Observation()
        observed = rows.observe(observation, F.count("*").alias("n"))
        if self._csv:
            write_csv_table(observed, folder)
        else:
            observed.write.parquet(folder)
        return observation.get["n"]

    def write_buckets(
        self, table: str, rows: DataFrame, bucket: Column, folder: str
    ) -> None:
        """Write one segment per non-empty bucket."""
        self._schemas[table] = rows.schema
        rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy(
            "bucket"
        ).parquet(folder)

    def _versions(self) -> Iterator[tuple[int, str, list[str]]]:
        for name in reversed(list_names(self.spark, self.folder)):
            if (match := _VERSION.fullmatch(name)) and (
                names := self._contents(f"{self.folder}/{name}")
            ):
                yield int(match[1]), f"{self.folder}/{name}", names

    def _contents(self, folder: str) -> list[str]:
        """List a version's tables and buckets (empty if uncommitted). Commits are immutable, so listings are cached."""
        if folder not in self._committed:
            names = list_names(self.spark, folder)
            if _MARKER not in names:
                return []
            keyed_dirs = [name for name in names if name.endswith(_KEYED)]
            subpaths = [
                f"{name}/{entry}"
                for name in keyed_dirs
                for entry in list_names(self.spark, f"{folder}/{name}")
            ]
            self._committed[folder] = [
                *(set(names) - set(keyed_dirs)),
                *(name for name in subpaths if "/bucket=" in name),
            ]
        return self._committed[folder]


class PendingVersion:
    """An uncommitted version of the store. ``counts`` holds the number of rows written per table."""

    def __init__(self, store: TableStore, folder: str):
        self.store = store
        self.folder = folder
        self.counts: dict[str, int] = {}

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table with ``rows``, and return them read back from storage."""
        return self._write(table, rows, f"{self.folder}/{table}")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables, writing them concurrently."""
        return run_concurrently(
            self.store.spark,
            {name: partial(self.replace, name, tables[name]) for name in tables},
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table, and return only the appended rows read back from storage."""
        return self._write(table, rows, f"{self.folder}/{table}{_ADDED}")

    def upsert(
        self, table: str, rows: DataFrame, key: Sequence[str], shuffled: bool = False
    ) -> None:
        """Upsert one row per key, writing only those rows and any affected buckets that are due for compaction.

        Set ``shuffled`` if the rows are hash-partitioned by their single key column. A new table then uses these
        partitions as its buckets, and each task writes one file. An existing table keeps its original hash scheme.
        """
        layout = self.store.buckets(table)
        if shuffled and not layout.paths:
            layout = replace(layout, scheme=_SHUFFLE_HASH)
        full_buckets = {
            bucket: paths
            for bucket, paths in layout.paths.items()
            if len(paths) >= MAX_PIECES
        }
        to_compact = replace(layout, paths=full_buckets)
        if to_compact.paths:
            rows = materialize(rows)
            to_compact = to_compact.touched(rows, key)
            rows = get_latest_per_key(
                [
                    rows,
                    *(
                        self.store.read_folders(table, layer)
                        for layer in to_compact.layers()
                    ),
                ],
                key,
            )
        suffix = when(layout.of(key).isin(*to_compact.paths), "").otherwise(_ADDED)
        bucket_name = concat(
            layout.of(key).cast("string"), lit(f"{layout.scheme}{layout.count}"), suffix
        )
        self.store.write_buckets(
            table, rows, bucket_name, f"{self.folder}/{table}{_KEYED}"
        )

    def _write(self, table: str, rows: DataFrame, folder: str) -> DataFrame:
        self.counts[table] = self.store.write_folder(table, rows, folder)
        return self.store.read_folders(table, [folder])


def get_latest_per_key(
    segments: Sequence[DataFrame], key: Sequence[str], matching: DataFrame | None = None
) -> DataFrame:
    """Merge segments, ordered newest first, keeping the latest row per key; see :meth:`TableStore.read`."""
    columns = segments[0].columns
    rows = union_all(
        segment.withColumn("_age", lit(age)) for age, segment in enumerate(segments)
    )
    if matching is not None:
        # Join on a struct for null-safe equality, since key columns may be null.
        lookup_keys = matching.distinct().select(struct("*").alias("_wanted"))
        rows = rows.join(
            lookup_keys, struct(*matching.columns) == col("_wanted"), "left_semi"
        )
    if len(segments) > 1:
        rows = rows.groupBy(*key).agg(
            *[min_by(name, "_age").alias(name) for name in columns if name not in key]
        )
    return rows.select(*columns)
