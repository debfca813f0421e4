"""Commit each micro-batch of a stream to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from routegraph.core.scratch import create_scratch_folder, scratch_scope
from routegraph.sources.store import PendingVersion, TableStore


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and the main table it maintains."""

    query: StreamingQuery
    store: TableStore
    table: str
    key: Sequence[str] = ()

    def current(self) -> DataFrame:
        """Return the main table as of the last committed batch."""
        return self.store.read(self.table, self.key)

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, and return the main table."""
        self.query.awaitTermination()
        return self.current()


def open_store(
    spark: SparkSession, output: str, tables: Mapping[str, str | StructType]
) -> TableStore:
    """Open a store with declared schemas, so that its tables read as empty before the first batch."""
    schemas = {
        name: StructType.fromDDL(schema) if isinstance(schema, str) else schema
        for name, schema in tables.items()
    }
    return TableStore(spark, output, schemas=schemas)


def commit_batches(
    stream: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, PendingVersion], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` for each micro-batch.

    The query triggers every ``interval`` or, if none is given, processes the available input and stops.
    Batch n becomes version n + 1 of the store; version 0 is reserved for a job's initial tables. On
    restart Spark replays the last batch, which is written only if its version was not committed.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if (store.last_version() or 0) > batch_id:
            # An already committed batch must still run in full, so that its stateful operators save their state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.commit(batch_id + 1) as pending:
            write_batch(batch, pending)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_batch).start()


def materialize_batch(batch: DataFrame, store: TableStore) -> DataFrame:
    """Materialize a stateful batch so that it runs only once, and read it back in the store's session.

    Spark disables adaptive query execution in the stream's own session, which also disables skew join optimization.
    """
    folder = create_scratch_folder(store.spark, "batch")
    batch.write.mode("append").parquet(folder)
    return store.spark.read.schema(batch.schema).parquet(folder)


def add_to_stored_totals(
    store: TableStore, table: str, key: Sequence[str], increments: DataFrame
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, which is read twice. Other keys are not shuffled."""
    stored = store.read(table, key, matching=increments.select(*key)).select(
        *increments.columns
    )
    value_columns = [name for name in increments.columns if name not in key]
    return (
        increments.unionByName(stored)
        .groupBy(*key)
        .agg(*[F.sum(name).alias(name) for name in value_columns])
    )
