"""Streaming job that checks incoming trip requests against the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from routegraph.core.scratch import materialize
from routegraph.functions.routes import utc_date
from routegraph.graph import RouteGraph
from routegraph.operators.trips import TripCoverageChecker
from routegraph.sources.store import PendingVersion
from routegraph.streaming.runner import (
    StreamJob,
    add_to_stored_totals,
    commit_batches,
    open_store,
)


def follow_trip_coverage(
    requests: DataFrame, graph: RouteGraph, output: str, interval: str | None = None
) -> StreamJob:
    """Count requests per UTC day in ``daily_coverage`` as direct, one-stop, multi-stop/unreachable or invalid."""
    key = ["request_date", "coverage"]
    schemas = {
        "daily_coverage": "request_date date, coverage string, n_requests bigint"
    }
    store = open_store(requests.sparkSession, output, schemas)
    checker = TripCoverageChecker.of(graph)

    def write_batch(batch: DataFrame, pending: PendingVersion) -> None:
        classified = checker.classify(batch).withColumn(
            "request_date", utc_date("requested_at")
        )
        increments = materialize(
            classified.groupBy(*key).agg(count("*").alias("n_requests"))
        )
        pending.upsert(
            "daily_coverage",
            add_to_stored_totals(store, "daily_coverage", key, increments),
            key,
        )

    return StreamJob(
        commit_batches(requests, store, write_batch, interval=interval),
        store,
        "daily_coverage",
        key,
    )
