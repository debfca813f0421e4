"""Maintain the full version history of each route (SCD Type 2) for point-in-time queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize, scratch_scope, stage
from routegraph.operators.history import MOMENT, build_timelines, build_route_versions
from routegraph.operators.merging import route_states
from routegraph.schemas import TABLE_SCHEMAS
from routegraph.sources.store import TableStore

log = logging.getLogger(__name__)

_TABLE = "route_history"
_HISTORY_COLUMNS_DDL = "changed_at timestamp, change_id bigint, deleted boolean, version int, valid_to timestamp, ended_by string"


@scratch_scope()
def run_route_history(routes: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of changes into the history in ``output``, and return all route versions.

    The first run initializes the history from ``routes``; later runs ignore them. Changes may be out of order or
    duplicated. A run reads only the buckets of the affected routes and writes only new or changed rows, so a
    late-arriving change revises past validity periods and a replayed batch writes nothing.
    """
    store = _open_history_store(changes.sparkSession, output)
    if store.last_version() is None:
        updates = build_timelines(
            union_all([routes.withColumn("deleted", lit(False)), route_states(changes)])
        )
    else:
        existing = materialize(store.read(_TABLE, MOMENT, changes.select("route_id")))
        updates = (
            build_timelines(union_all([existing, route_states(changes)]))
            .select(*existing.columns)
            .subtract(existing)
        )
    staged_updates = stage(updates)
    log.info("%d moments of the route history are new or revised", staged_updates.count)
    if staged_updates.count:
        with store.commit() as pending_version:
            pending_version.upsert(_TABLE, staged_updates.rows, MOMENT)
    return read_route_history(changes.sparkSession, output)


def read_route_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored versions of all routes; see :func:`routegraph.operators.history.routes_as_of`."""
    return build_route_versions(_open_history_store(spark, output).read(_TABLE, MOMENT))


def _open_history_store(spark: SparkSession, output: str) -> TableStore:
    return TableStore(
        spark,
        output,
        schemas={
            _TABLE: StructType(
                [*TABLE_SCHEMAS["routes"], *StructType.fromDDL(_HISTORY_COLUMNS_DDL)]
            )
        },
    )
