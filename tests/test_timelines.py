"""Tests for route timelines with and without hot keys (routes with too many changes for one task)."""

from pyspark.sql.functions import lit

from routegraph.core import skew
from routegraph.core.reshaping import union_all
from routegraph.operators import history
from routegraph.operators.merging import route_states
from routegraph.queries import operations_sql
from routegraph.sources.tables import read_table
from tests.support.tables import assert_rows, run_sql


def load_route_versions(spark, data_dir):
    routes, changes = (
        read_table(spark, data_dir, name) for name in ("routes", "route_changes")
    )
    states = union_all(
        [routes.withColumn("deleted", lit(False)), route_states(changes)]
    )
    return history.build_route_versions(history.build_timelines(states))


def test_routes_with_few_changes_are_shuffled_once(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(history, "number_rows", None)
    versions = load_route_versions(spark, data_dirs["odd"])
    assert (
        versions._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_rows(
        versions, run_sql(data_dirs["odd"], operations_sql.ROUTE_HISTORY_JOB)[1]
    )


def test_splitting_hot_routes_across_tasks_preserves_versions(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 20)
    assert_rows(
        load_route_versions(spark, data_dirs["odd"]),
        run_sql(data_dirs["odd"], operations_sql.ROUTE_HISTORY_JOB)[1],
    )
