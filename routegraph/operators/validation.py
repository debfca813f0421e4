"""Integrity checks on a loaded graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, every, isnotnull, isnull, lit, when

from routegraph.core.reshaping import union_all
from routegraph.functions.aggregates import total
from routegraph.graph import AIRLINE, AIRPORT, OPERATES, NodeLabel, RouteGraph
from routegraph.schemas import TABLE_SCHEMAS


def schema_differences(
    graph: RouteGraph,
) -> list[tuple[str, str, str | None, str | None]]:
    """Return ``(table, column, expected type, actual type)`` for each mismatch; None means the column is absent."""
    differences = []
    for table, df in graph.tables().items():
        expected_types = {
            field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS[table]
        }
        actual_types = dict(df.dtypes)
        for column in expected_types | actual_types:
            if expected_types.get(column) != actual_types.get(column):
                differences.append(
                    (
                        table,
                        column,
                        expected_types.get(column),
                        actual_types.get(column),
                    )
                )
    return differences


def integrity_checks(graph: RouteGraph) -> DataFrame:
    """Check for dangling ids, duplicates and missing properties, returning checked and failed row counts per check."""
    n = col("count")
    valid_operates = graph.known(
        graph.operates, AIRPORT, "dep_airport_id", edge_type=OPERATES
    )
    checks = {
        "route_departure_known": _count_dangling_references(
            graph.routes, "dep_airport_id", graph.airports, AIRPORT
        ),
        "route_arrival_known": _count_dangling_references(
            graph.routes, "arr_airport_id", graph.airports, AIRPORT
        ),
        "route_airline_known": _count_dangling_references(
            graph.routes, "airline_id", graph.airlines, AIRLINE
        ),
        "operates_airline_known": _count_dangling_references(
            graph.operates, "airline_id", graph.airlines, AIRLINE
        ),
        "operates_airport_known": _count_dangling_references(
            graph.operates, "dep_airport_id", graph.airports, AIRPORT
        ),
        "operates_distinct": _count_check_results(
            graph.operates.groupBy("airline_id", "dep_airport_id").count(), n, n - 1
        ),
        "airport_city_present": _count_check_results(
            graph.airports, lit(1), isnull("city").cast("int")
        ),
        "airport_country_present": _count_check_results(
            graph.airports, lit(1), isnull("country").cast("int")
        ),
        "airport_name_unique": _count_check_results(
            graph.airports.groupBy("name").count(), n, when(n > 1, n)
        ),
        "airline_connected": _count_dangling_references(
            graph.airlines, "airline_id", valid_operates, AIRLINE
        ),
    }
    return union_all(
        counts.select(
            lit(name).alias("check_name"),
            "n_checked",
            "n_failed",
            (col("n_failed") == 0).alias("passed"),
        )
        for name, counts in checks.items()
    )


def operates_reconciliation(routes: DataFrame, operates: DataFrame) -> DataFrame:
    """Return the airline and departure airport pairs that are missing, stale or duplicated in ``operates``."""
    key_cols = ["airline_id", "dep_airport_id"]
    tagged = routes.select(*key_cols, lit(True).alias("is_route")).unionByName(
        operates.select(*key_cols, lit(False).alias("is_route"))
    )
    counts = (
        tagged.dropna()
        .groupBy(*key_cols)
        .agg(
            count_if("is_route").alias("n_routes"),
            count_if(~col("is_route")).alias("n_operates"),
        )
    )
    problem = (
        when(col("n_operates") == 0, "missing")
        .when(col("n_routes") == 0, "stale")
        .when(col("n_operates") > 1, "repeated")
    )
    return counts.select(
        *key_cols, problem.alias("problem"), "n_routes", "n_operates"
    ).filter(isnotnull("problem"))


def _count_dangling_references(
    df: DataFrame, foreign_key: str, target_df: DataFrame, label: NodeLabel
) -> DataFrame:
    """Count rows with no matching key in ``target_df``. Uses a union and aggregation to avoid hot-key join skew."""
    references = df.select(col(foreign_key).alias("id"), lit(True).alias("is_use"))
    target_ids = target_df.select(
        col(label.key).alias("id"), lit(False).alias("is_use")
    ).dropna()
    aggregations = [count_if("is_use").alias("n"), every("is_use").alias("absent")]
    per_id = references.unionByName(target_ids).groupBy("id").agg(*aggregations)
    return _count_check_results(per_id, col("n"), when(col("absent"), col("n")))


def _count_check_results(
    df: DataFrame, n_checked: Column, n_failed: Column
) -> DataFrame:
    return df.agg(
        total(n_checked).alias("n_checked"), total(n_failed).alias("n_failed")
    )
