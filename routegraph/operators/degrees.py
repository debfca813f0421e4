"""Degree statistics and distributions for airports.

An airport's *degree* is its number of incident route edges. A self-loop counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    ln,
    map_from_arrays,
    nullif,
    percentile_approx,
    struct,
    try_divide,
    zeroifnull,
)

from routegraph.core.ordering import add_running_totals, top_k
from routegraph.core.reshaping import union_all
from routegraph.core.skew import join_aggregate
from routegraph.graph import RouteGraph

MAJOR_HUB_DEGREE = 100


def explode_endpoints() -> Column:
    """Explode an edge into one ``airport_id`` row per endpoint; the second endpoint of a self-loop is null."""
    return explode(
        array("dep_airport_id", nullif("arr_airport_id", "dep_airport_id"))
    ).alias("airport_id")


def total_degrees(graph: RouteGraph) -> DataFrame:
    """Compute each airport's ``degree`` (0 if isolated) with a single shuffle of pre-aggregated counts."""
    endpoints = (
        graph.edges().select(explode_endpoints(), lit(1).alias("touches")).dropna()
    )
    with_isolated = endpoints.unionByName(
        graph.airports.select("airport_id", lit(0).alias("touches"))
    )
    return with_isolated.groupBy("airport_id").agg(F.sum("touches").alias("degree"))


def degrees(graph: RouteGraph) -> DataFrame:
    """Compute each airport's out-degree, in-degree, degree and distinct neighbour count (excluding itself)."""

    def build_endpoint(
        airport_column: str, neighbour_column: str, is_outgoing: bool
    ) -> Column:
        neighbour = nullif(neighbour_column, airport_column).alias("other")
        return struct(
            col(airport_column).alias("airport_id"),
            neighbour,
            lit(is_outgoing).alias("leaves"),
        )

    dep, arr = "dep_airport_id", "arr_airport_id"
    endpoints = graph.edges().select(
        inline(array(build_endpoint(dep, arr, True), build_endpoint(arr, dep, False)))
    )
    return (
        union_all([endpoints, graph.airports.select("airport_id")])
        .groupBy("airport_id")
        .agg(
            count_if("leaves").alias("out_degree"),
            count_if(~col("leaves")).alias("in_degree"),
            count_if(col("leaves") | isnotnull("other")).alias("degree"),
            count_distinct("other").alias("n_neighbours"),
        )
    )


def largest_airports(graph: RouteGraph, k: int | None) -> DataFrame:
    """Return the top ``k`` airports by degree with their properties, breaking ties by name, then id."""
    return top_k(
        graph.airports.join(total_degrees(graph), "airport_id"),
        "degree",
        k,
        ["name", "airport_id"],
    )


def top_hubs(graph: RouteGraph, k: int | None = 10) -> DataFrame:
    """Return the airports with the most departing and arriving routes, excluding isolated airports."""
    return (
        largest_airports(graph, k)
        .filter(col("degree") > 0)
        .select(
            col("name").alias("airport"),
            "city",
            "country",
            col("degree").alias("total_connections"),
        )
    )


def degree_summary(graph: RouteGraph, hub_degree: int = MAJOR_HUB_DEGREE) -> DataFrame:
    """Return one row of degree statistics across all airports."""
    return total_degrees(graph).agg(
        count("*").alias("total_airports"),
        avg("degree").alias("mean_connections"),
        F.max("degree").alias("max_connections"),
        F.min("degree").alias("min_connections"),
        count_if(col("degree") >= hub_degree).alias("major_hubs"),
    )


def degree_quantiles(
    graph: RouteGraph, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate degree percentiles using a mergeable sketch, with a rank error of at most 0.01 percentage points."""
    estimates = percentile_approx(
        "degree", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        total_degrees(graph)
        .agg(map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"))
        .select(explode("estimates").alias("percentile", "degree"))
    )


def degree_distribution(graph: RouteGraph) -> DataFrame:
    """Count airports per degree, with the cumulative shares of airports and connections at or above that degree."""
    histogram = (
        total_degrees(graph).groupBy("degree").agg(count("*").alias("n_airports"))
    )
    cumulative = add_running_totals(
        histogram,
        [desc("degree")],
        {
            "n_at_least": col("n_airports"),
            "connections": col("degree") * col("n_airports"),
        },
    )

    def share_of_total(column: str) -> Column:
        return try_divide(column, cumulative.agg(F.max(column)).scalar())

    return cumulative.select(
        "degree",
        "n_airports",
        "n_at_least",
        share_of_total("n_at_least").alias("airport_share"),
        share_of_total("connections").alias("connection_share"),
    )


def power_law_fit(
    graph: RouteGraph, min_degrees: Sequence[int] = (10, 20, 50, 100)
) -> DataFrame:
    """Fit a power law to the degrees at or above each cutoff in ``min_degrees`` (Clauset, Shalizi and Newman, 2009).

    ``alpha`` is the maximum-likelihood exponent, and ``max_gap`` is the Kolmogorov-Smirnov distance of the fit.
    """
    cutoffs = explode(lit(list(min_degrees))).alias("min_degree")
    tails = degree_distribution(graph).select(
        "degree", "n_airports", "n_at_least", cutoffs
    )
    tails = tails.filter(col("degree") >= col("min_degree"))
    scale = col("min_degree") - 0.5
    fits = tails.groupBy("min_degree").agg(
        F.sum("n_airports").alias("n_tail"),
        (
            1
            + F.sum("n_airports") / F.sum(col("n_airports") * ln(col("degree") / scale))
        ).alias("alpha"),
    )
    deviation = F.abs(
        col("n_at_least") / col("n_tail")
        - F.pow((col("degree") - 0.5) / scale, 1 - col("alpha"))
    )
    deviations = join_aggregate(tails, fits, ["min_degree"]).select(
        "min_degree", "n_tail", "alpha", deviation.alias("gap")
    )
    with_empty_tails = union_all(
        [deviations, graph.airports.sparkSession.range(1).select(cutoffs)]
    )
    return with_empty_tails.groupBy("min_degree").agg(
        zeroifnull(F.max("n_tail")).alias("n_tail"),
        F.max("alpha").alias("alpha"),
        F.max("gap").alias("max_gap"),
    )
