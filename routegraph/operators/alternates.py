"""Find alternate airports that could take an airport's traffic if it closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, zeroifnull

from routegraph.core.ordering import top_k_per_group
from routegraph.core.scratch import materialize
from routegraph.core.skew import join_aggregate
from routegraph.graph import RouteGraph
from routegraph.operators.nearest import LOCATION, find_nearest_points


def add_airport_coordinates(airports: DataFrame, registry: DataFrame) -> DataFrame:
    """Add coordinates from the first registry entry with the same name and country.

    Closed airports and entries with invalid coordinates are ignored.
    """
    is_usable = (
        (F.abs("latitude") <= 90)
        & (F.abs("longitude") <= 180)
        & ~col("kind").eqNullSafe("closed")
    )
    entries = registry.filter(is_usable).groupBy("name", "country")
    coordinates = entries.agg(
        *[min_by(name, "registry_id").alias(name) for name in LOCATION]
    )
    return join_aggregate(airports, coordinates, ["name", "country"], "left").select(
        *airports.columns, *LOCATION
    )


def alternate_airports(
    graph: RouteGraph, coordinates: DataFrame, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest other airports with outbound routes for each ``airport_id, latitude, longitude`` row.

    Returns ``airport_id, position, alternate_id, distance_km``, the airport's own ``n_destinations``, and
    ``n_covered``, the number of those destinations that are served by the alternate or are the alternate itself.
    """
    arcs = materialize(
        graph.arcs().filter(col("src") != col("dst")).select("src", "dst")
    )
    out_degrees = arcs.groupBy(col("src").alias("airport_id")).agg(
        count("*").alias("n_destinations")
    )
    airports = materialize(
        coordinates.select("airport_id", *LOCATION).join(
            out_degrees, "airport_id", "left"
        )
    )
    candidates = airports.filter(isnotnull("n_destinations")).withColumnRenamed(
        "airport_id", "point_id"
    )
    # Fetch k + 1 neighbors because one may be the airport itself.
    nearest = find_nearest_points(airports, candidates, k + 1).withColumnRenamed(
        "point_id", "alternate_id"
    )
    neighbors = join_aggregate(airports, nearest, LOCATION).filter(
        col("airport_id") != col("alternate_id")
    )
    alternates = materialize(
        top_k_per_group(neighbors, ["airport_id"], ["position"], k)
    )
    pair_keys = ["airport_id", "alternate_id"]

    alternate_routes = arcs.union(candidates.select("point_id", "point_id")).toDF(
        "alternate_id", "dst"
    )
    required_routes = arcs.toDF("airport_id", "dst").join(
        alternates.select(*pair_keys), "airport_id"
    )
    covered_routes = required_routes.join(
        alternate_routes, ["alternate_id", "dst"], "left_semi"
    )
    coverage = covered_routes.groupBy(*pair_keys).agg(count("*").alias("n_covered"))
    counts = [zeroifnull(name).alias(name) for name in ("n_destinations", "n_covered")]
    return alternates.join(coverage, pair_keys, "left").select(
        "airport_id", "position", "alternate_id", "distance_km", *counts
    )
