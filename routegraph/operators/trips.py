"""Find connections of up to three flights for a batch of trip requests.

Expanding every origin through a hub would visit most airports once per origin. Instead, a request
is modeled as an arc from its destination back to its origin, which turns each three-flight path into
a 4-cycle. The cycle is split into two 2-hop paths at its highest-degree airport, and a 2-hop path is
only built if its middle airport is not its highest-degree one. A hub is never expanded for a
lower-degree airport, and every path is found exactly once (Chiba and Nishizeki, 1985).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize
from routegraph.core.skew import (
    shard_ids,
    join_aggregate,
    one_shard,
    shard_count,
    repartition_by_key,
)
from routegraph.graph import AIRPORT, RouteGraph

TRIP = ["origin_id", "destination_id"]
ARCS_PER_SHARD = 2_000
_ARCS_AT_THE_ENDS = {
    "outward": ("origin_id", "destination_id"),
    "homeward": ("destination_id", "origin_id"),
    "origin_loop": ("origin_id", "origin_id"),
    "destination_loop": ("destination_id", "destination_id"),
}


def get_valid_trips(graph: RouteGraph, requests: DataFrame) -> DataFrame:
    """Return the distinct requested pairs of two different known airports, with ``n_requests``."""
    trips = requests.groupBy(*TRIP).agg(count("*").alias("n_requests"))
    return graph.known(
        trips.filter(col("origin_id") != col("destination_id")), AIRPORT, *TRIP
    )


def trip_path_counts(graph: RouteGraph, requests: DataFrame) -> DataFrame:
    """Count the distinct airport sequences with one, two and three flights for each requested pair.

    A path may revisit an airport but never uses an edge twice.
    """
    trips = get_valid_trips(graph, requests)
    flights, return_arcs = _orient_by_degree(
        graph.arcs().withColumnRenamed("multiplicity", "weight"), trips
    )
    segment_counts = (
        union_all([_join_two_hop_paths(flights, flights), flights])
        .groupBy("src", "dst")
        .agg(
            count("via").alias("n_via"),
            F.max(when(isnull("via"), col("weight"))).alias("n_edges"),
        )
    )
    endpoint_lookups = [
        struct(lit(kind).alias("kind"), col(src).alias("src"), col(dst).alias("dst"))
        for kind, (src, dst) in _ARCS_AT_THE_ENDS.items()
    ]
    lookups = union_all(
        [
            _build_partial_itineraries(flights, return_arcs),
            return_arcs.select(*TRIP, inline(array(*endpoint_lookups))),
        ]
    )
    counts = (
        join_aggregate(lookups, segment_counts, ["src", "dst"])
        .groupBy(*TRIP)
        .agg(
            count(when(col("from_smaller_end"), col("n_edges"))).alias("two_hops"),
            F.sum(when(isnull("kind"), col("n_via"))).alias("walks"),
            *[
                F.max(when(col("kind") == kind, col("n_edges"))).alias(kind)
                for kind in _ARCS_AT_THE_ENDS
            ],
        )
    )

    def to_indicator(condition: Column) -> Column:
        return when(condition, 1).otherwise(0).cast("bigint")

    # Only A-A-A-B, A-B-B-B and A-B-A-B repeat an arc; exclude them if that arc has no parallel edges.
    has_direct = to_indicator(isnotnull("outward"))
    n_invalid_walks = (
        to_indicator(col("origin_loop") == 1)
        + to_indicator(col("destination_loop") == 1)
        + to_indicator((col("outward") == 1) & isnotnull("homeward"))
    )
    return trips.join(counts, TRIP, "left").select(
        *TRIP,
        "n_requests",
        has_direct.alias("one_hop"),
        zeroifnull("two_hops").alias("two_hops"),
        (zeroifnull("walks") - has_direct * n_invalid_walks).alias("three_hops"),
    )


def trip_best_itineraries(graph: RouteGraph, requests: DataFrame) -> DataFrame:
    """Return the fastest itinerary of at most three flights for each request, or nulls if there is none.

    Ties are broken by fewest flights, then by lowest stop ids.
    """
    flights, return_arcs = _orient_by_degree(
        graph.legs(), get_valid_trips(graph, requests)
    )
    whole_trips = return_arcs.select(*TRIP, *TRIP).toDF(*TRIP, "src", "dst")
    partial_itineraries = materialize(
        union_all([_build_partial_itineraries(flights, return_arcs), whole_trips])
    )
    # Weights are positive, so a walk that revisits an airport is never the shortest and needs no filter.
    shortest_segments = (
        union_all([_join_two_hop_paths(flights, flights), flights])
        .join(partial_itineraries, ["src", "dst"], "left_semi")
        .groupBy("src", "dst", isnull("via"))
        .agg(F.min(struct("weight", "via")).alias("span"))
        .select("src", "dst", "span")
    )
    stops = array_compact(array("first_stop", "span.via", "last_stop"))
    itinerary = struct(
        (zeroifnull("weight") + col("span.weight")).alias("total_minutes"),
        (size(stops) + 1).alias("hops"),
        get(stops, 0).alias("via1_id"),
        get(stops, 1).alias("via2_id"),
    )
    best_itineraries = (
        join_aggregate(partial_itineraries, shortest_segments, ["src", "dst"])
        .groupBy(*TRIP)
        .agg(F.min(itinerary).alias("best"))
    )
    return join_aggregate(requests, best_itineraries, TRIP, "left").select(
        "request_id", "best.*"
    )


@dataclass(frozen=True)
class TripCoverageChecker:
    """Check trip coverage using precomputed arcs and node degrees that are reused across batches."""

    arcs: DataFrame
    fans: DataFrame

    @classmethod
    def of(cls, graph: RouteGraph) -> TripCoverageChecker:
        """Merge the graph's parallel edges and count the arcs at each airport."""
        arcs = materialize(graph.arcs().select("src", "dst"))
        endpoints = arcs.select(explode(array("src", "dst")).alias("node")).unionByName(
            graph.nodes()
        )
        return cls(arcs, materialize(endpoints.groupBy("node").count()))

    def classify(self, requests: DataFrame) -> DataFrame:
        """Add each request's ``coverage``: invalid, direct, one_stop or longer_or_none.

        The search for one-stop connections starts from the trip's lower-degree endpoint.
        """
        trips = materialize(
            requests.select(*TRIP)
            .filter(col("origin_id") != col("destination_id"))
            .distinct()
            .join(self.fans.toDF("origin_id", "origin_fan"), "origin_id")
            .join(self.fans.toDF("destination_id", "destination_fan"), "destination_id")
            .select(
                *TRIP, (col("origin_fan") <= col("destination_fan")).alias("forwards")
            )
        )
        departures = trips.filter("forwards").join(
            self.arcs.toDF("origin_id", "stop"), "origin_id"
        )
        arrivals = trips.filter(~col("forwards")).join(
            self.arcs.toDF("stop", "destination_id"), "destination_id"
        )
        candidate_arcs = union_all(
            df.toDF(*TRIP, "src", "dst", "flights")
            for df in (
                trips.select(*TRIP, *TRIP, lit(1)),
                departures.select(*TRIP, "stop", "destination_id", lit(2)),
                arrivals.select(*TRIP, "origin_id", "stop", lit(2)),
            )
        )
        min_flights = F.min("flights")
        coverage = (
            when(min_flights == 1, "direct")
            .when(min_flights == 2, "one_stop")
            .otherwise("longer_or_none")
        )
        matched_arcs = candidate_arcs.join(self.arcs, ["src", "dst"], "left_semi")
        trip_coverage = (
            union_all([matched_arcs, trips])
            .groupBy(*TRIP)
            .agg(coverage.alias("coverage"))
        )
        return join_aggregate(requests, trip_coverage, TRIP, "left").fillna(
            {"coverage": "invalid"}
        )


def _orient_by_degree(arcs: DataFrame, trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the flights and the trips' return arcs, flagged ``rising`` if ``dst`` is higher by (degree, id)."""
    return_arcs = trips.select(
        *TRIP, col("destination_id").alias("src"), col("origin_id").alias("dst")
    )
    all_arcs = materialize(union_all([arcs, return_arcs]))
    degrees = materialize(
        all_arcs.select(explode(array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
    )
    oriented = materialize(
        all_arcs.join(degrees.toDF("src", "src_load"), "src")
        .join(degrees.toDF("dst", "dst_load"), "dst")
        .withColumn("rising", array("src_load", "src") < array("dst_load", "dst"))
    )
    return oriented.filter(isnull("origin_id")).drop(*TRIP), oriented.filter(
        isnotnull("origin_id")
    )


def _join_two_hop_paths(first_arcs: DataFrame, second_arcs: DataFrame) -> DataFrame:
    """Join arcs into 2-hop paths ``src, via, dst, weight``, except where ``via`` is the highest-degree airport.

    At least one of the two arcs therefore links ``via`` to a higher-degree airport, and such arcs are few.
    To limit skew, they are replicated to every shard of a hub, while its other arcs are split across the shards.
    """

    def assign_shards(
        degree_col: str, neighbor_col: str, is_replicated: Column
    ) -> Column:
        n_shards = shard_count(degree_col, ARCS_PER_SHARD)
        return explode(
            when(is_replicated, shard_ids(n_shards)).otherwise(
                array(one_shard(neighbor_col, n_shards))
            )
        )

    allowed_orientations = when(col("first_rising"), lit([True])).otherwise(
        lit([True, False])
    )
    incoming = (
        first_arcs.withColumnsRenamed(
            {"dst": "via", "weight": "first_weight", "rising": "first_rising"}
        )
        .select(
            "src",
            "via",
            "dst_load",
            "first_weight",
            "first_rising",
            explode(allowed_orientations).alias("rising"),
        )
        .withColumn("shard", assign_shards("dst_load", "src", ~col("rising")))
    )
    outgoing = second_arcs.select(
        col("src").alias("via"),
        "dst",
        "weight",
        "rising",
        assign_shards("src_load", "dst", col("rising")).alias("shard"),
    )
    join_keys = ["via", "rising", "shard"]
    paths = repartition_by_key(incoming, *join_keys).join(outgoing, join_keys)
    return paths.withColumn("weight", zeroifnull("first_weight") + zeroifnull("weight"))


def _build_partial_itineraries(flights: DataFrame, return_arcs: DataFrame) -> DataFrame:
    """Return trips with their first or last flight fixed, and the remaining segment as ``src, dst``.

    Rows flagged ``from_smaller_end`` cover every flight at the trip's lower-degree endpoint, so completing
    them with a single flight finds each one-stop connection exactly once.
    """
    segment_cols = [col("dst").alias("src"), col("src").alias("dst"), "weight"]
    with_last_flight = _join_two_hop_paths(flights, return_arcs).select(
        col("dst").alias("origin_id"),
        col("via").alias("destination_id"),
        *segment_cols,
        col("src").alias("last_stop"),
        col("rising").alias("from_smaller_end"),
    )
    with_first_flight = _join_two_hop_paths(return_arcs, flights).select(
        col("via").alias("origin_id"),
        col("src").alias("destination_id"),
        *segment_cols,
        col("dst").alias("first_stop"),
        (~col("first_rising")).alias("from_smaller_end"),
    )
    return union_all([with_last_flight, with_first_flight])
