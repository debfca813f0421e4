"""Publish the impact of airport closures on requested trips and on each airport's traffic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from routegraph.algorithms.trip_lengths import fewest_hops
from routegraph.core.concurrency import run_concurrently
from routegraph.core.scratch import materialize, scratch_scope
from routegraph.core.skew import join_broadcast_or_salted
from routegraph.graph import AIRPORT, Endpoint, RouteGraph
from routegraph.operators.alternates import alternate_airports, add_airport_coordinates
from routegraph.operators.nearest import LOCATION
from routegraph.sources.store import TableStore

_PAIR_KEY = ["origin", "destination"]


@scratch_scope()
def run_airspace_closure(
    graph: RouteGraph, requests: DataFrame, country: str, output: str
) -> DataFrame:
    """Publish ``trip_outcomes``: each request's fewest flights before and after all airports of a country close.

    Its ``outcome`` is the first that applies of ``invalid`` (an end is no airport, or both are the same),
    ``unserved``, ``end_closed``, ``cut_off``, ``longer`` and ``unaffected``. Each distinct pair is searched once.
    """
    trips = requests.select("request_id", "origin_id", "destination_id").toDF(
        "request_id", *_PAIR_KEY
    )
    pairs = (
        trips.filter(col("origin") != col("destination")).select(*_PAIR_KEY).distinct()
    )
    pairs, arcs = _flag_closed_pairs(graph, pairs, country), _flag_closed_pairs(
        graph, graph.arcs().select("src", "dst"), country
    )
    open_inputs = [df.filter(~col("is_closed")) for df in (arcs, pairs)]
    searches = {
        "hops_before": partial(fewest_hops, arcs, pairs),
        "hops_after": partial(fewest_hops, *open_inputs),
    }
    for name, hop_counts in run_concurrently(requests.sparkSession, searches).items():
        pairs = pairs.join(
            hop_counts.withColumnRenamed("hops", name), _PAIR_KEY, "left"
        )

    hops_before, hops_after = map(col, searches)
    outcome = (
        when(isnull("is_closed"), "invalid")
        .when(hops_before.isNull(), "unserved")
        .when(col("is_closed"), "end_closed")
        .when(hops_after.isNull(), "cut_off")
        .when(hops_after > hops_before, "longer")
        .otherwise("unaffected")
    )
    trips_with_hops = join_broadcast_or_salted(
        trips, materialize(pairs), _PAIR_KEY, "request_id", "left"
    )
    outcomes = trips_with_hops.select(
        "request_id", hops_before, hops_after, outcome.alias("outcome")
    )
    return TableStore(requests.sparkSession, output).publish(
        {"trip_outcomes": outcomes}
    )["trip_outcomes"]


@scratch_scope()
def run_alternate_airports(
    graph: RouteGraph, registry: DataFrame, output: str, k: int = 3
) -> DataFrame:
    """Publish each airport's ``k`` nearest ``alternates``, and airports missing from the registry as ``unlocated``."""
    airports = materialize(add_airport_coordinates(graph.airports, registry))
    tables = {
        "alternates": alternate_airports(
            graph, airports.dropna(subset=list(LOCATION)), k
        ),
        "unlocated": airports.filter(isnull("latitude")).drop(*LOCATION),
    }
    return TableStore(registry.sparkSession, output).publish(tables)["alternates"]


def _flag_closed_pairs(graph: RouteGraph, pairs: DataFrame, country: str) -> DataFrame:
    """Keep the pairs of known airport ids, and set ``is_closed`` if either airport is in ``country``."""
    endpoint_cols, enriched = pairs.columns, pairs
    for column in endpoint_cols:
        enriched = graph.with_properties(
            enriched, Endpoint(column, AIRPORT, column), ["country"]
        )
    src_closed, dst_closed = (
        col(f"{column}_country").eqNullSafe(country) for column in endpoint_cols
    )
    return materialize(
        enriched.select(*endpoint_cols, (src_closed | dst_closed).alias("is_closed"))
    )
