"""Link prediction: recommend new routes for each airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from routegraph.core.ordering import top_k_per_group, number_rows
from routegraph.core.reports import report
from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize
from routegraph.core.skew import (
    join_aggregate,
    every_shard,
    join_exploded,
    shard_count,
    repartition_by_key,
)
from routegraph.functions.aggregates import total
from routegraph.functions.routes import unordered_pair
from routegraph.graph import RouteGraph
from routegraph.learning.backoff import Predictions

# Added to the peer group size, so small groups provide weaker evidence than large ones.
_SMOOTHING = 2
# Membership weights are integers up to this value, so their sums do not depend on row order.
_FULL_WEIGHT = 1000
_EVERYONE = 0
PLACES_PER_PAGE = 10_000


def recommend_routes(graph: RouteGraph, k: int = 5) -> DataFrame:
    """Return the top ``k`` new neighbours for each connected airport as ``position, candidate_id, score``.

    An airport belongs to several peer groups: one for each neighbour it feeds, containing all feeders of that
    neighbour; one for its country; and a global group. Of two adjacent airports, the lower-degree one is the feeder,
    so every route counts while hubs belong to few groups. A feeder's membership weight is its route count to that
    neighbour relative to its highest route count to any neighbour. A candidate's score is the weighted share of a
    group that flies to it, times the airport's own membership weight, maximised over the airport's groups.

    The result is exact without scoring all pairs. Only the airport itself and its existing neighbours are
    excluded, so its top ``k`` fall within the first ``k + degree + 1`` positions of each group's ranking.
    """
    arcs = materialize(graph.arcs(undirected=True).filter(col("src") != col("dst")))
    peers = materialize(_peer_groups(graph, arcs))
    peer_destinations = arcs.join(peers, "src").select("group", "dst", "weight")
    all_destinations = graph.nodes().select(
        lit(_EVERYONE).alias("group"), col("node").alias("dst")
    )
    candidates = union_all([peer_destinations, all_destinations]).groupBy(
        "group", "dst"
    )
    popularity = materialize(candidates.agg(total("weight").alias("served")))
    rankings = number_rows(
        popularity, [desc("served"), "dst"], "place", within=["group"]
    )
    share = col("served") / (col("group_weight") + _SMOOTHING * _FULL_WEIGHT)
    scores = (
        join_exploded(_required_rank_positions(peers, k), rankings, ["group", "place"])
        .filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(F.max(col("weight") / _FULL_WEIGHT * share).alias("score"))
        .join(arcs, ["src", "dst"], "left_anti")
    )
    top_k = top_k_per_group(scores, ["src"], [desc("score"), "dst"], k)
    return top_k.select(
        col("src").alias("airport_id"),
        "position",
        col("dst").alias("candidate_id"),
        "score",
    )


def predict_new_routes(graph: RouteGraph, held_out: Column, k: int = 5) -> Predictions:
    """Recommend from the routes not matching ``held_out``, scored by recall on the held-out airport pairs."""
    held_out = held_out.eqNullSafe(True)
    recommendations = materialize(
        recommend_routes(graph.with_routes(graph.routes.filter(~held_out)), k)
    )
    test_pairs = (
        graph.with_routes(graph.routes.filter(held_out))
        .neighbours()
        .filter(col("src") < col("dst"))
    )
    predicted_pairs = recommendations.select(
        *unordered_pair("airport_id", "candidate_id", ("src", "dst"))
    ).distinct()
    outcomes = test_pairs.join(
        predicted_pairs.withColumn("found", lit(1)), ["src", "dst"], "left"
    )
    recall, n_tested = outcomes.agg(avg(zeroifnull("found")), count("*")).first()
    report(
        recommendations.sparkSession,
        "hidden_routes_found",
        score=recall,
        n_tested=n_tested,
    )
    return Predictions(recommendations, recall, n_tested)


def _peer_groups(graph: RouteGraph, arcs: DataFrame) -> DataFrame:
    """Return one ``src, group, weight, n_neighbours`` row per group membership of each connected airport."""
    max_multiplicity = F.max("multiplicity").alias("busiest")
    degrees = materialize(
        arcs.groupBy("src").agg(count("*").alias("n_neighbours"), max_multiplicity)
    )
    arcs_with_degrees = arcs.join(degrees, "src").join(
        degrees.drop("busiest").toDF("dst", "n_beyond"), "dst"
    )
    weight = ceil(_FULL_WEIGHT * col("multiplicity") / col("busiest")).alias("weight")
    feeders = arcs_with_degrees.filter("n_neighbours <= n_beyond").select(
        "src", xxhash64("dst").alias("group"), weight
    )
    country_group = when(isnotnull("country"), xxhash64("country"))
    geo_groups = explode(array(country_group, lit(_EVERYONE)))
    memberships = feeders.union(
        graph.airports.select("airport_id", geo_groups, lit(_FULL_WEIGHT))
    ).dropna()
    return memberships.join(degrees.drop("busiest"), "src")


def _required_rank_positions(peers: DataFrame, k: int) -> DataFrame:
    """Explode each membership into the ranks (``place``) it needs from its group, in pages to limit skew from hubs."""
    group_weights = peers.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    max_rank = col("n_neighbours") + 1 + k
    offset = col("page") * PLACES_PER_PAGE
    pages = join_aggregate(peers, group_weights, ["group"]).withColumn(
        "page", every_shard(shard_count(max_rank, PLACES_PER_PAGE))
    )
    ranks = sequence(offset + 1, least(offset + PLACES_PER_PAGE, max_rank))
    return repartition_by_key(pages, "src", "page").withColumn("place", explode(ranks))
