"""Exact overlaps between airline networks, avoiding a full self-join on hot airport pairs.

An airline's *network* is the set of unordered airport pairs it serves. The ``crowd`` column holds the
number of airlines serving a pair: the pair is *hot* if this exceeds a threshold, and *cold* otherwise.
A self-join on cold pairs has bounded fan-out, so it is linear in the number of routes. On hot pairs it
would be quadratic, so those are only looked up for existing candidates, pruned by a bound, or counted
with bitmaps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from routegraph.core.ordering import top_k_per_group, number_rows
from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize, stage
from routegraph.core.skew import (
    join_aggregate,
    every_shard,
    join_exploded,
    one_shard,
    shard_count,
    repartition_by_key,
    with_group_total,
)
from routegraph.functions.aggregates import total
from routegraph.functions.routes import unordered_pair
from routegraph.graph import AIRLINE, RouteGraph

PAIR_KEY = ["lo", "hi"]
HOT_PAIR_THRESHOLD = 128
_AIRLINES_PER_SHARD = 512

# (shared pair count, smaller network size, larger network size) -> whether the overlap meets the threshold.
OverlapPredicate = Callable[[Column, Column, Column], Column]


@dataclass(frozen=True)
class AirlineNetworks:
    """Rows of ``airline_id, size, lo, hi, crowd``, split into cold (``quiet``) and hot (``crowded``) pairs.

    ``crowded`` is ``None`` if there are no hot pairs. In overlap results, ``one`` and ``other`` are
    ``size, airline_id`` structs, and ``one`` is the smaller.
    """

    quiet: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(
        cls, graph: RouteGraph, hot_pair_threshold: int = HOT_PAIR_THRESHOLD
    ) -> AirlineNetworks:
        """Build the airline networks from a route graph."""
        services = graph.routes.select(
            "airline_id", *unordered_pair("dep_airport_id", "arr_airport_id")
        ).distinct()
        served = stage(
            graph.known(
                graph.between_airports(services, *PAIR_KEY), AIRLINE, "airline_id"
            )
        )
        with_sizes = with_group_total(
            served.rows, served.count, ["airline_id"], lit(1), "size"
        )
        with_counts = with_group_total(
            with_sizes, served.count, PAIR_KEY, lit(1), "crowd"
        )
        shared = stage(
            with_counts.filter(col("crowd") > 1),
            n_crowded=count_if(col("crowd") > hot_pair_threshold),
        )
        hot_pairs = (
            shared.rows.filter(col("crowd") > hot_pair_threshold)
            if shared.metrics["n_crowded"]
            else None
        )
        return cls(shared.rows.filter(col("crowd") <= hot_pair_threshold), hot_pairs)

    def large_overlaps(self, meets_threshold: OverlapPredicate) -> DataFrame:
        """Return ``one, other, shared_routes`` for all airline pairs whose overlap meets the threshold."""
        overlaps = self._meetings()
        if self.crowded is not None:
            candidates = union_all(
                [overlaps, _find_hot_pair_candidates(self.crowded, meets_threshold)]
            ).groupBy("one", "other")
            overlaps = self._complete(
                candidates.agg(total("shared_routes").alias("shared_routes"))
            )
        return overlaps.filter(
            meets_threshold(col("shared_routes"), col("one.size"), col("other.size"))
        )

    def rivals(self) -> DataFrame:
        """Return each ``airline``'s competitors, with one row per group of ``n_competitors``.

        A row holds the group's lowest ``competitor_id`` and a lower bound on its ``shared_routes``. The
        airline's closest competitor always has a row with the exact count.
        """
        both_directions = explode(
            create_map("one", "other.airline_id", "other", "one.airline_id")
        )
        output_columns = [
            both_directions.alias("airline", "competitor_id"),
            "shared_routes",
        ]
        if self.crowded is None:
            return self._meetings().select(
                *output_columns, lit(1).alias("n_competitors")
            )
        # Competitors that share a hot pair are already included in the bitmap counts.
        n_competitors = isnull("in_crowds").cast("int").alias("n_competitors")
        return (
            self._complete(self._meetings())
            .select(*output_columns, n_competitors)
            .unionByName(_find_cohort_competitors(self.crowded))
        )

    def _meetings(self) -> DataFrame:
        """Count the cold airport pairs shared by each pair of airlines."""
        return (
            repartition_by_key(
                self.quiet.select(*PAIR_KEY, _airline_struct("one")), *PAIR_KEY
            )
            .join(self.quiet.select(*PAIR_KEY, _airline_struct("other")), PAIR_KEY)
            .filter(col("one") < col("other"))
            .groupBy("one", "other")
            .agg(count("*").alias("shared_routes"))
        )

    def _complete(self, overlaps: DataFrame) -> DataFrame:
        """Add shared hot pairs (``in_crowds``) to each overlap by semi-joining the smaller network to the larger."""
        overlaps = materialize(overlaps)
        hot_pairs = self.crowded.select("airline_id", *PAIR_KEY)
        hot_overlaps = (
            repartition_by_key(
                overlaps.select("one", "other", "one.airline_id"), "one", "other"
            )
            .join(hot_pairs, "airline_id")
            .withColumn("airline_id", col("other.airline_id"))
            .join(hot_pairs, ["airline_id", *PAIR_KEY], "left_semi")
            .groupBy("one", "other")
            .agg(count("*").alias("in_crowds"))
        )
        shared_routes = col("shared_routes") + zeroifnull("in_crowds")
        return overlaps.join(hot_overlaps, ["one", "other"], "left").withColumn(
            "shared_routes", shared_routes
        )


def _airline_struct(name: str) -> Column:
    return struct("size", "airline_id").alias(name)


def _salted_join(left: DataFrame, right: DataFrame, salt_column: str) -> DataFrame:
    """Join on hot airport pairs, salting ``right`` by ``salt_column`` and replicating ``left`` to every shard."""
    n_shards = shard_count("crowd", _AIRLINES_PER_SHARD)
    join_key = [*PAIR_KEY, "crowd", "shard"]
    salted = repartition_by_key(
        right.withColumn("shard", one_shard(salt_column, n_shards)), *join_key
    )
    return join_exploded(
        left.withColumn("shard", every_shard(n_shards)), salted, join_key
    )


def _find_hot_pair_candidates(
    hot_pairs: DataFrame, meets_threshold: OverlapPredicate
) -> DataFrame:
    """Return ``one, other`` for airlines that might meet the threshold on hot pairs alone.

    Uses prefix and positional filtering (Xiao et al., WWW 2008). Two airlines only need to match on their
    least frequent shared pair, and only if both have enough pairs remaining (``left``) from that
    frequency upwards. Very few airlines pass this filter on the hottest pairs.
    """
    # Aggregate first, so the window has one row per distinct pair frequency rather than one per route.
    frequency_window = Window.partitionBy("airline_id").orderBy(desc("crowd"))
    remaining_counts = (
        hot_pairs.groupBy("airline_id", "crowd")
        .count()
        .withColumn("left", F.sum("count").over(frequency_window))
    )
    size, remaining = col("size"), col("left")
    prefixes = materialize(
        join_aggregate(hot_pairs, remaining_counts, ["airline_id", "crowd"]).filter(
            meets_threshold(remaining, remaining, size)
        )
    )
    smaller = prefixes.filter(meets_threshold(remaining, size, size)).select(
        *PAIR_KEY, "crowd", _airline_struct("one"), remaining.alias("one_left")
    )
    larger = prefixes.select(*PAIR_KEY, "crowd", _airline_struct("other"), "left")
    can_meet_threshold = meets_threshold(
        least("one_left", "left"), col("one.size"), col("other.size")
    )
    matched = _salted_join(smaller, larger, "other")
    return matched.filter((col("one") < col("other")) & can_meet_threshold).select(
        "one", "other"
    )


def _find_cohort_competitors(hot_pairs: DataFrame) -> DataFrame:
    """Return the rows of :meth:`AirlineNetworks.rivals` for hot pairs only.

    Airlines with identical sets of hot pairs form a cohort, and only its representative (``head``) is compared.
    """
    members = materialize(_assign_cohorts(hot_pairs))
    second_lowest_id = F.min(nullif("airline_id", "head")).alias("deputy")
    cohorts = materialize(members.groupBy("head", "n_pairs").agg(second_lowest_id))
    cohort_pairs = materialize(
        hot_pairs.withColumnRenamed("airline_id", "head")
        .join(cohorts, "head")
        .drop("size", "deputy")
    )
    per_cohort = cohorts.drop("n_pairs").join(
        _count_overlapping_airlines(hot_pairs, members, cohort_pairs), "head"
    )
    enriched_members = join_aggregate(
        members,
        per_cohort.join(_find_closest_cohorts(cohort_pairs), "head", "left"),
        ["head"],
    )

    def build_competitor_struct(
        competitor_id: Column, overlap_column: str, n_competitors: Column
    ) -> Column:
        fields = {
            "competitor_id": competitor_id,
            "shared_routes": col(overlap_column),
            "n_competitors": n_competitors,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    # A hot pair has multiple airlines, so there is always a competitor inside or outside the cohort.
    # Exactly one of these two rows holds the full competitor count.
    peer_id = coalesce(nullif("head", "airline_id"), "deputy")
    n_others = col("n_met") - 1
    external_competitor = build_competitor_struct(
        col("rival"), "shared", when(isnull(peer_id), n_others).otherwise(0)
    )
    competitors = enriched_members.select(
        _airline_struct("airline"),
        inline(
            array(
                build_competitor_struct(peer_id, "n_pairs", n_others),
                external_competitor,
            )
        ),
    )
    return competitors.filter(isnotnull("competitor_id"))


def _count_overlapping_airlines(
    hot_pairs: DataFrame, members: DataFrame, cohort_pairs: DataFrame
) -> DataFrame:
    """Count distinct airlines (``n_met``) on each ``head``'s pairs by merging bitmaps of 32,768 airlines each."""
    row_numbers = number_rows(members.select("airline_id"), ["airline_id"], "number")
    shards = hot_pairs.join(row_numbers, "airline_id").groupBy(
        *PAIR_KEY, bitmap_bucket_number("number").alias("shard")
    )
    bitmaps = shards.agg(
        bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap")
    )
    merged = (
        join_aggregate(cohort_pairs, bitmaps, PAIR_KEY)
        .groupBy("head", "shard")
        .agg(bitmap_or_agg("bitmap").alias("bitmap"))
    )
    return merged.groupBy("head").agg(F.sum(bitmap_count("bitmap")).alias("n_met"))


def _find_closest_cohorts(cohort_pairs: DataFrame) -> DataFrame:
    """Return ``head, rival, shared`` for each cohort's largest overlap with another, breaking ties by lowest id.

    The first pass compares a cohort only with the lowest-id other cohort on each of its pairs, giving a lower
    bound. With pairs ordered by ascending frequency, a better candidate must match while the number of remaining
    pairs (``left``) exceeds that bound. When the two are equal, only a lower id can improve the result. A cohort's
    hottest pair therefore never needs a full scan.
    """
    competitors = cohort_pairs.select(
        *PAIR_KEY,
        "crowd",
        col("head").alias("rival"),
        col("n_pairs").alias("rival_pairs"),
    )
    lowest_ids = materialize(
        top_k_per_group(competitors.drop("crowd"), PAIR_KEY, ["rival"], 2).drop(
            "position"
        )
    )
    grouped_candidates = (
        cohort_pairs.join(lowest_ids, PAIR_KEY)
        .filter(col("head") != col("rival"))
        .groupBy(*cohort_pairs.columns)
    )
    initial_candidates = materialize(
        grouped_candidates.agg(
            F.min("rival").alias("rival"),
            min_by("rival_pairs", "rival").alias("rival_pairs"),
        )
    )
    initial_best = materialize(_select_best_candidate(initial_candidates, cohort_pairs))

    ranked = number_rows(
        initial_candidates.withColumnRenamed("rival", "lowest"),
        [desc("crowd"), *PAIR_KEY],
        "left",
        within=["head"],
    )
    remaining = col("left")
    best_overlap = col("shared")
    pairs_to_search = ranked.join(
        initial_best.withColumnRenamed("rival", "best"), "head"
    ).filter(
        (remaining > best_overlap)
        | ((remaining == best_overlap) & (col("lowest") < col("best")))
    )
    probes = pairs_to_search.select(
        *PAIR_KEY, "crowd", "head", "n_pairs", "best", "shared", "left"
    )
    upper_bound = least("left", "rival_pairs")
    can_improve = (upper_bound > best_overlap) | (
        (upper_bound == best_overlap) & (col("rival") < col("best"))
    )
    candidates = _salted_join(probes, competitors, "rival").filter(
        (col("head") != col("rival")) & can_improve
    )
    return _select_max_overlap(
        initial_best.union(_select_best_candidate(candidates, cohort_pairs))
    )


def _select_best_candidate(candidates: DataFrame, cohort_pairs: DataFrame) -> DataFrame:
    """Select each cohort's candidate with the largest overlap, semi-joining the smaller pair set to the larger."""
    head_is_smaller = col("n_pairs") <= col("rival_pairs")
    ids_by_size = [
        when(is_head, col("head")).otherwise(col("rival"))
        for is_head in (head_is_smaller, ~head_is_smaller)
    ]
    distinct_candidates = (
        candidates.select("head", "rival", *ids_by_size)
        .toDF("head", "rival", "smaller", "larger")
        .distinct()
    )
    probes = repartition_by_key(distinct_candidates, "head", "rival").join(
        cohort_pairs.select(col("head").alias("smaller"), *PAIR_KEY), "smaller"
    )
    shared_pairs = probes.join(
        cohort_pairs.select(col("head").alias("larger"), *PAIR_KEY),
        ["larger", *PAIR_KEY],
        "left_semi",
    )
    return _select_max_overlap(
        shared_pairs.groupBy("head", "rival").agg(count("*").alias("shared"))
    )


def _select_max_overlap(overlaps: DataFrame) -> DataFrame:
    best_competitor = min_by("rival", struct(-col("shared"), "rival"))
    return overlaps.groupBy("head").agg(
        best_competitor.alias("rival"), F.max("shared").alias("shared")
    )


def _assign_cohorts(hot_pairs: DataFrame) -> DataFrame:
    # Identify each airline's set of pairs by a 128-bit fingerprint to avoid collecting it into one row.
    hash_halves = [
        bit_xor(xxhash64(lit(half), *PAIR_KEY)).alias(half) for half in ("high", "low")
    ]
    fingerprints = hot_pairs.groupBy("airline_id", "size").agg(
        *hash_halves, count("*").alias("n_pairs")
    )
    return join_aggregate(
        fingerprints,
        fingerprints.groupBy("high", "low").agg(F.min("airline_id").alias("head")),
        ["high", "low"],
    )
