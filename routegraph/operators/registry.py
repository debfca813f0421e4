"""Validate and enrich airports using an external airport registry.

Registry names are not unique, so the registry is deduplicated on the join key before every join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower, min_by, struct, when

from routegraph.core.skew import join_aggregate
from routegraph.functions.aggregates import total
from routegraph.operators.cleaning import (
    LOCATION_COLUMNS,
    as_expected_locations,
    is_location_mismatch,
    filter_uncorrected_variants,
)
from routegraph.operators.spelling import find_closest_matches


def verify_corrections(
    corrections: DataFrame,
    registry: DataFrame,
    kinds: Sequence[str] = ("large", "medium"),
) -> DataFrame:
    """Validate each correction's country against registry entries with the same name and one of the given kinds."""
    entries = registry.filter(col("kind").isin(*kinds) & isnotnull("country"))
    registry_counts = entries.groupBy(
        "name", col("country").alias("listed_country")
    ).count()
    match_counts = (
        corrections.join(registry_counts, "name", "left")
        .groupBy("name", "country")
        .agg(
            total("count").alias("n_candidates"),
            total("count", where=col("listed_country") == col("country")).alias(
                "n_agreeing"
            ),
        )
    )
    verdict = when(col("n_candidates") == 0, "unmatched").when(
        col("n_agreeing") > 0, "confirmed"
    )
    return match_counts.withColumn("verdict", verdict.otherwise("mismatch"))


def propose_corrections(
    variants: DataFrame, corrections: DataFrame, registry: DataFrame
) -> DataFrame:
    """Propose a location for each uncorrected name with conflicting countries, if the registry has exactly one."""
    uncorrected_variants = filter_uncorrected_variants(variants, corrections)
    has_multiple_countries = (F.min("country") != F.max("country")).alias("disputed")
    conflicting_names = (
        uncorrected_variants.groupBy("name")
        .agg(has_multiple_countries)
        .filter("disputed")
    )
    location = struct(*LOCATION_COLUMNS)
    unambiguous_locations = (
        registry.filter(~col("kind").eqNullSafe("closed"))
        .dropna(subset=list(LOCATION_COLUMNS))
        .groupBy("name")
        .agg(F.min(location).alias("place"), F.max(location).alias("last_place"))
        .filter(col("place") == col("last_place"))
    )
    proposals = as_expected_locations(
        unambiguous_locations.join(conflicting_names, "name").select("name", "place.*")
    )
    return (
        join_aggregate(uncorrected_variants, proposals, ["name"])
        .groupBy(
            "name", *[col(f"right_{field}").alias(field) for field in LOCATION_COLUMNS]
        )
        .agg(F.sum(when(is_location_mismatch(), col("n_rows"))).alias("rows_affected"))
    )


def add_time_zones(airports: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the first non-null ``time_zone``, by registry id, among entries matching the airport's name and country."""
    time_zones = (
        registry.filter(isnotnull("time_zone"))
        .groupBy("name", "country")
        .agg(min_by("time_zone", "registry_id").alias("time_zone"))
    )
    return join_aggregate(airports, time_zones, ["name", "country"], "left").select(
        *airports.columns, "time_zone"
    )


def fuzzy_registry_match(airports: DataFrame, registry: DataFrame) -> DataFrame:
    """For each airport with no exact name match, find the closest registry entry in its location by edit distance."""
    registry_names = registry.select("name").distinct()
    unmatched = airports.join(registry_names, "name", "left_anti").withColumn(
        "text", lower("name")
    )
    entries = registry.select(
        *LOCATION_COLUMNS,
        lower("name").alias("text"),
        col("registry_id").alias("entry_id"),
    )
    closest_matches = find_closest_matches(
        unmatched, entries, LOCATION_COLUMNS
    ).withColumnRenamed("entry_id", "registry_id")
    return (
        join_aggregate(unmatched, closest_matches, [*LOCATION_COLUMNS, "text"], "left")
        .join(
            registry.select("registry_id", col("name").alias("registry_name")),
            "registry_id",
            "left",
        )
        .select("airport_id", "name", "registry_id", "registry_name", "distance")
    )
