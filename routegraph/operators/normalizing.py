"""Normalize flat route records into airports, airlines, routes and operates tables with surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from routegraph.core.concurrency import run_concurrently
from routegraph.core.ordering import number_rows
from routegraph.core.scratch import materialize
from routegraph.core.skew import look_up
from routegraph.graph import ARRIVAL, DEPARTURE, OPERATOR, RouteGraph
from routegraph.operators.cleaning import AIRLINE_ROLES, LOCATION_COLUMNS, stack_roles
from routegraph.schemas import EXPORT_SCHEMAS


def _vote_sort_key(votes_column: str) -> Column:
    """Return a sort key that orders by vote count descending, then by first occurrence."""
    return struct(-col(votes_column), col("first_seen"))


def vote_by_variants(
    variants: DataFrame, key: Sequence[str], attrs: Sequence[str]
) -> DataFrame:
    """Choose each attribute independently as the most common non-null value among the key's variants.

    Variants are not weighted by row count, and the chosen values may come from different variants.
    """
    attr_values = variants.select(
        *key, "first_seen", posexplode(array(*attrs)).alias("_attr", "_value")
    )
    vote_counts = attr_values.groupBy(*key, "_attr", "_value").agg(
        count("_value").alias("_votes"), F.min("first_seen").alias("first_seen")
    )
    return vote_counts.groupBy(*key).agg(
        *[
            min_by(
                "_value", when(col("_attr") == index, _vote_sort_key("_votes"))
            ).alias(attr)
            for index, attr in enumerate(attrs)
        ]
    )


def vote_by_rows(
    variants: DataFrame, key: Sequence[str], attrs: Sequence[str]
) -> DataFrame:
    """Choose each key's most frequent variant that has no null attributes.

    ``n_votes`` is the chosen variant's row count, and ``n_mentions`` is the key's total row count.
    """
    is_complete = reduce(and_, [col(attr).isNotNull() for attr in attrs])
    top_variants = variants.groupBy(*key).agg(
        min_by(
            struct(*attrs, "n_rows"), when(is_complete, _vote_sort_key("n_rows"))
        ).alias("_winner"),
        F.sum("n_rows").alias("n_mentions"),
    )
    return top_variants.select(
        *key,
        *[f"_winner.{attr}" for attr in attrs],
        zeroifnull("_winner.n_rows").alias("n_votes"),
        "n_mentions",
    )


VOTING_STRATEGIES = {"distinct": vote_by_variants, "rows": vote_by_rows}


def canonicalize(
    variants: DataFrame,
    key: Sequence[str],
    attrs: Sequence[str],
    vote: str = "distinct",
) -> DataFrame:
    """Deduplicate to one row per non-null key, choosing attributes with one of ``VOTING_STRATEGIES``.

    Entities that share a key are merged; add columns to the key to distinguish entities with the same name.
    """
    if vote not in VOTING_STRATEGIES:
        raise ValueError(
            f"vote must be one of {sorted(VOTING_STRATEGIES)}, not {vote!r}"
        )
    return VOTING_STRATEGIES[vote](variants.dropna(subset=list(key)), key, attrs)


def assign_entity_ids(
    entities: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Assign sequential ids to entities, starting at 1, in code-point order of their key."""
    return number_rows(entities, key, id_column)


def assign_record_ids(
    records: DataFrame,
    order_by: Sequence[str] = ("src_order",),
    id_column: str = "route_id",
) -> DataFrame:
    """Assign sequential ids to records, starting at 1, in file order. Identical records get different ids."""
    return number_rows(records, order_by, id_column)


def build_airports(variants: DataFrame, vote: str = "distinct") -> DataFrame:
    """Build the airports table from the corrected airport variants."""
    return assign_entity_ids(
        canonicalize(variants, ["name"], LOCATION_COLUMNS, vote), ["name"], "airport_id"
    )


def build_airlines(records: DataFrame, vote: str = "distinct") -> DataFrame:
    """Build the airlines table from stripped records."""
    variants = stack_roles(records, AIRLINE_ROLES)
    return assign_entity_ids(
        canonicalize(variants, ["name"], ["country"], vote), ["name"], "airline_id"
    )


def build_id_lookups(records: DataFrame) -> dict[str, DataFrame]:
    """Build name-to-id lookup tables for ``airports`` and ``airlines``, which need no attribute voting."""

    def build_lookup(id_column: str, *name_columns: str) -> DataFrame:
        names = (
            records.select(explode(array(*name_columns)).alias("name"))
            .dropna()
            .distinct()
        )
        return assign_entity_ids(names, ["name"], id_column)

    return run_concurrently(
        records.sparkSession,
        {
            "airports": lambda: build_lookup("airport_id", "dep_name", "arr_name"),
            "airlines": lambda: build_lookup("airline_id", "airline_name"),
        },
    )


def resolve_keys(
    records: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Build the routes table by replacing airline and airport names with foreign keys. Unmatched names get null ids.

    If there is no ``route_id`` column, ids are assigned by ``src_order`` after dropping the names, to sort narrower rows.
    """
    lookups = {
        "airline_name": airlines.select("name", "airline_id"),
        "dep_name": airports.select("name", col("airport_id").alias("dep_airport_id")),
        "arr_name": airports.select("name", col("airport_id").alias("arr_airport_id")),
    }
    records = look_up(
        records,
        {
            column: table.withColumnRenamed("name", column)
            for column, table in lookups.items()
        },
    )
    id_column, *value_columns = EXPORT_SCHEMAS["routes"].names
    if id_column not in records.columns:
        records = assign_record_ids(records.select("src_order", *value_columns))
    return records.select(id_column, *value_columns)


def derive_operates(routes: DataFrame) -> DataFrame:
    """Return the distinct (airline, departure airport) pairs. Arrival airports are ignored."""
    return routes.select("airline_id", "dep_airport_id").distinct()


def build_graph(
    records: DataFrame, variants: DataFrame, vote: str = "distinct"
) -> RouteGraph:
    """Build all four graph tables from stripped records and their corrected airport variants."""
    entities = run_concurrently(
        records.sparkSession,
        {
            "airports": lambda: build_airports(variants, vote),
            "airlines": lambda: build_airlines(records, vote),
        },
    )
    entities = {
        table: df.select(*EXPORT_SCHEMAS[table].names) for table, df in entities.items()
    }
    routes = resolve_keys(records, **entities)
    if "route_id" in records.columns:
        # The routes feed two tables, and id assignment, which would have materialized them, was skipped.
        routes = materialize(routes)
    return RouteGraph(**entities, routes=routes, operates=derive_operates(routes))


def flatten_routes(graph: RouteGraph) -> DataFrame:
    """Denormalize routes with the properties of their airline and both airports. Unresolved ids produce nulls."""
    flattened, columns = graph.routes, ["route_id"]
    for endpoint in (OPERATOR, DEPARTURE, ARRIVAL):
        previous_columns = flattened.columns
        flattened = graph.with_properties(flattened, endpoint, how="left")
        columns += [endpoint.column, *flattened.drop(*previous_columns).columns]
    return flattened.select(*columns, "equipment")


def unresolved_keys(
    routes: DataFrame,
    dep: str = "dep_airport_id",
    arr: str = "arr_airport_id",
    airline: str = "airline_id",
) -> DataFrame:
    """Return one row counting the nulls in each foreign key and the ``unloadable`` rows missing either airport."""
    return routes.agg(
        count_if(isnull(dep)).alias("missing_dep"),
        count_if(isnull(arr)).alias("missing_arr"),
        count_if(isnull(airline)).alias("missing_airline"),
        count_if(isnull(dep) | isnull(arr)).alias("unloadable"),
    )
