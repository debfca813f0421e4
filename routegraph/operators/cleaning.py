"""Trim, audit and correct flat route records.

Every record mentions two airports. :func:`stack_roles` reduces these mentions, in one scan with
map-side aggregation, to a much smaller table of *variants*: the distinct combinations of airport
name, city and country. Audits run on that table without rescanning the records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    nvl2,
    struct,
    when,
)

from routegraph.core.skew import join_aggregate, look_up
from routegraph.functions.routes import route_scope
from routegraph.functions.text import strip
from routegraph.schemas import RECORD_COLUMNS

LOCATION_COLUMNS = ("city", "country")


@dataclass(frozen=True)
class Role:
    """An entity's role in a record: a label and a mapping from entity fields to record columns."""

    label: str
    columns: Mapping[str, str]


AIRPORT_ROLES = (
    Role(
        "departure", {"name": "dep_name", "city": "dep_city", "country": "dep_country"}
    ),
    Role("arrival", {"name": "arr_name", "city": "arr_city", "country": "arr_country"}),
)
AIRLINE_ROLES = (
    Role("operator", {"name": "airline_name", "country": "airline_country"}),
)


def strip_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim leading and trailing whitespace in ``columns``, which defaults to all string columns."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({column: strip(column) for column in columns})


def apply_corrections(
    records: DataFrame, corrections: DataFrame, roles: Sequence[Role] = AIRPORT_ROLES
) -> DataFrame:
    """Overwrite each role's fields with the correction matching its name. Correction names must be unique."""
    fields = [field for field in corrections.columns if field != "name"]
    lookups, updates = {}, {}
    for index, role in enumerate(roles):
        name_col, fix_col = role.columns["name"], f"_fix{index}"
        lookups[name_col] = corrections.select(
            col("name").alias(name_col), struct(*fields).alias(fix_col)
        )
        updates |= {
            role.columns[field]: nvl2(fix_col, col(fix_col)[field], role.columns[field])
            for field in fields
        }
    return look_up(records, lookups).withColumns(updates).select(*records.columns)


def mentions(
    records: DataFrame,
    roles: Sequence[Role] = AIRPORT_ROLES,
    order_col: str = "src_order",
) -> DataFrame:
    """Unpivot records in a single scan to one row per role, with ``order_col``, the ``role`` index and its fields."""
    role_structs = [
        struct(
            lit(index).alias("role"),
            *[col(role.columns[field]).alias(field) for field in roles[0].columns],
        )
        for index, role in enumerate(roles)
    ]
    return records.select(order_col, inline(array(*role_structs)))


def stack_roles(
    records: DataFrame,
    roles: Sequence[Role] = AIRPORT_ROLES,
    order_col: str = "src_order",
) -> DataFrame:
    """Aggregate entity mentions across all roles into distinct variants.

    ``n_rows`` counts all mentions and ``n_<label>`` counts those in each role. ``first_seen`` holds the
    ``role`` index and ``order`` of the first mention, sorting by role and then by ``order_col``.
    """
    role_filters = [col("role") == index for index in range(len(roles))]
    first_order = coalesce(
        *[F.min(when(condition, col(order_col))) for condition in role_filters]
    )
    return (
        mentions(records, roles, order_col)
        .groupBy(*roles[0].columns)
        .agg(
            count("*").alias("n_rows"),
            *[
                count_if(condition).alias(f"n_{role.label}")
                for condition, role in zip(role_filters, roles)
            ],
            struct(F.min("role").alias("role"), first_order.alias("order")).alias(
                "first_seen"
            ),
        )
    )


def describe_variants(
    variants: DataFrame, roles: Sequence[Role] = AIRPORT_ROLES
) -> DataFrame:
    """Format variants for display, flattening ``first_seen`` into a role label and source position."""
    return variants.select(
        *roles[0].columns,
        "n_rows",
        get(lit([role.label for role in roles]), "first_seen.role").alias("first_role"),
        col("first_seen.order").alias("first_src_order"),
    )


def correct_variants(variants: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to the variants and reaggregate them, without rescanning the records."""
    corrected = apply_corrections(
        variants,
        corrections,
        [Role("any", {name: name for name in corrections.columns})],
    )
    return corrected.groupBy(*corrections.columns).agg(
        F.sum("n_rows").alias("n_rows"), F.min("first_seen").alias("first_seen")
    )


def filter_uncorrected_variants(
    variants: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the variants with a non-null name and no matching correction."""
    return variants.filter(col("name").isNotNull()).join(
        corrections, "name", "left_anti"
    )


def audit_conflicts(
    variants: DataFrame, key: str = "name", attrs: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Return all variants of keys that have more than one, with ``n_variants``. Scans ``variants`` twice."""
    counts = (
        variants.groupBy(key)
        .agg(count("*").alias("n_variants"))
        .filter(col("n_variants") > 1)
    )
    return join_aggregate(variants.select(key, *attrs), counts, [key])


def residual_conflicts(variants: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the conflicts left after correction. Corrected names are skipped, as each has only one variant."""
    return audit_conflicts(filter_uncorrected_variants(variants, corrections))


def as_expected_locations(locations: DataFrame) -> DataFrame:
    """Prefix a reference table's location columns with ``right_`` so it can be joined to variants on ``name``."""
    return locations.select(
        "name", *[col(field).alias(f"right_{field}") for field in LOCATION_COLUMNS]
    )


def is_location_mismatch() -> Column:
    """Check whether a variant joined to :func:`as_expected_locations` differs in city or country (null-safe)."""
    return ~(
        col("city").eqNullSafe(col("right_city"))
        & col("country").eqNullSafe(col("right_country"))
    )


def correction_log(variants: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count the mentions fixed per correction and in total. A record with both airports wrong counts twice."""
    fix_counts = (
        variants.join(as_expected_locations(corrections), "name")
        .filter(is_location_mismatch())
        .groupBy(
            "name", *[col(f"right_{field}").alias(field) for field in LOCATION_COLUMNS]
        )
        .agg(F.sum("n_rows").alias("rows_fixed"))
    )
    return fix_counts.withColumn(
        "total_fixed", fix_counts.agg(F.sum("rows_fixed")).scalar()
    )


def correction_error_patterns(variants: DataFrame, corrections: DataFrame) -> DataFrame:
    """Summarize the incorrect countries originally recorded for corrected airports.

    ``city_collision`` is true if an uncorrected airport is located in a city of the same name in
    the incorrect country, which is the usual cause of the error.
    """
    errors = (
        variants.join(as_expected_locations(corrections), "name")
        .filter(col("country") != col("right_country"))
        .groupBy(
            "name", col("country").alias("wrong_country"), "right_country", "right_city"
        )
        .agg(
            F.sum("n_rows").alias("n_mentions"), F.sum("n_arrival").alias("n_arrivals")
        )
    )
    known_locations = filter_uncorrected_variants(variants, corrections).select(
        col("city").alias("right_city"),
        col("country").alias("wrong_country"),
        lit(True).alias("_exists"),
    )
    return join_aggregate(
        errors, known_locations.distinct(), ["right_city", "wrong_country"], "left"
    ).select(
        "name",
        "wrong_country",
        "right_country",
        "n_mentions",
        "n_arrivals",
        col("_exists").isNotNull().alias("city_collision"),
    )


def correction_impact(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count domestic and international records before and after correction, based on each record's own values."""
    corrected = apply_corrections(
        records.withColumn("scope_before", route_scope()), corrections
    )
    return corrected.groupBy("scope_before", route_scope().alias("scope_after")).agg(
        count("*").alias("n_records")
    )


def repeated_services(records: DataFrame) -> DataFrame:
    """Return the services with multiple records. ``n_versions`` is 1 if the records are all exact duplicates."""
    service_keys = ["airline_name", "dep_name", "arr_name"]
    versions = (
        records.dropna(subset=service_keys)
        .groupBy(*RECORD_COLUMNS)
        .agg(count("*").alias("n_records"), F.min("src_order").alias("first_src_order"))
    )
    services = versions.groupBy(*service_keys).agg(
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_versions"),
        F.min("first_src_order").alias("first_src_order"),
    )
    return services.filter(col("n_records") > 1)
