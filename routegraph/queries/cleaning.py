"""Queries that audit, correct and normalize the raw route records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from routegraph.core import reshaping
from routegraph.core.scratch import materialize, create_scratch_folder
from routegraph.graph import NODE_LABELS
from routegraph.operators import cleaning, normalizing, profiling, registry, spelling
from routegraph.operators.loading import union_node_tables
from routegraph.plans import etl, updates
from routegraph.sources.tables import read_table


def _read_stripped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.strip_cells(read_table(spark, data_dir, "route_records"))


def _read_records_with_position_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records with ``src_order`` as ``route_id``, avoiding a sort when route ids are not in the output."""
    return _read_stripped_records(spark, data_dir).withColumn(
        "route_id", col("src_order")
    )


def _read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_corrections")


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_registry")


def _load_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stack_roles(_read_stripped_records(spark, data_dir))


def _load_corrected_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.correct_variants(
        _load_variants(spark, data_dir), _read_corrections(spark, data_dir)
    )


def strip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each record's fields."""
    return _read_stripped_records(spark, data_dir)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record's raw departure and arrival airports, using the airports table's column names."""
    records = read_table(spark, data_dir, "route_records")
    columns_by_role = {
        role.label: {"src_order": "src_order", **role.columns}
        for role in cleaning.AIRPORT_ROLES
    }
    return reshaping.union_all(
        reshaping.normalize_columns(records, columns).withColumn("role", lit(role))
        for role, columns in columns_by_role.items()
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the records and apply the known airport location corrections."""
    return cleaning.apply_corrections(
        _read_stripped_records(spark, data_dir), _read_corrections(spark, data_dir)
    )


def stack_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct airport (name, city, country) variant with its frequency and first occurrence."""
    return cleaning.describe_variants(_load_variants(spark, data_dir))


def audit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conflicting locations of airport names that have more than one, sorted by name."""
    return cleaning.audit_conflicts(
        materialize(_load_variants(spark, data_dir))
    ).orderBy("name")


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the departures and arrivals fixed, per correction and in total."""
    return cleaning.correction_log(
        materialize(_load_variants(spark, data_dir)), _read_corrections(spark, data_dir)
    )


def residual_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airport location conflicts that remain after applying the corrections."""
    return cleaning.residual_conflicts(
        materialize(_load_variants(spark, data_dir)), _read_corrections(spark, data_dir)
    )


def correction_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incorrect countries of corrected airports, flagging those explained by a city name collision."""
    return cleaning.correction_error_patterns(
        materialize(_load_variants(spark, data_dir)), _read_corrections(spark, data_dir)
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by route scope (domestic or international) before and after the corrections."""
    return cleaning.correction_impact(
        _read_stripped_records(spark, data_dir), _read_corrections(spark, data_dir)
    )


def repeated_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (airline, departure, arrival) services, whose records become parallel edges."""
    return cleaning.repeated_services(_read_stripped_records(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw records: size, distinct names, missing values and conflicts."""
    variants = materialize(_load_variants(spark, data_dir))
    return profiling.raw_profile(
        _read_stripped_records(spark, data_dir),
        variants,
        _read_corrections(spark, data_dir),
    )


def raw_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of airlines, airports and airport pairs, per airline country and overall."""
    return profiling.distinct_estimates(_read_stripped_records(spark, data_dir))


def near_duplicate_airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport names within a case-insensitive edit distance of one that would become separate nodes."""
    return spelling.near_duplicate_names(_read_stripped_records(spark, data_dir))


def canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a canonical city per (name, country), keeping same-named airports in different countries separate."""
    return normalizing.canonicalize(
        _load_corrected_variants(spark, data_dir), ["name", "country"], ["city"]
    )


def assign_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each airport name and airline name."""
    id_lookups = normalizing.build_id_lookups(_read_stripped_records(spark, data_dir))
    return union_node_tables({label: id_lookups[label.table] for label in NODE_LABELS})


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential route ids in source order."""
    return normalizing.assign_record_ids(
        read_table(spark, data_dir, "route_records").select("src_order")
    )


def canonical_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one airport per name with an id, selecting city and country independently from its distinct variants."""
    return normalizing.build_airports(_load_corrected_variants(spark, data_dir))


def canonical_airports_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one airport per name with an id, using its most frequent location in the records."""
    return normalizing.build_airports(
        _load_corrected_variants(spark, data_dir), vote="rows"
    )


def canonical_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one airline per name with an id and its country of registration."""
    return normalizing.build_airlines(_read_stripped_records(spark, data_dir))


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the routes table, assigning ids in source order and resolving names to foreign keys."""
    records = _read_stripped_records(spark, data_dir)
    return normalizing.resolve_keys(records, **normalizing.build_id_lookups(records))


def derive_operates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (airline, departure airport) pairs."""
    records = _read_records_with_position_ids(spark, data_dir)
    return normalizing.derive_operates(
        normalizing.resolve_keys(records, **normalizing.build_id_lookups(records))
    )


def unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with unresolved foreign keys by checking for null names, as every non-null name gets an id."""
    return etl.warn_unresolved(
        read_table(spark, data_dir, "route_records"),
        dep="dep_name",
        arr="arr_name",
        airline="airline_name",
    )


def etl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the input row count, row counts per normalized table, graph size and country coverage."""
    records = _read_records_with_position_ids(spark, data_dir)
    return profiling.etl_summary(
        records,
        normalizing.build_graph(records, _load_corrected_variants(spark, data_dir)),
    )


def records_to_route_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records, export them as CSV, and count domestic and international routes."""
    records = read_table(spark, data_dir, "route_records")
    return etl.records_to_route_scope(
        records,
        _read_corrections(spark, data_dir),
        create_scratch_folder(spark, "export"),
    )


def verify_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each correction's country against the airport registry."""
    return registry.verify_corrections(
        _read_corrections(spark, data_dir), _read_registry(spark, data_dir)
    )


def propose_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections from the airport registry for names that still map to multiple countries."""
    variants = materialize(_load_variants(spark, data_dir))
    return registry.propose_corrections(
        variants, _read_corrections(spark, data_dir), _read_registry(spark, data_dir)
    )


def fuzzy_registry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best fuzzy match for each airport whose name is spelled differently in the registry."""
    return registry.fuzzy_registry_match(
        read_table(spark, data_dir, "airports"), _read_registry(spark, data_dir)
    )


def enrich_airport_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the airports with time zones from the registry, where available."""
    airports = read_table(spark, data_dir, "airports")
    return updates.run_time_zone_enrichment(
        airports,
        _read_registry(spark, data_dir),
        create_scratch_folder(spark, "airports"),
    )


def merge_airport_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert airports from the raw records into the airports table, preserving existing ids."""
    airports, records = (
        read_table(spark, data_dir, table) for table in ("airports", "route_records")
    )
    output = create_scratch_folder(spark, "airports")
    return updates.run_airport_merge(
        airports, records, _read_corrections(spark, data_dir), output
    )
