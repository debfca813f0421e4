"""Lookup and aggregation queries on the loaded graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routegraph.core import ordering
from routegraph.core.reshaping import union_all
from routegraph.core.scratch import create_scratch_folder
from routegraph.graph import AIRLINE, AIRPORT
from routegraph.operators import carriers, competition, lookups, traffic
from routegraph.operators import degrees as connectivity
from routegraph.operators.loading import union_node_tables
from routegraph.plans.report import ReportParameters, digest, run_network_report
from routegraph.queries import parameters
from routegraph.sources.tables import read_graph, read_table


def filter_by_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter airports to the search cities and countries, sorted by country."""
    allowed_values = {
        "city": parameters.SEARCH_CITIES,
        "country": parameters.SEARCH_COUNTRIES,
    }
    return lookups.filter_by_values(
        read_table(spark, data_dir, "airports"), allowed_values
    ).orderBy("country")


def search_by_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports in the search countries whose name contains any of the search substrings."""
    airports = read_table(spark, data_dir, "airports")
    allowed_values = {"country": parameters.SEARCH_COUNTRIES}
    return lookups.search_by_substring(
        airports, "name", parameters.SEARCH_FRAGMENTS, allowed_values
    ).drop("airport_id")


def match_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three exact-match lookups: airlines by country, airports by name, and airports by city and country."""
    graph = read_graph(spark, data_dir)
    searches = [
        (AIRLINE, {"country": parameters.CARRIER_COUNTRY}),
        (AIRPORT, {"name": parameters.TARGET_AIRPORT}),
        (AIRPORT, parameters.METROPOLIS),
    ]
    matches = union_all(
        union_node_tables(
            {label: lookups.match_nodes(graph.table(label), **properties)}
        ).withColumn("lookup", lit(lookup_id))
        for lookup_id, (label, properties) in enumerate(searches, start=1)
    )
    return matches.select("lookup", "label", "node_id", "name", "city", "country")


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route edge with its departure and arrival airport properties."""
    endpoint_columns = [
        f"{prefix}_{name}"
        for prefix in ("dep", "arr")
        for name in ("airport_id", "name", "city", "country")
    ]
    return (
        read_graph(spark, data_dir)
        .triplets()
        .select("route_id", "airline_id", "equipment", *endpoint_columns)
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest legs (directed airport pairs), ranked by minimum flight duration."""
    legs = (
        read_graph(spark, data_dir)
        .legs()
        .toDF("dep_airport_id", "arr_airport_id", "minutes")
    )
    return ordering.top_k(legs, "minutes", 10, ["dep_airport_id", "arr_airport_id"])


def active_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airlines in ``CARRIER_COUNTRY`` that operate from at least one airport."""
    return carriers.active_carriers(
        read_graph(spark, data_dir), parameters.CARRIER_COUNTRY
    )


def airline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airline's route count, coverage, aircraft type count, domestic share and main base."""
    return carriers.airline_profile(read_graph(spark, data_dir))


def suspect_airline_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's home-country and total route counts, flagging a low home-country share."""
    return carriers.suspect_airline_links(read_graph(spark, data_dir))


def route_scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domestic and international routes."""
    return traffic.route_scope_counts(read_graph(spark, data_dir))


def busiest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport pair with the most routes, counting both directions."""
    return traffic.busiest_pairs(read_graph(spark, data_dir))


def equipment_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five airport pairs served by the most distinct aircraft types."""
    return traffic.equipment_diversity(read_graph(spark, data_dir))


def equipment_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes, airlines and airport pairs per aircraft type."""
    return traffic.equipment_frequencies(read_graph(spark, data_dir))


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes, airport pairs and airlines by departure and arrival country."""
    return traffic.country_flows(read_graph(spark, data_dir))


def pair_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize routes, airlines, aircraft types and directionality for each served airport pair."""
    return traffic.pair_competition(read_graph(spark, data_dir))


def competing_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five airline pairs that compete on the most airport pairs."""
    return competition.competing_carriers(read_graph(spark, data_dir))


def closest_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's closest competitor and the share of the airline's network it overlaps."""
    return competition.closest_competitor(read_graph(spark, data_dir))


def similar_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline pairs whose networks have a Jaccard similarity of at least 0.5."""
    return competition.similar_airlines(read_graph(spark, data_dir))


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's out-degree, in-degree, total degree and neighbour count."""
    return connectivity.degrees(read_graph(spark, data_dir))


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airports by degree."""
    return connectivity.top_hubs(read_graph(spark, data_dir))


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum airport degree and the number of major hubs."""
    return connectivity.degree_summary(read_graph(spark, data_dir))


def degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airport degree percentiles."""
    return connectivity.degree_quantiles(read_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution and the cumulative share of connections by descending degree."""
    return connectivity.degree_distribution(read_graph(spark, data_dir))


def power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the tail of the degree distribution and report goodness of fit."""
    return connectivity.power_law_fit(read_graph(spark, data_dir))


def network_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results of the nine standard report queries and return them in one table."""
    report_params = ReportParameters(
        parameters.CARRIER_COUNTRY, parameters.SOURCE_AIRPORT, parameters.TARGET_AIRPORT
    )
    return digest(
        run_network_report(
            read_graph(spark, data_dir),
            create_scratch_folder(spark, "report"),
            report_params,
        )
    )
