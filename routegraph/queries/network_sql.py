"""DuckDB reference SQL for the queries in :mod:`routegraph.queries.network`."""

from __future__ import annotations

from routegraph.queries import parameters
from routegraph.queries.journeys_sql import BOUNDED_PATH_COUNT
from routegraph.queries.quality_sql import SCHEMA_PROFILE
from routegraph.queries.shared_sql import EDGES_AND_DEGREES, EDGES, quote_literals

_IN_COUNTRIES = f"country IN ({quote_literals(parameters.SEARCH_COUNTRIES)})"
_NAME_PAIR = (
    "least(dep_name, arr_name) AS airport1, greatest(dep_name, arr_name) AS airport2"
)

_WITH_ENDPOINTS = f"""WITH {EDGES}, ends AS (
    SELECT airline_id, dep_airport_id AS airport_id, dep_country AS visited FROM edges
    UNION ALL
    SELECT airline_id, arr_airport_id, arr_country FROM edges
)"""

_WITH_COMPETITORS = f"""WITH {EDGES}, networks AS (
    SELECT airline_id, name, lo, hi, count(*) OVER (PARTITION BY airline_id) AS size
    FROM edges JOIN airlines USING (airline_id) GROUP BY airline_id, name, lo, hi
), rivals AS (
    SELECT a.airline_id AS id1, b.airline_id AS id2, a.name AS airline1, b.name AS airline2,
           a.size AS size1, b.size AS size2, count(*) AS shared_routes
    FROM networks a JOIN networks b USING (lo, hi) WHERE a.airline_id <> b.airline_id GROUP BY ALL
)"""

FILTER_BY_VALUES = f"""
SELECT * FROM airports WHERE city IN ({quote_literals(parameters.SEARCH_CITIES)}) AND {_IN_COUNTRIES} ORDER BY country"""

SEARCH_BY_SUBSTRING = f"""
SELECT name, city, country FROM airports
WHERE list_bool_or([contains(name, part) FOR part IN [{quote_literals(parameters.SEARCH_FRAGMENTS)}]]) AND {_IN_COUNTRIES}"""

MATCH_NODES = f"""
SELECT 1 AS lookup, 'Airline' AS label, airline_id AS node_id, name, NULL AS city, country
FROM airlines WHERE country = '{parameters.CARRIER_COUNTRY}'
UNION ALL SELECT 2, 'Airport', * FROM airports WHERE name = '{parameters.TARGET_AIRPORT}'
UNION ALL SELECT 3, 'Airport', * FROM airports
WHERE city = '{parameters.METROPOLIS["city"]}' AND country = '{parameters.METROPOLIS["country"]}'"""

TRIPLETS = f"""WITH {EDGES}
SELECT route_id, airline_id, equipment, dep_airport_id, dep_name, dep_city, dep_country,
       arr_airport_id, arr_name, arr_city, arr_country
FROM edges"""

TOP_K = f"""WITH {EDGES}
SELECT dep_airport_id, arr_airport_id, min(flight_duration)::BIGINT AS minutes
FROM edges WHERE flight_duration > 0 AND lo < hi
GROUP BY ALL ORDER BY minutes DESC, dep_airport_id, arr_airport_id LIMIT 10"""

ACTIVE_CARRIERS = f"""
SELECT DISTINCT name AS airline_name FROM airlines JOIN operates USING (airline_id)
WHERE country = '{parameters.CARRIER_COUNTRY}' AND dep_airport_id IN (SELECT airport_id FROM airports)
ORDER BY airline_name"""

AIRLINE_PROFILE = f"""{_WITH_ENDPOINTS}
SELECT airline_id, name,
       (SELECT count(*) FROM edges WHERE airline_id = l.airline_id) AS n_edges,
       (SELECT count(DISTINCT airport_id) FROM ends WHERE airline_id = l.airline_id) AS n_airports,
       (SELECT count(DISTINCT visited) FROM ends WHERE airline_id = l.airline_id) AS n_countries,
       (SELECT count(DISTINCT aircraft_type) FROM edge_types WHERE airline_id = l.airline_id) AS n_aircraft_types,
       (SELECT avg(if(dep_country = arr_country, 1, 0)) FROM edges WHERE airline_id = l.airline_id) AS domestic_share,
       (SELECT dep_airport_id FROM edges WHERE airline_id = l.airline_id
        GROUP BY dep_airport_id ORDER BY count(*) DESC, dep_airport_id LIMIT 1) AS main_base_id
FROM airlines l"""

SUSPECT_AIRLINE_LINKS = f"""{_WITH_ENDPOINTS}, totals AS (
    SELECT airline_id, name, country, count(*) AS n_edges,
           count(*) FILTER (country = dep_country OR country = arr_country) AS n_home_edges
    FROM airlines JOIN edges USING (airline_id) WHERE country IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT visited FROM ends WHERE airline_id = totals.airline_id AND visited IS NOT NULL
           GROUP BY visited ORDER BY count(*) DESC, visited LIMIT 1) AS likely_country,
       10 * n_home_edges < n_edges AS suspect
FROM totals"""

ROUTE_SCOPE_COUNTS = f"""WITH {EDGES}
SELECT if(dep_country = arr_country, 'Domestic', 'International') AS route_type, count(*) AS record_count
FROM edges GROUP BY ALL ORDER BY route_type"""

BUSIEST_PAIRS = f"""WITH {EDGES}
SELECT {_NAME_PAIR}, count(*) AS total_records FROM edges
GROUP BY ALL ORDER BY total_records DESC, airport1, airport2 LIMIT 1"""

EQUIPMENT_DIVERSITY = f"""WITH {EDGES}
SELECT {_NAME_PAIR}, count(DISTINCT aircraft_type) AS distinct_types FROM edge_types
GROUP BY ALL ORDER BY distinct_types DESC, airport1, airport2 LIMIT 5"""

EQUIPMENT_FREQUENCIES = f"""WITH {EDGES}
SELECT aircraft_type, count(DISTINCT route_id) AS n_edges, count(DISTINCT airline_id) AS n_airlines,
       count(DISTINCT [lo, hi]) AS n_airport_pairs
FROM edge_types GROUP BY aircraft_type"""

COUNTRY_FLOWS = f"""WITH {EDGES}
SELECT dep_country, arr_country, count(*) AS n_edges,
       count(DISTINCT [dep_airport_id, arr_airport_id]) AS n_airport_pairs, count(DISTINCT airline_id) AS n_airlines,
       count(*) / sum(count(*)) OVER (PARTITION BY dep_country) AS share
FROM edges GROUP BY dep_country, arr_country"""

PAIR_COMPETITION = f"""WITH {EDGES}
SELECT lo AS airport1_id, hi AS airport2_id, count(*) AS n_edges, count(DISTINCT airline_id) AS n_airlines,
       (SELECT count(DISTINCT aircraft_type) FROM edge_types WHERE lo = e.lo AND hi = e.hi) AS n_aircraft_types,
       (SELECT airline_id FROM edges WHERE lo = e.lo AND hi = e.hi AND airline_id IS NOT NULL
        GROUP BY airline_id ORDER BY count(*) DESC, airline_id LIMIT 1) AS leading_airline_id,
       lo = hi OR count(DISTINCT dep_airport_id) = 2 AS both_ways
FROM edges e GROUP BY lo, hi"""

COMPETING_CARRIERS = f"""{_WITH_COMPETITORS}
SELECT airline1, airline2, shared_routes FROM rivals WHERE id1 < id2
ORDER BY shared_routes DESC, airline1, airline2 LIMIT 5"""

CLOSEST_COMPETITOR = f"""{_WITH_COMPETITORS}
SELECT id1 AS airline_id, id2 AS competitor_id, shared_routes, size1 AS own_routes,
       shared_routes / size1 AS overlap_share, count(*) OVER (PARTITION BY id1) AS n_competitors
FROM rivals QUALIFY row_number() OVER (PARTITION BY id1 ORDER BY shared_routes DESC, id2) = 1"""

SIMILAR_AIRLINES = f"""{_WITH_COMPETITORS}
SELECT id1 AS airline1_id, id2 AS airline2_id, shared_routes,
       shared_routes / (size1 + size2 - shared_routes) AS similarity
FROM rivals WHERE id1 < id2 AND similarity >= 0.5"""

DEGREES = f"""WITH {EDGES_AND_DEGREES}
SELECT airport_id,
       (SELECT count(*) FROM edges WHERE dep_airport_id = airport_id) AS out_degree,
       (SELECT count(*) FROM edges WHERE arr_airport_id = airport_id) AS in_degree,
       degree,
       (SELECT count(DISTINCT hi) FROM edges WHERE lo = airport_id AND lo < hi)
       + (SELECT count(DISTINCT lo) FROM edges WHERE hi = airport_id AND lo < hi) AS n_neighbours
FROM degrees"""

TOP_HUBS = f"""WITH {EDGES_AND_DEGREES}
SELECT name AS airport, city, country, degree AS total_connections FROM degrees
WHERE degree > 0 ORDER BY degree DESC, name, airport_id LIMIT 10"""

DEGREE_SUMMARY = f"""WITH {EDGES_AND_DEGREES}
SELECT count(*) AS total_airports, avg(degree) AS mean_connections, max(degree) AS max_connections,
       min(degree) AS min_connections, count(*) FILTER (degree >= 100) AS major_hubs
FROM degrees"""

DEGREE_DISTRIBUTION = f"""WITH {EDGES_AND_DEGREES}
SELECT DISTINCT degree, count(*) OVER (PARTITION BY degree) AS n_airports, count(*) OVER tail AS n_at_least,
       count(*) OVER tail / count(*) OVER () AS airport_share,
       sum(degree) OVER tail / nullif(sum(degree) OVER (), 0) AS connection_share
FROM degrees WINDOW tail AS (ORDER BY degree DESC)"""

POWER_LAW_FIT = f"""WITH {EDGES_AND_DEGREES}, tails AS (
    SELECT min_degree, degree, count(degree) OVER whole AS n_tail,
           1 + count(degree) OVER whole / sum(ln(degree / (min_degree - 0.5))) OVER whole AS alpha,
           cume_dist() OVER (whole ORDER BY degree DESC) AS observed
    FROM (VALUES (10), (20), (50), (100)) AS cutoffs(min_degree) LEFT JOIN degrees ON degree >= min_degree
    WINDOW whole AS (PARTITION BY min_degree)
)
SELECT min_degree, n_tail, max(alpha) AS alpha,
       max(abs(observed - pow((degree - 0.5) / (min_degree - 0.5), 1 - alpha))) AS max_gap
FROM tails GROUP BY min_degree, n_tail"""


def _report_section_sql(
    section_name: str,
    query: str,
    item: str = "NULL",
    detail: str = "NULL",
    value: str = "NULL",
) -> str:
    return f"""
SELECT '{section_name}' AS question, row_number() OVER ()::INT AS position,
       {item}::VARCHAR AS item, {detail}::VARCHAR AS detail, {value}::DOUBLE AS value
FROM ({query})"""


_DEGREE_METRIC_COLUMNS = (
    "total_airports",
    "mean_connections",
    "max_connections",
    "min_connections",
    "major_hubs",
)
_DEGREE_METRICS = f"""
SELECT unnest([{quote_literals(_DEGREE_METRIC_COLUMNS)}]) AS figure, unnest([{", ".join(_DEGREE_METRIC_COLUMNS)}]) AS amount FROM ({DEGREE_SUMMARY})"""

NETWORK_REPORT_JOB = " UNION ALL ".join(
    [
        _report_section_sql("active_carriers", ACTIVE_CARRIERS, "airline_name"),
        _report_section_sql(
            "route_scope_counts", ROUTE_SCOPE_COUNTS, "route_type", value="record_count"
        ),
        _report_section_sql(
            "busiest_pairs", BUSIEST_PAIRS, "airport1", "airport2", "total_records"
        ),
        _report_section_sql(
            "equipment_diversity",
            EQUIPMENT_DIVERSITY,
            "airport1",
            "airport2",
            "distinct_types",
        ),
        _report_section_sql(
            "bounded_path_count", BOUNDED_PATH_COUNT, value="distinct_routes"
        ),
        _report_section_sql(
            "competing_carriers",
            COMPETING_CARRIERS,
            "airline1",
            "airline2",
            "shared_routes",
        ),
        _report_section_sql(
            "top_hubs", TOP_HUBS, "airport", "country", "total_connections"
        ),
        _report_section_sql(
            "schema_profile", SCHEMA_PROFILE, "label", "property", "n_present"
        ),
        _report_section_sql(
            "degree_summary", _DEGREE_METRICS, "figure", value="amount"
        ),
    ]
)
