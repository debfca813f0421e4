"""DuckDB reference SQL for the queries in :mod:`routegraph.queries.cleaning`."""

from routegraph.queries.shared_sql import normalization_ctes
from routegraph.schemas import RECORD_COLUMNS

_CELLS = ", ".join(RECORD_COLUMNS)
_WITH = f"""WITH {normalization_ctes("route_records")}, fixes AS (
    SELECT c.* FROM raw_mentions m JOIN airport_corrections c USING (name)
    WHERE m.city IS DISTINCT FROM c.city OR m.country IS DISTINCT FROM c.country
)"""

STRIP_CELLS = f"{_WITH} SELECT * FROM records"

NORMALIZE_COLUMNS = """
SELECT src_order, dep_name AS name, dep_city AS city, dep_country AS country, 'departure' AS role FROM route_records
UNION ALL
SELECT src_order, arr_name, arr_city, arr_country, 'arrival' FROM route_records"""

APPLY_CORRECTIONS = f"{_WITH} SELECT * FROM corrected"

STACK_ROLES = f"""{_WITH}
SELECT name, city, country, count(*) AS n_rows,
       if(min(seen)[1] = 0, 'departure', 'arrival') AS first_role, min(seen)[2] AS first_src_order
FROM raw_mentions GROUP BY name, city, country"""

AUDIT_CONFLICTS = f"""{_WITH}
SELECT *, count(*) OVER (PARTITION BY name) AS n_variants
FROM (SELECT DISTINCT name, city, country FROM raw_mentions WHERE name IS NOT NULL)
QUALIFY n_variants > 1 ORDER BY name"""

CORRECTION_LOG = f"""{_WITH}
SELECT name, city, country, count(*) AS rows_fixed, (SELECT count(*) FROM fixes) AS total_fixed
FROM fixes GROUP BY name, city, country"""

RESIDUAL_CONFLICTS = f"""{_WITH}
SELECT name, city, country, count(*) OVER (PARTITION BY name) AS n_variants FROM variants QUALIFY n_variants > 1"""

CORRECTION_ERROR_PATTERNS = f"""{_WITH}, errors AS (
    SELECT name, m.country AS wrong_country, c.country AS right_country, c.city,
           count(*) AS n_mentions, count(*) FILTER (seen[1] = 1) AS n_arrivals
    FROM raw_mentions m JOIN airport_corrections c USING (name) WHERE m.country <> c.country GROUP BY ALL
)
SELECT * EXCLUDE (city), EXISTS (
    SELECT 1 FROM raw_mentions m
    WHERE m.city = e.city AND m.country = e.wrong_country
      AND m.name IS NOT NULL AND m.name NOT IN (SELECT name FROM airport_corrections)
) AS city_collision
FROM errors e"""

CORRECTION_IMPACT = f"""{_WITH}
SELECT if(r.dep_country = r.arr_country, 'Domestic', 'International') AS scope_before,
       if(c.dep_country = c.arr_country, 'Domestic', 'International') AS scope_after, count(*) AS n_records
FROM records r JOIN corrected c USING (src_order) GROUP BY ALL"""

REPEATED_SERVICES = f"""{_WITH}
SELECT airline_name, dep_name, arr_name, count(*) AS n_records,
       count(DISTINCT [{_CELLS}]) AS n_versions, min(src_order) AS first_src_order
FROM records WHERE airline_name || dep_name || arr_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

RAW_PROFILE = f"""{_WITH}
SELECT 'total_rows' AS metric, count(*) AS value FROM records
UNION ALL SELECT 'total_columns', 9
UNION ALL SELECT 'departure_names', count(DISTINCT dep_name) FROM records
UNION ALL SELECT 'arrival_names', count(DISTINCT arr_name) FROM records
UNION ALL SELECT 'airport_names', count(DISTINCT name) FROM raw_mentions
UNION ALL SELECT 'airline_names', count(DISTINCT airline_name) FROM records
UNION ALL SELECT 'missing_equipment', count(*) FROM records WHERE coalesce(equipment, '') = ''
UNION ALL SELECT 'all_null_rows', count(*) FROM records WHERE coalesce({_CELLS}) IS NULL
UNION ALL SELECT 'conflicting_names', count(name) FROM (
    SELECT name FROM raw_mentions GROUP BY name HAVING count(DISTINCT [city, country]) > 1)
UNION ALL SELECT 'values_corrected', count(*) FROM fixes"""

# The exact counts that ``raw_distinct_estimates`` approximates.
EXACT_DISTINCT_COUNTS = f"""{_WITH}
SELECT grouping(airline_country) = 1 AS is_total, airline_country, count(DISTINCT src_order) AS n_records,
       count(DISTINCT airline_name) AS n_airlines, count(DISTINCT airport) AS n_airports,
       count(DISTINCT [dep_name, arr_name]) FILTER (dep_name || arr_name IS NOT NULL) AS n_pairs
FROM (SELECT *, unnest([dep_name, arr_name]) AS airport FROM records) GROUP BY ROLLUP (airline_country)"""

NEAR_DUPLICATE_AIRPORT_NAMES = f"""{_WITH}, names AS (
    SELECT name, lower(name) AS folded, count(*) AS mentions FROM raw_mentions WHERE name <> '' GROUP BY name
), wildcards AS (
    SELECT name, folded, mentions, left(folded, gap) AS before, substr(folded, gap + skip) AS after
    FROM names, range(length(folded) + 1) AS gaps(gap), (VALUES (1), (2)) AS skips(skip)
)
SELECT DISTINCT a.name AS name1, b.name AS name2, (a.folded <> b.folded)::INT AS distance,
       a.mentions AS mentions1, b.mentions AS mentions2
FROM wildcards a JOIN wildcards b USING (before, after) WHERE a.name < b.name"""

CANONICALIZE = f"""{_WITH}
SELECT name, country, arg_min(city, seen) FILTER (city IS NOT NULL) AS city
FROM variants WHERE country IS NOT NULL GROUP BY name, country"""

ASSIGN_ENTITY_IDS = f"""{_WITH}
SELECT 'Airport' AS label, airport_id AS node_id, name FROM new_airports
UNION ALL
SELECT 'Airline', airline_id, name FROM new_airlines"""

ASSIGN_RECORD_IDS = "SELECT row_number() OVER (ORDER BY src_order) AS route_id, src_order FROM route_records"

CANONICAL_AIRPORTS = f"{_WITH} SELECT * FROM new_airports"

CANONICAL_AIRPORTS_BY_ROWS = f"""{_WITH}, winners AS (
    SELECT * FROM variants WHERE city IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY n_rows DESC, seen) = 1
)
SELECT row_number() OVER (ORDER BY name) AS airport_id, name, city, country, coalesce(n_rows, 0) AS n_votes, n_mentions
FROM (SELECT name, sum(n_rows)::BIGINT AS n_mentions FROM variants GROUP BY name) LEFT JOIN winners USING (name)"""

CANONICAL_AIRLINES = f"{_WITH} SELECT * FROM new_airlines"

RESOLVE_KEYS = f"{_WITH} SELECT route_id, airline_id, dep_airport_id, arr_airport_id, equipment FROM new_routes"

DERIVE_OPERATES = f"{_WITH} SELECT DISTINCT airline_id, dep_airport_id FROM new_routes"

UNRESOLVED_KEYS = f"""{_WITH}
SELECT count(*) - count(dep_airport_id) AS missing_dep, count(*) - count(arr_airport_id) AS missing_arr,
       count(*) - count(airline_id) AS missing_airline, count(*) - count(dep_airport_id + arr_airport_id) AS unloadable
FROM new_routes"""

ETL_SUMMARY = f"""{_WITH}, new_operates AS (SELECT DISTINCT airline_id, dep_airport_id FROM new_routes)
SELECT 'input_rows' AS metric, count(*) AS value FROM records
UNION ALL SELECT 'routes', count(*) FROM new_routes
UNION ALL SELECT 'airports', count(*) FROM new_airports
UNION ALL SELECT 'airlines', count(*) FROM new_airlines
UNION ALL SELECT 'operates', count(*) FROM new_operates
UNION ALL SELECT 'total_nodes', (SELECT count(*) FROM new_airports) + (SELECT count(*) FROM new_airlines)
UNION ALL SELECT 'total_edges', (SELECT count(dep_airport_id + arr_airport_id) FROM new_routes)
                                + (SELECT count(airline_id + dep_airport_id) FROM new_operates)
UNION ALL SELECT 'countries', count(DISTINCT country) FROM new_airports"""

RECORDS_TO_ROUTE_SCOPE = f"""{_WITH}
SELECT if(dep_country = arr_country AND dep_country <> '', 'Domestic', 'International') AS route_type,
       count(*) AS record_count
FROM new_routes WHERE dep_name IS NOT NULL AND arr_name IS NOT NULL GROUP BY ALL"""

VERIFY_CORRECTIONS = """
SELECT c.name, c.country, count(r.country) AS n_candidates, count(*) FILTER (r.country = c.country) AS n_agreeing,
       CASE WHEN n_candidates = 0 THEN 'unmatched' WHEN n_agreeing > 0 THEN 'confirmed' ELSE 'mismatch' END AS verdict
FROM airport_corrections c LEFT JOIN airport_registry r ON r.name = c.name AND r.kind IN ('large', 'medium')
GROUP BY c.name, c.country"""

PROPOSE_CORRECTIONS = f"""{_WITH}, listed AS (
    SELECT name, city, country FROM airport_registry
    WHERE city IS NOT NULL AND country IS NOT NULL AND kind IS DISTINCT FROM 'closed'
    GROUP BY name, city, country QUALIFY count(*) OVER (PARTITION BY name) = 1
)
SELECT name, l.city, l.country,
       count(*) FILTER (m.city IS DISTINCT FROM l.city OR m.country IS DISTINCT FROM l.country) AS rows_affected
FROM raw_mentions m JOIN listed l USING (name)
WHERE name NOT IN (SELECT name FROM airport_corrections)
GROUP BY name, l.city, l.country HAVING count(DISTINCT m.country) > 1"""

ENRICH_AIRPORT_TIME_ZONES = """
SELECT a.*, arg_min(r.time_zone, r.registry_id) AS time_zone
FROM airports a LEFT JOIN airport_registry r ON r.name = a.name AND r.country = a.country AND r.time_zone IS NOT NULL
GROUP BY ALL"""

MERGE_AIRPORT_DELIVERY = f"""{_WITH}
SELECT a.airport_id, name, coalesce(n.city, a.city) AS city, coalesce(n.country, a.country) AS country,
       if(coalesce(n.city, a.city) IS DISTINCT FROM a.city OR coalesce(n.country, a.country) IS DISTINCT FROM a.country,
          'updated', 'unchanged') AS status
FROM airports a LEFT JOIN new_airports n USING (name)
UNION ALL
SELECT (SELECT coalesce(max(airport_id), 0) FROM airports) + row_number() OVER (ORDER BY name),
       name, city, country, 'inserted'
FROM new_airports WHERE name NOT IN (SELECT name FROM airports)"""
