"""DuckDB reference SQL for the queries in :mod:`routegraph.queries.operations`, where practical."""

from routegraph.queries.shared_sql import EDGES, normalization_ctes, strip_sql

GRAPH_HANDOVER_JOB = f"""WITH {EDGES}
SELECT 'Airport' AS label, airport_id AS node_id, nullif(name, '') AS name, nullif(city, '') AS city,
       nullif(country, '') AS country
FROM airports
UNION ALL BY NAME
SELECT 'Airline' AS label, airline_id AS node_id, nullif(name, '') AS name, nullif(country, '') AS country FROM airlines
UNION ALL BY NAME
SELECT 'ROUTE' AS label, dep_airport_id AS src_id, arr_airport_id AS dst_id, route_id, airline_id,
       nullif(equipment, '') AS equipment
FROM edges
UNION ALL BY NAME
SELECT 'OPERATES' AS label, airline_id AS src_id, dep_airport_id AS dst_id FROM operates
WHERE airline_id IN (SELECT airline_id FROM airlines) AND dep_airport_id IN (SELECT airport_id FROM airports)"""

ROUTE_DELIVERY_DIFF_JOB = f"""WITH sides(is_stored, airline_name, dep_name, arr_name, equipment) AS (
    SELECT true, {strip_sql("l.name")}, {strip_sql("d.name")}, {strip_sql("a.name")}, equipment
    FROM routes JOIN airlines l USING (airline_id)
    JOIN airports d ON d.airport_id = dep_airport_id JOIN airports a ON a.airport_id = arr_airport_id
    UNION ALL
    SELECT false, {strip_sql("airline_name")}, {strip_sql("dep_name")}, {strip_sql("arr_name")}, equipment
    FROM route_records WHERE airline_name IS NOT NULL AND dep_name IS NOT NULL AND arr_name IS NOT NULL
), types AS (
    SELECT airline_name, dep_name, arr_name, {strip_sql("piece")} AS aircraft_type,
           bool_and(is_stored) AS is_dropped, NOT bool_or(is_stored) AS is_added
    FROM (SELECT *, unnest(string_split(equipment, ';')) AS piece FROM sides) GROUP BY ALL
), changed_types AS (
    SELECT airline_name, dep_name, arr_name,
           string_agg(aircraft_type, ';' ORDER BY aircraft_type) FILTER (is_added) AS added,
           string_agg(aircraft_type, ';' ORDER BY aircraft_type) FILTER (is_dropped) AS dropped
    FROM types WHERE aircraft_type <> '' GROUP BY ALL
), services AS (
    SELECT airline_name, dep_name, arr_name,
           count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_delivered
    FROM sides GROUP BY ALL
)
SELECT airline_name, dep_name, arr_name,
       CASE WHEN n_stored = 0 THEN 'added' WHEN n_delivered = 0 THEN 'withdrawn' ELSE 'changed' END AS change,
       n_stored, n_delivered, coalesce(added, '') AS types_added, coalesce(dropped, '') AS types_dropped
FROM services LEFT JOIN changed_types USING (airline_name, dep_name, arr_name)
WHERE n_stored <> n_delivered OR added IS NOT NULL OR dropped IS NOT NULL"""

AIRPORT_NAME_MERGE_JOB = f"""WITH RECURSIVE {normalization_ctes("route_records")}, names AS (
    SELECT name, count(*) AS n_mentions FROM raw_mentions WHERE name <> '' GROUP BY name
), spellings AS (
    SELECT DISTINCT name, city, country, lower(nfc_normalize(name)) AS folded FROM raw_mentions
    WHERE name <> '' AND city <> '' AND country <> ''
), wildcards AS (
    SELECT name, city, country, left(folded, gap) AS before, substr(folded, gap + skip) AS after
    FROM spellings, range(length(folded) + 1) AS gaps(gap), (VALUES (1), (2)) AS skips(skip)
), links AS (
    SELECT DISTINCT a.name AS one, b.name AS other
    FROM wildcards a JOIN wildcards b USING (city, country, before, after)
), reach AS (
    SELECT name, name AS reached FROM names
    UNION
    SELECT name, other FROM reach JOIN links ON one = reached
), merged AS (
    SELECT reach.name, first(reached ORDER BY n_mentions DESC, reached) AS merged_name
    FROM reach JOIN names ON names.name = reached GROUP BY reach.name
)
SELECT name, n_mentions, merged_name, dense_rank() OVER (ORDER BY merged_name) AS airport_id
FROM names JOIN merged USING (name)"""

_VALUE_COLUMNS = (
    "airline_id, dep_airport_id, arr_airport_id, equipment, flight_duration"
)

ROUTE_HISTORY_JOB = f"""WITH moments AS (
    SELECT route_id, NULL::TIMESTAMP AS moment, struct_pack({_VALUE_COLUMNS}) AS state FROM routes
    UNION ALL
    SELECT route_id, make_timestamp(epoch_us(changed_at)), CASE WHEN op <> 'delete' THEN struct_pack({_VALUE_COLUMNS}) END
    FROM route_changes QUALIFY row_number() OVER (PARTITION BY route_id, changed_at ORDER BY change_id DESC) = 1
), steps AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY route_id ORDER BY moment NULLS FIRST)
), periods AS (
    SELECT *, lead(moment) OVER in_order AS valid_to, lead(state IS NULL) OVER in_order AS is_deleted
    FROM steps WINDOW in_order AS (PARTITION BY route_id ORDER BY moment NULLS FIRST)
)
SELECT route_id, row_number() OVER (PARTITION BY route_id ORDER BY moment NULLS FIRST)::INT AS version,
       moment AS valid_from, valid_to,
       CASE is_deleted WHEN true THEN 'delete' WHEN false THEN 'update' END AS ended_by, state.*
FROM periods WHERE state IS NOT NULL"""

ALTERNATE_AIRPORTS_JOB = f"""WITH {EDGES}, destinations AS (
    SELECT dep_airport_id AS airport_id, list(DISTINCT arr_airport_id) AS served FROM edges WHERE lo < hi GROUP BY ALL
), located AS (
    SELECT airport_id, latitude, longitude, coalesce(served, []) AS served
    FROM airports JOIN airport_registry USING (name, country) LEFT JOIN destinations USING (airport_id)
    WHERE kind IS DISTINCT FROM 'closed' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY registry_id) = 1
), pairs AS (
    SELECT a.airport_id, b.airport_id AS alternate_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
           ))) AS distance_km,
           len(a.served) AS n_destinations,
           len(list_intersect(a.served, list_append(b.served, b.airport_id))) AS n_covered
    FROM located a JOIN located b ON a.airport_id <> b.airport_id WHERE len(b.served) > 0
)
SELECT airport_id,
       row_number() OVER (PARTITION BY airport_id ORDER BY round(distance_km, 6), alternate_id)::INT AS position,
       alternate_id, distance_km, n_destinations, n_covered
FROM pairs QUALIFY position <= 3"""
