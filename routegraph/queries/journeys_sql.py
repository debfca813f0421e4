"""DuckDB reference SQL for the bounded path queries in :mod:`routegraph.queries.journeys`."""

from routegraph.queries.parameters import SOURCE_AIRPORT, TARGET_AIRPORT
from routegraph.queries.shared_sql import EDGES

# Enumerate paths one edge at a time, treating parallel edges as distinct.
_WITH_PATHS = f"""WITH RECURSIVE {EDGES}, trails AS (
    SELECT 1 AS hops, arr_airport_id AS here, [dep_name, arr_name] AS names, [route_id] AS used, airline_id
    FROM edges WHERE dep_name = '{SOURCE_AIRPORT}'
    UNION ALL
    SELECT hops + 1, e.arr_airport_id, list_append(names, e.arr_name), list_append(used, e.route_id),
           if(t.airline_id = e.airline_id, e.airline_id, NULL)
    FROM trails t JOIN edges e ON e.dep_airport_id = t.here
    WHERE NOT list_contains(used, e.route_id) AND (hops = 1 OR hops = 2 AND e.arr_name = '{TARGET_AIRPORT}')
), paths AS (
    SELECT * FROM trails WHERE names[-1] = '{TARGET_AIRPORT}'
)"""

BOUNDED_PATHS = f"""{_WITH_PATHS}
SELECT hops, array_to_string(names, ' > ') AS route_sequence FROM paths GROUP BY hops, names"""

BOUNDED_PATH_COUNT = f"""{_WITH_PATHS}
SELECT count(*) AS distinct_routes, count(*) FILTER (hops = 1) AS one_hop,
       count(*) FILTER (hops = 2) AS two_hops, count(*) FILTER (hops = 3) AS three_hops
FROM (SELECT DISTINCT hops, names FROM paths)"""

SINGLE_CARRIER_PATHS = f"""{_WITH_PATHS}
SELECT airline_id, name, count(DISTINCT names) AS distinct_routes, min(hops) AS min_hops
FROM paths JOIN airlines USING (airline_id) GROUP BY ALL"""

# Enumerate walks of up to three arcs per requested pair. is_path is true if the arcs have enough
# parallel edges to complete the walk without reusing an edge.
_WITH_WALKS = f"""WITH {EDGES}, arcs AS (
    SELECT dep_airport_id AS src, arr_airport_id AS dst, count(*) AS n,
           min(flight_duration) FILTER (flight_duration > 0)::BIGINT AS minutes
    FROM edges GROUP BY ALL
), trips AS (
    SELECT origin_id, destination_id, count(*) AS n_requests FROM trip_requests
    WHERE origin_id <> destination_id
      AND origin_id IN (SELECT airport_id FROM airports) AND destination_id IN (SELECT airport_id FROM airports)
    GROUP BY ALL
), walks(origin_id, destination_id, hops, via1_id, via2_id, total_minutes, is_path) AS (
    SELECT origin_id, destination_id, 1, NULL, NULL, minutes, true
    FROM trips JOIN arcs ON src = origin_id AND dst = destination_id
    UNION ALL
    SELECT origin_id, destination_id, 2, a.dst, NULL, a.minutes + b.minutes, true
    FROM trips JOIN arcs a ON a.src = origin_id JOIN arcs b ON b.src = a.dst AND b.dst = destination_id
    UNION ALL
    SELECT origin_id, destination_id, 3, a.dst, b.dst, a.minutes + b.minutes + c.minutes,
           b.n > (a.src = b.src AND a.dst = b.dst)::INT
           AND c.n > (a.src = c.src AND a.dst = c.dst)::INT + (b.src = c.src AND b.dst = c.dst)::INT
    FROM trips JOIN arcs a ON a.src = origin_id JOIN arcs b ON b.src = a.dst
    JOIN arcs c ON c.src = b.dst AND c.dst = destination_id
)"""

TRIP_PATH_COUNTS = f"""{_WITH_WALKS}
SELECT origin_id, destination_id, n_requests, count(*) FILTER (hops = 1) AS one_hop,
       count(*) FILTER (hops = 2) AS two_hops, count(*) FILTER (hops = 3 AND is_path) AS three_hops
FROM trips LEFT JOIN walks USING (origin_id, destination_id) GROUP BY ALL"""

TRIP_BEST_ITINERARIES = f"""{_WITH_WALKS}, best AS (
    SELECT * FROM walks WHERE total_minutes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin_id, destination_id ORDER BY total_minutes, hops, via1_id, via2_id) = 1
)
SELECT request_id, total_minutes, hops, via1_id, via2_id
FROM trip_requests LEFT JOIN best USING (origin_id, destination_id)"""
