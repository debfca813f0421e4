"""DuckDB SQL reference implementations of the queries in :mod:`routegraph.queries.structure`, where practical."""

from routegraph.queries.shared_sql import EDGES

PROJECT_EDGES = f"""WITH {EDGES}, ways(orientation, src, dst, flight_duration) AS (
    SELECT 'directed', dep_airport_id, arr_airport_id, flight_duration FROM edges
    UNION ALL SELECT 'undirected', dep_airport_id, arr_airport_id, flight_duration FROM edges
    UNION ALL SELECT 'undirected', arr_airport_id, dep_airport_id, flight_duration FROM edges WHERE lo < hi
)
SELECT orientation, src, dst, count(*) AS multiplicity, min(flight_duration) FILTER (flight_duration > 0) AS weight
FROM ways GROUP BY ALL"""

PAGERANK = f"""WITH RECURSIVE {EDGES}, shares AS (
    SELECT dep_airport_id, arr_airport_id, 1 / count(*) OVER (PARTITION BY dep_airport_id) AS share FROM edges
    UNION ALL
    SELECT airport_id, airport_id, 0 FROM airports
), scores AS (
    SELECT 0 AS iteration, airport_id, 0.15::DOUBLE AS score FROM airports
    UNION ALL
    SELECT iteration + 1, arr_airport_id, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN shares ON dep_airport_id = airport_id WHERE iteration < 20 GROUP BY iteration, arr_airport_id
)
SELECT airport_id, name AS airport, score FROM scores JOIN airports USING (airport_id)
WHERE iteration = 20 ORDER BY round(score, 6) DESC, name, airport_id LIMIT 10"""

# Each breadth-first search retains its last two levels through self-loops to avoid revisiting their airports.
BETWEENNESS = f"""WITH RECURSIVE {EDGES}, moves(src, dst) AS (
    SELECT lo, hi FROM edges UNION SELECT hi, lo FROM edges UNION SELECT airport_id, airport_id FROM airports
), searches(step, source, node, hops, paths) AS (
    SELECT 0, airport_id, airport_id, 0, 1::DOUBLE FROM airports
    UNION ALL
    SELECT step + 1, source, dst, coalesce(min(hops) FILTER (src = dst), step + 1), sum(paths)
    FROM searches JOIN moves ON src = node WHERE hops = step OR (hops = step - 1 AND src = dst)
    GROUP BY step, source, dst
), journeys AS (
    SELECT source, node, hops, paths FROM searches WHERE hops = step AND hops > 0
), scores AS (
    SELECT there.node AS airport_id, sum(there.paths * onward.paths / whole.paths) AS score
    FROM journeys there JOIN journeys onward ON onward.source = there.node AND there.source < onward.node
    JOIN journeys whole ON whole.source = there.source AND whole.node = onward.node
    WHERE whole.hops = there.hops + onward.hops GROUP BY ALL
)
SELECT airport_id, name AS airport_name, country, coalesce(score, 0) AS betweenness_score
FROM airports LEFT JOIN scores USING (airport_id)
ORDER BY round(betweenness_score, 6) DESC, name, airport_id LIMIT 10"""
