"""DuckDB reference SQL for the final results of the streaming queries in :mod:`routegraph.queries.feeds`."""

from routegraph.queries.files_sql import DELIVERED_RECORDS
from routegraph.queries.quality_sql import MERGE_ROUTE_CHANGES
from routegraph.queries.shared_sql import (
    EDGES_AND_DEGREES,
    EDGES,
    LATEST_CHANGES,
    normalization_ctes,
)
from routegraph.schemas import ROUTE_VALUE_COLUMNS

STREAM_ROUTE_FILES = f"""WITH {DELIVERED_RECORDS}
SELECT file_name, corrected.* EXCLUDE (src_order) FROM delivered JOIN corrected USING (src_order)"""

STREAM_CONFLICT_AUDIT = f"""WITH {normalization_ctes("route_records")}
SELECT name, count(*) AS n_variants, sum(n_rows)::BIGINT AS n_mentions,
       list_sort(list(src_order))[2] AS conflict_src_order
FROM variants GROUP BY name HAVING n_variants > 1"""

STREAM_ROUTE_UPSERTS = f"""WITH {LATEST_CHANGES}
SELECT route_id, change_id, changed_at AT TIME ZONE 'UTC' AS changed_at, op = 'delete' AS deleted,
       {", ".join(f"if(op = 'delete', NULL, {name}) AS {name}" for name in ROUTE_VALUE_COLUMNS)}
FROM latest"""

STREAM_AIRPORT_DEGREES = f"""WITH before AS (
    WITH {EDGES_AND_DEGREES} FROM degrees
), changed AS ({MERGE_ROUTE_CHANGES}
), after AS (
    WITH routes AS (FROM changed), {EDGES_AND_DEGREES} FROM degrees
)
SELECT airport_id, before.degree AS degree_before, after.degree AS degree_after, after.degree >= 100 AS major_hub
FROM before JOIN after USING (airport_id)"""

STREAM_DAILY_CHANGES = """
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_date, airline_id, count(*) FILTER (op <> 'delete') AS n_upserts,
       count(*) FILTER (op = 'delete') AS n_deletes, count(DISTINCT route_id) AS n_routes
FROM (SELECT DISTINCT * FROM route_changes) WHERE received_at <= changed_at + INTERVAL 24 HOURS GROUP BY ALL"""

STREAM_TRIP_COVERAGE = f"""WITH {EDGES}, arcs AS (
    SELECT DISTINCT dep_airport_id AS src, arr_airport_id AS dst FROM edges
), checked AS (
    SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_date,
           CASE WHEN (origin_id <> destination_id AND origin_id IN (SELECT airport_id FROM airports)
                      AND destination_id IN (SELECT airport_id FROM airports)) IS NOT TRUE THEN 'invalid'
                WHEN EXISTS (FROM arcs WHERE src = origin_id AND dst = destination_id) THEN 'direct'
                WHEN EXISTS (FROM arcs a JOIN arcs b ON b.src = a.dst
                             WHERE a.src = origin_id AND b.dst = destination_id) THEN 'one_stop'
                ELSE 'longer_or_none' END AS coverage
    FROM trip_requests
)
SELECT request_date, coverage, count(*) AS n_requests FROM checked GROUP BY ALL"""
