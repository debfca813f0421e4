"""DuckDB reference SQL for the queries in :mod:`routegraph.queries.quality`."""

from __future__ import annotations

from routegraph.queries.shared_sql import EDGES, LATEST_CHANGES
from routegraph.schemas import ROUTE_VALUE_COLUMNS

_VALUE_COLUMNS = ", ".join(ROUTE_VALUE_COLUMNS)
_COMMON_CTES = f"""WITH {EDGES}, departures AS (
    SELECT * FROM operates
    WHERE airline_id IN (SELECT airline_id FROM airlines) AND dep_airport_id IN (SELECT airport_id FROM airports)
)"""


def _property_profile_sql(
    kind: str,
    label: str,
    table: str,
    integer_columns: list[str],
    string_columns: list[str],
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{kind}', '{label}', '{column}', '{"INTEGER" if column in integer_columns else "STRING"}', count(*),
                   count({column}), false, {kind == "node" and column in integer_columns} FROM {table}"""
        for column in integer_columns + string_columns
    )


def _foreign_key_check_sql(
    check_name: str, table: str, column: str, valid_ids_sql: str
) -> str:
    return f"SELECT '{check_name}', count(*), count(*) FILTER (({column} IN ({valid_ids_sql})) IS NOT TRUE) FROM {table}"


GRAPH_COUNTS = f"""{_COMMON_CTES}
SELECT 'Airport' AS label, count(*) AS count FROM airports
UNION ALL SELECT 'Airline', count(*) FROM airlines
UNION ALL SELECT 'ROUTE', count(*) FROM edges
UNION ALL SELECT 'OPERATES', count(*) FROM departures"""

PROPERTY_COMPLETENESS = """
SELECT count(*) AS total, count(city) AS has_city, count(*) - count(city) AS missing_city,
       count(country) AS has_country, count(*) - count(country) AS missing_country
FROM airports"""

SCHEMA_PROFILE = f"""{_COMMON_CTES}
SELECT * FROM (
    {_property_profile_sql("node", "Airport", "airports", ["airport_id"], ["name", "city", "country"])}
    UNION ALL {_property_profile_sql("node", "Airline", "airlines", ["airline_id"], ["name", "country"])}
    UNION ALL {_property_profile_sql("edge", "ROUTE", "edges", ["route_id", "airline_id", "flight_duration"], ["equipment"])}
    UNION ALL SELECT 'edge', 'OPERATES', NULL, NULL, count(*), 0, false, false FROM departures
) AS profile(kind, label, property, type, n_rows, n_present, mandatory, is_key)
ORDER BY label, property"""

SCHEMA_GRAPH = f"""{_COMMON_CTES}
SELECT 'Airport' AS src_label, 'ROUTE' AS edge_type, 'Airport' AS dst_label, count(*) AS n_edges,
       count(DISTINCT dep_airport_id) AS n_sources, count(DISTINCT arr_airport_id) AS n_targets
FROM edges
UNION ALL
SELECT 'Airline', 'OPERATES', 'Airport', count(*), count(DISTINCT airline_id), count(DISTINCT dep_airport_id)
FROM departures"""

OPERATES_RECONCILIATION = """
SELECT airline_id, dep_airport_id,
       CASE WHEN o.n IS NULL THEN 'missing' WHEN r.n IS NULL THEN 'stale' ELSE 'repeated' END AS problem,
       coalesce(r.n, 0) AS n_routes, coalesce(o.n, 0) AS n_operates
FROM (SELECT airline_id, dep_airport_id, count(*) AS n FROM routes GROUP BY ALL) r
FULL JOIN (SELECT airline_id, dep_airport_id, count(*) AS n FROM operates GROUP BY ALL) o
    USING (airline_id, dep_airport_id)
WHERE airline_id IS NOT NULL AND dep_airport_id IS NOT NULL AND (r.n IS NULL OR o.n IS DISTINCT FROM 1)"""

_AIRPORT_IDS = "SELECT airport_id FROM airports"
_AIRLINE_IDS = "SELECT airline_id FROM airlines"

GRAPH_VALIDATION_JOB = f"""{_COMMON_CTES}
SELECT *, n_failed = 0 AS passed FROM (
    {_foreign_key_check_sql("route_departure_known", "routes", "dep_airport_id", _AIRPORT_IDS)}
    UNION ALL {_foreign_key_check_sql("route_arrival_known", "routes", "arr_airport_id", _AIRPORT_IDS)}
    UNION ALL {_foreign_key_check_sql("route_airline_known", "routes", "airline_id", _AIRLINE_IDS)}
    UNION ALL {_foreign_key_check_sql("operates_airline_known", "operates", "airline_id", _AIRLINE_IDS)}
    UNION ALL {_foreign_key_check_sql("operates_airport_known", "operates", "dep_airport_id", _AIRPORT_IDS)}
    UNION ALL {_foreign_key_check_sql("airline_connected", "airlines", "airline_id", "SELECT airline_id FROM departures")}
    UNION ALL SELECT 'operates_distinct', count(*), count(*) - count(DISTINCT [airline_id, dep_airport_id])
              FROM operates
    UNION ALL SELECT 'airport_city_present', count(*), count(*) - count(city) FROM airports
    UNION ALL SELECT 'airport_country_present', count(*), count(*) - count(country) FROM airports
    UNION ALL SELECT 'airport_name_unique', count(*), count(*) FILTER (n > 1)
              FROM (SELECT count(*) OVER (PARTITION BY name) AS n FROM airports)
) AS checks(check_name, n_checked, n_failed)"""

MERGE_ROUTE_CHANGES = f"""WITH {LATEST_CHANGES}, merged AS (
    SELECT route_id, {_VALUE_COLUMNS} FROM latest WHERE op <> 'delete'
    UNION ALL
    SELECT route_id, {_VALUE_COLUMNS} FROM routes WHERE route_id NOT IN (SELECT route_id FROM latest)
)
SELECT *, CASE WHEN route_id NOT IN (SELECT route_id FROM routes) THEN 'inserted'
               WHEN route_id IN (SELECT route_id FROM (FROM merged INTERSECT FROM routes)) THEN 'unchanged'
               ELSE 'updated' END AS status
FROM merged"""
