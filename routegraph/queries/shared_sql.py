"""Shared CTEs and helpers for the DuckDB reference SQL.

The statements are written for clarity rather than speed, and independently of the Spark plans.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote_literals(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of escaped SQL string literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def strip_sql(expression: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``expression``."""
    whitespace = r"[\p{Z}\x09-\x0d\x1c-\x1f\x{85}]+"
    return f"regexp_replace({expression}, '^{whitespace}|{whitespace}$', '', 'g')"


EDGES = f"""
edges AS (
    SELECT r.*, d.name AS dep_name, d.city AS dep_city, d.country AS dep_country,
           a.name AS arr_name, a.city AS arr_city, a.country AS arr_country,
           least(dep_airport_id, arr_airport_id) AS lo, greatest(dep_airport_id, arr_airport_id) AS hi
    FROM routes r
    JOIN airports d ON d.airport_id = r.dep_airport_id
    JOIN airports a ON a.airport_id = r.arr_airport_id
), edge_types AS (
    SELECT * FROM (
        SELECT *, {strip_sql("piece")} AS aircraft_type
        FROM (SELECT *, unnest(string_split(equipment, ';')) AS piece FROM edges)
    ) WHERE aircraft_type <> ''
)"""

EDGES_AND_DEGREES = f"""{EDGES}, degrees AS (
    SELECT airports.*, count(route_id) AS degree
    FROM airports LEFT JOIN (
        SELECT route_id, dep_airport_id AS airport_id FROM edges UNION SELECT route_id, arr_airport_id FROM edges
    ) USING (airport_id)
    GROUP BY ALL
)"""

LATEST_CHANGES = """
latest AS (
    SELECT * FROM route_changes
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""


def _airport_mentions_sql(records_table: str) -> str:
    return f"""
    SELECT dep_name AS name, dep_city AS city, dep_country AS country, [0, src_order] AS seen FROM {records_table}
    UNION ALL
    SELECT arr_name, arr_city, arr_country, [1, src_order] FROM {records_table}"""


def _most_frequent_value_sql(column: str) -> str:
    return f"""(
        SELECT name, {column} FROM variants WHERE {column} IS NOT NULL GROUP BY name, {column}
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, min(seen)) = 1
    )"""


def normalization_ctes(source: str) -> str:
    """Return CTEs that normalize raw ``source`` records into airports, airlines and routes with surrogate keys."""
    return f"""
records AS (
    SELECT src_order, {strip_sql("COLUMNS('^(airline_|dep_|arr_|equipment).*')")} AS "\\0" FROM {source}
), corrected AS (
    SELECT r.* REPLACE (
        coalesce(d.city, dep_city) AS dep_city, coalesce(d.country, dep_country) AS dep_country,
        coalesce(a.city, arr_city) AS arr_city, coalesce(a.country, arr_country) AS arr_country)
    FROM records r
    LEFT JOIN airport_corrections d ON d.name = dep_name
    LEFT JOIN airport_corrections a ON a.name = arr_name
), raw_mentions AS ({_airport_mentions_sql("records")}
), mentions AS ({_airport_mentions_sql("corrected")}
), variants AS (
    SELECT name, city, country, count(*) AS n_rows, min(seen) AS seen, min(seen[2]) AS src_order
    FROM mentions WHERE name IS NOT NULL GROUP BY ALL
), new_airports AS (
    SELECT row_number() OVER (ORDER BY name) AS airport_id, name, city, country
    FROM (SELECT DISTINCT name FROM variants)
    LEFT JOIN {_most_frequent_value_sql("city")} USING (name)
    LEFT JOIN {_most_frequent_value_sql("country")} USING (name)
), new_airlines AS (
    SELECT row_number() OVER (ORDER BY airline_name) AS airline_id, airline_name AS name,
           arg_min(airline_country, src_order) FILTER (airline_country IS NOT NULL) AS country
    FROM records WHERE airline_name IS NOT NULL GROUP BY airline_name
), new_routes AS (
    SELECT row_number() OVER (ORDER BY src_order) AS route_id,
           l.airline_id, airline_name, l.country AS airline_country,
           d.airport_id AS dep_airport_id, dep_name, d.city AS dep_city, d.country AS dep_country,
           a.airport_id AS arr_airport_id, arr_name, a.city AS arr_city, a.country AS arr_country, equipment
    FROM records
    LEFT JOIN new_airlines l ON l.name = airline_name
    LEFT JOIN new_airports d ON d.name = dep_name
    LEFT JOIN new_airports a ON a.name = arr_name
)"""
