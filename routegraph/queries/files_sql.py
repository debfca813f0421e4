"""DuckDB reference SQL for the queries in :mod:`routegraph.queries.files`."""

from __future__ import annotations

from routegraph.queries.shared_sql import normalization_ctes, quote_literals, strip_sql
from routegraph.schemas import (
    EXPORT_SCHEMAS,
    MISSING_VALUE_MARKERS,
    RECORD_COLUMNS,
    ROUTE_FILE_HEADERS,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_HEADER_NAMES = f"[{quote_literals(ROUTE_FILE_HEADERS.values())}]"


def _build_parse_ctes(lines_table: str, file_key: str) -> str:
    """Build CTEs that parse a table of CSV lines into ``headers`` and ``body`` (the remaining non-blank lines)."""
    return f"""
split AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY {file_key}) AS is_header,
           CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
           ] END AS fields
    FROM {lines_table}
), headers AS (
    SELECT {file_key}, coalesce([{strip_sql("field")} FOR field IN fields], []) AS header FROM split WHERE is_header
), body AS (
    SELECT *, coalesce(len(fields) <= len(header), false) AS is_record
    FROM split JOIN headers USING ({file_key}) WHERE NOT is_header AND {strip_sql("line_text")} <> ''
)"""


def _build_cell_expr(header_name: str) -> str:
    return f"nullif(fields[list_position(header, '{header_name}')], '')"


def _build_export_cte(folder: str) -> str:
    def build_typed_expr(name: str) -> str:
        integer_expr = f"regexp_extract({_build_cell_expr(name)}, '^([+-]?[0-9]+)([.][0-9]+)?$', 1)"
        return (
            f"try_cast({integer_expr} AS BIGINT)"
            if name.endswith("_id")
            else _build_cell_expr(name)
        )

    columns = ", ".join(
        f"{build_typed_expr(name)} AS {name}" for name in EXPORT_SCHEMAS[folder].names
    )
    return f"sent_{folder} AS (SELECT file_name, line_id, {columns} FROM body WHERE is_record AND folder = '{folder}')"


_ROUTE_CELLS = ", ".join(
    f"if({_build_cell_expr(header)} IN ({quote_literals(MISSING_VALUE_MARKERS)}), NULL, {_build_cell_expr(header)}) AS {column}"
    for column, header in ROUTE_FILE_HEADERS.items()
)

DELIVERED_RECORDS = f"""{_build_parse_ctes("route_csv_lines", "file_name")}, delivered AS (
    SELECT file_name, line_id, row_number() OVER (ORDER BY file_name, line_id) AS src_order, {_ROUTE_CELLS}
    FROM body WHERE is_record
), {normalization_ctes("delivered")}"""

_WITH_EXPORT = f"""WITH {_build_parse_ctes("graph_csv_lines", "folder, file_name")}, {", ".join(map(_build_export_cte, EXPORT_SCHEMAS))},
sent_nodes AS (
    SELECT 'Airport' AS label, airport_id AS node_id, name, city, country, file_name, line_id FROM sent_airports
    UNION ALL
    SELECT 'Airline', airline_id, name, NULL, country, file_name, line_id FROM sent_airlines
), loaded_nodes AS (
    SELECT label, node_id, name, city, country FROM sent_nodes
    QUALIFY node_id IS NULL OR row_number() OVER (PARTITION BY label, node_id ORDER BY file_name, line_id) = 1
), sent_edges AS (
    SELECT 'ROUTE' AS edge_type, 'Airport' AS src_label, dep_airport_id AS src_id, arr_airport_id AS dst_id,
           route_id, airline_id, equipment
    FROM sent_routes
    UNION ALL
    SELECT 'OPERATES', 'Airline', airline_id, dep_airport_id, NULL, NULL, NULL FROM sent_operates
), checked_edges AS (
    SELECT e.* EXCLUDE (src_label),
           CASE WHEN s.label IS NULL AND t.label IS NULL THEN 'missing_both'
                WHEN s.label IS NULL THEN 'missing_source'
                WHEN t.label IS NULL THEN 'missing_target'
                ELSE 'loaded' END AS outcome
    FROM sent_edges e
    LEFT JOIN loaded_nodes s ON s.label = e.src_label AND s.node_id = e.src_id
    LEFT JOIN loaded_nodes t ON t.label = 'Airport' AND t.node_id = e.dst_id
)"""

READ_RAW_CSV = f"""WITH {DELIVERED_RECORDS}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS record_no, {", ".join(RECORD_COLUMNS)}
FROM delivered"""

HEADER_DRIFT_CHECK = f"""WITH {DELIVERED_RECORDS}, placed AS (
    SELECT *, [list_position(header, name) FOR name IN {_HEADER_NAMES} IF list_contains(header, name)] AS places
    FROM headers
)
SELECT file_name, len(header)::INT AS n_columns,
       coalesce(array_to_string([name FOR name IN {_HEADER_NAMES} IF NOT list_contains(header, name)], ';'), '')
           AS missing_columns,
       len([name FOR name IN header IF NOT list_contains({_HEADER_NAMES}, name)])::INT AS n_extra,
       places <> list_sort(places) AS reordered,
       (SELECT count(*) FROM body WHERE file_name = placed.file_name AND is_record) AS n_records,
       (SELECT count(*) FROM body WHERE file_name = placed.file_name AND NOT is_record) AS n_damaged
FROM placed"""

ROUTE_ETL_JOB = f"WITH {DELIVERED_RECORDS} SELECT * FROM new_routes"

WRITE_TABLES_CSV = """
SELECT table_name, airport_id, airline_id, route_id, dep_airport_id, arr_airport_id, nullif(name, '') AS name,
       nullif(city, '') AS city, nullif(country, '') AS country, nullif(equipment, '') AS equipment
FROM (
    SELECT 'airports' AS table_name, * FROM airports
    UNION ALL BY NAME SELECT 'airlines' AS table_name, * FROM airlines
    UNION ALL BY NAME SELECT 'routes' AS table_name, * FROM routes
    UNION ALL BY NAME SELECT 'operates' AS table_name, * FROM operates
)"""

UNIQUE_VIOLATIONS = f"""{_WITH_EXPORT}
SELECT label, node_id, count(*) AS n FROM sent_nodes WHERE node_id IS NOT NULL GROUP BY ALL HAVING n > 1"""

LOAD_NODES = f"{_WITH_EXPORT} SELECT * FROM loaded_nodes"

LOAD_EDGES = f"{_WITH_EXPORT} SELECT * FROM checked_edges"

GRAPH_IMPORT_JOB = f"""{_WITH_EXPORT}, loaded AS (
    SELECT label FROM loaded_nodes UNION ALL SELECT edge_type FROM checked_edges WHERE outcome = 'loaded'
), counts AS (
    SELECT label,
           (SELECT count(*) FROM body WHERE folder = kinds.folder AND is_record) AS n_records,
           (SELECT count(*) FROM loaded WHERE label = kinds.label) AS n_loaded,
           (SELECT count(*) FROM body WHERE folder = kinds.folder AND NOT is_record) AS n_damaged
    FROM (VALUES ('Airport', 'airports'), ('Airline', 'airlines'), ('ROUTE', 'routes'), ('OPERATES', 'operates'))
        AS kinds(label, folder)
)
SELECT label, n_records, n_loaded, n_records - n_loaded AS n_rejected, n_damaged FROM counts"""

GRAPH_IMPORT_RESUME = f"{_WITH_EXPORT} SELECT * EXCLUDE (outcome) FROM checked_edges WHERE outcome = 'loaded'"
