"""Explicit schemas for all tables and file layouts. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each route file column to its header name, in the expected order.
ROUTE_FILE_HEADERS = {
    "airline_name": "Airline Name",
    "airline_country": "Airline Country",
    "dep_name": "Departure Airport Name",
    "dep_city": "Departure Airport City",
    "dep_country": "Departure Airport Country/Region",
    "arr_name": "Arrival Airport Name",
    "arr_city": "Arrival Airport City",
    "arr_country": "Arrival Airport Country/Region",
    "equipment": "Plane Name",
}
RECORD_COLUMNS = tuple(ROUTE_FILE_HEADERS)

# Placeholders that spreadsheets and data tools write for missing values in route files.
MISSING_VALUE_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_ROUTE_FIELDS = {
    "airline_id": _ID,
    "dep_airport_id": _ID,
    "arr_airport_id": _ID,
    "equipment": _TEXT,
}
_ROUTE_FIELDS_WITH_DURATION = {**_ROUTE_FIELDS, "flight_duration": IntegerType()}
ROUTE_VALUE_COLUMNS = tuple(_ROUTE_FIELDS_WITH_DURATION)

TABLE_SCHEMAS = {
    "route_records": _build_schema(
        src_order=_ID, **dict.fromkeys(RECORD_COLUMNS, _TEXT)
    ),
    "route_csv_lines": _build_schema(line_id=_ID, file_name=_TEXT, line_text=_TEXT),
    "graph_csv_lines": _build_schema(
        line_id=_ID, folder=_TEXT, file_name=_TEXT, line_text=_TEXT
    ),
    "airport_corrections": _build_schema(name=_TEXT, city=_TEXT, country=_TEXT),
    "airport_registry": _build_schema(
        registry_id=_ID,
        name=_TEXT,
        kind=_TEXT,
        city=_TEXT,
        country=_TEXT,
        latitude=DoubleType(),
        longitude=DoubleType(),
        time_zone=_TEXT,
    ),
    "airports": _build_schema(airport_id=_ID, name=_TEXT, city=_TEXT, country=_TEXT),
    "airlines": _build_schema(airline_id=_ID, name=_TEXT, country=_TEXT),
    "routes": _build_schema(route_id=_ID, **_ROUTE_FIELDS_WITH_DURATION),
    "operates": _build_schema(airline_id=_ID, dep_airport_id=_ID),
    "route_changes": _build_schema(
        change_id=_ID,
        route_id=_ID,
        op=_TEXT,
        **_ROUTE_FIELDS_WITH_DURATION,
        changed_at=TimestampType(),
        received_at=TimestampType(),
    ),
    "trip_requests": _build_schema(
        request_id=_ID, origin_id=_ID, destination_id=_ID, requested_at=TimestampType()
    ),
}

# Schemas of the four CSV folders in a graph export. Flight durations are not exported.
EXPORT_SCHEMAS = {
    "airports": TABLE_SCHEMAS["airports"],
    "airlines": TABLE_SCHEMAS["airlines"],
    "routes": _build_schema(route_id=_ID, **_ROUTE_FIELDS),
    "operates": TABLE_SCHEMAS["operates"],
}
