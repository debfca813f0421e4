"""Generate a small random network consisting mostly of edge cases.

All data is synthetic test data, including the deliberately corrupted lines and ids.
"""

import csv
import io
import random
from datetime import datetime, timedelta, timezone

from routegraph.queries.parameters import SOURCE_AIRPORT, TARGET_AIRPORT
from routegraph.schemas import EXPORT_SCHEMAS, ROUTE_FILE_HEADERS

_NAMES = [
    SOURCE_AIRPORT,
    TARGET_AIRPORT,
    "Alder",
    "alder",
    "ALDER",
    "Aldér",
    "Alders",
    "Birch, Old",
    'Cedar "Field"',
    "Zed",
    "Ｚed",
    "\U0001f6eb Strip",
    "A > B",
    "A",
    "B",
    "NA",
    "#1",
    "back\\slash",
    "Long " * 60,
    "",
]
_CITIES = ["Zhoravel", "Pellumbra", "Eldwyck", "eldwyck", "null", "", None]
_COUNTRIES = [
    "Kessandria",
    "Ostrevia",
    "Ostrevia",
    "OSTREVIA",
    "Brennovar",
    "Tarsheb, Union of",
    "",
    None,
]
_EQUIPMENT = [
    "J1",
    "J1;J2",
    "j1; J2 ;;J2",
    "J3/A;",
    ";",
    " ; ",
    "",
    None,
    "J4;" * 800 + "J5",
]
_PADDING = ["", "", "", "", " ", "\t", "\xa0 ", "\x1f", "\x85", chr(0x2003)]
_DURATIONS = [10, 10, 20, 20, 30, 40, 9999, 2**31 - 1, 0, -5, None]
_RAW_IDS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "1.0",
    "2.7",
    "+3",
    "-4",
    "005",
    "9007199254740993",
    "9007199254740992.0",
    "9223372036854775808",
    "",
    " 1",
    "1e1",
    "x",
    "٣",
]
_MALFORMED_LINES = [
    "",
    " \t",
    '"cut',
    'in"side,x',
    '"a"b,c',
    "," * 20,
    ",",
    "short",
    '""',
]
_START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def generate_edge_case_tables(seed):
    """Generate rows for all eleven tables, enforcing only their key constraints."""
    rng = random.Random(seed)
    airport_ids = [0, -3, 2**62, *rng.sample(range(1, 200), 27)]
    airline_ids = [0, -1, *rng.sample(range(1, 99), 10)]
    names = [
        SOURCE_AIRPORT,
        TARGET_AIRPORT,
        "two\r\nlines",
        "cr\rlf\n",
        " padded ",
        *rng.choices(_NAMES, k=25),
    ]

    def random_airport_id():
        return rng.choice([*airport_ids[:4] * 6, *airport_ids[:-3], None, 999])

    def random_route():
        airline_id = rng.choice([*airline_ids[:-1], *airline_ids[:2], None, 555])
        return (
            airline_id,
            random_airport_id(),
            random_airport_id(),
            rng.choice(_EQUIPMENT),
            rng.choice(_DURATIONS),
        )

    routes = [
        (route_id, *random_route()) for route_id in rng.sample(range(-20, 900), 260)
    ]
    parallel_routes = [
        (2000 + i, airline_ids[-2], *route[2:])
        for i, route in enumerate(routes)
        if route[1] == 0
    ]
    return {
        "airports": [(key, name, *_place(rng)) for key, name in zip(airport_ids, names)]
        + [
            (300, "Pellumbra Moor", "Zhoravel", "Ostrevia"),
            (301, "Pellumbra Moor", "Pellumbra", "Kessandria"),
        ],
        "airlines": [
            (key, rng.choice(_NAMES[2:]), rng.choice(_COUNTRIES)) for key in airline_ids
        ],
        "routes": routes + parallel_routes + [(3000,)],
        "operates": [random_route()[:2] for _ in range(120)] + [(None, None)] * 2,
        "route_changes": _random_changes(rng, routes, random_route),
        "trip_requests": [
            (key, random_airport_id(), random_airport_id(), _random_timestamp(rng))
            for key in range(150)
        ],
        "route_records": _random_records(rng),
        "airport_corrections": [
            (name, "Eldwyck", rng.choice(["Ostrevia", " Padded"]))
            for name in ("Zed", "A", " B", "x")
        ],
        "airport_registry": [
            (
                key,
                rng.choice(_NAMES) + rng.choice(["", "x", "s Field", "x", "yz"]),
                kind,
                *_place(rng),
                0.0,
                0.0,
                tz,
            )
            for key in rng.sample(range(500), 90)
            for kind in [rng.choice(["large", "medium", "small", "closed", None])]
            for tz in [rng.choice(["UTC+01:00", "UTC-03:00", None])]
        ],
        "route_csv_lines": _random_route_lines(rng),
        "graph_csv_lines": _random_export_lines(rng),
    }


def _place(rng):
    return rng.choice(_CITIES), rng.choice(_COUNTRIES)


def _random_timestamp(rng):
    return _START + timedelta(
        hours=6 * rng.randrange(12), microseconds=rng.choice([0, -1])
    )


def _random_fields(rng):
    names = [rng.choice([*_NAMES, None]) for _ in range(3)]
    fields = [
        names[0],
        rng.choice(_COUNTRIES),
        names[1],
        *_place(rng),
        names[2],
        *_place(rng),
        rng.choice(_EQUIPMENT),
    ]
    return [
        field if field is None else rng.choice(_PADDING) + field + rng.choice(_PADDING)
        for field in fields
    ]


def _random_records(rng):
    rows = [_random_fields(rng) for _ in range(70)]
    rows += rows[:8] + [[*row[:-1], "J9\r\n"] for row in rows[5:12]] + [[None] * 9]
    return [
        (order, *row)
        for order, row in zip(rng.sample(range(-50, 10**12), len(rows)), rows)
    ]


def _random_changes(rng, routes, random_route):
    changes = []
    for change_id in rng.sample(range(1000), 140):
        route = rng.choice(
            [
                *routes[:40],
                (5000, *random_route()),
                (5001, *random_route()),
                (5002, *random_route()),
            ]
        )
        event_ts = _random_timestamp(rng)
        delay = timedelta(
            hours=rng.choice([-1, 0, 1, 24, 24, 100]), microseconds=rng.choice([0, 1])
        )
        values = rng.choice([route[1:], random_route(), random_route(), (None,) * 5])
        changes.append(
            (
                change_id,
                route[0],
                rng.choice(["upsert", "delete", "DELETE"]),
                *values,
                event_ts,
                event_ts + delay,
            )
        )
    changes += rng.sample(changes, 25)
    rng.shuffle(changes)
    return changes


def _format_csv_line(rng, fields):
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ).writerow(fields)
    return buffer.getvalue()


def _number_and_shuffle(rng, lines):
    """Assign increasing ids to the lines and return them in random order."""
    rows = [(3 * i, *line) for i, line in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def _random_route_lines(rng):
    columns = list(ROUTE_FILE_HEADERS.values())
    headers = {
        "z.csv": ",".join(columns),
        "Z.csv": _format_csv_line(rng, [f" {name}\t" for name in reversed(columns)]),
        "drifted.csv": ",".join(
            [columns[2], *columns[:-2], "Plane name", "", "Remarks"]
        ),
        "broken header.csv": '"Airline Name',
        "blank header.csv": "",
    }
    lines = [("header only.csv", headers["z.csv"])]
    for file_name, header in headers.items():
        body = [_format_csv_line(rng, _random_fields(rng)) for _ in range(20)]
        lines += [
            (file_name, text)
            for text in [header, *rng.sample(body + _MALFORMED_LINES + body[:2], 31)]
        ]
    return _number_and_shuffle(rng, lines)


def _random_export_lines(rng):
    lines = [("notes", "b.csv", "airport_id"), ("notes", "b.csv", "77")]
    for folder, schema in EXPORT_SCHEMAS.items():
        for file_name, columns in (
            ("b.csv", schema.names),
            ("a.csv", ["extra", *reversed(schema.names)]),
        ):
            body = [
                _format_csv_line(
                    rng,
                    [
                        rng.choice(
                            _RAW_IDS if name.endswith("_id") else [*_NAMES, " x "]
                        )
                        for name in columns
                    ],
                )
                for _ in range(7 if folder in ("airports", "airlines") else 40)
            ]
            file_lines = [
                ",".join(columns),
                *body,
                body[0],
                *_MALFORMED_LINES,
                "1" + ",x" * 9,
            ]
            lines += [(folder, file_name, text) for text in file_lines]
    return _number_and_shuffle(rng, lines)
