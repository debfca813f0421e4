"""Helpers for building small test tables and comparing results."""

import math
import random
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from routegraph import RouteGraph
from routegraph.core.reshaping import create_literal_table
from routegraph.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Answer:
    """A collected query result that can be used in place of a DataFrame in assertions."""

    columns: list
    rows: list

    @classmethod
    def of(cls, query, *args):
        df = query(*args)
        return cls(df.columns, df.collect())

    def collect(self):
        return list(self.rows)


def arrow_table(name, rows):
    """Convert tuples to an Arrow table with the declared schema, padding short tuples with nulls."""
    schema = TABLE_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def table(spark, name, rows):
    return create_literal_table(spark, rows, TABLE_SCHEMAS[name])


def write_tables(folder, tables):
    """Write every declared table to ``folder`` as Parquet; those missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def make_graph(spark, airports=(), routes=(), airlines=(), operates=()):
    tables = {
        "airports": airports,
        "airlines": airlines,
        "routes": routes,
        "operates": operates,
    }
    return RouteGraph(
        **{name: table(spark, name, rows) for name, rows in tables.items()}
    )


def tables_from_edges(edges, isolated=()):
    """Build airport and route rows from a ``(src, dst)`` edge list."""
    ids = sorted({*isolated, *(node for edge in edges for node in edge)})
    airports = [(node, f"Field {node}") for node in ids]
    return airports, [
        (route_id, 1, src, dst, None, 1) for route_id, (src, dst) in enumerate(edges)
    ]


def make_random_components(seed):
    """Generate thirty disjoint random subgraphs, ranging from forests to densely connected graphs."""
    rng = random.Random(seed)
    ids = rng.sample(range(-500, 500), 30 * 12)
    groups = [ids[start : start + 12] for start in range(0, len(ids), 12)]
    return tables_from_edges(
        [
            tuple(rng.choices(group, k=2))
            for n, group in enumerate(groups)
            for _ in range(n)
        ],
        ids,
    )


def make_ring_of_cliques():
    """Build a ring of twelve cliques with random ids, plus a hub with routes to and from each clique."""
    ids = random.Random(1).sample(range(1, 1000), 12 * 8)
    cliques = [ids[start : start + 8] for start in range(0, len(ids), 8)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(cliques[i - 1][-1], clique[0]) for i, clique in enumerate(cliques)]
    edges += [
        edge
        for clique in cliques
        for edge in ((0, clique[1]), (clique[2], 0), (clique[5], 0))
    ]
    return tables_from_edges(edges, isolated=[1000])


def run_sql(folder, statement):
    """Run a DuckDB statement against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def assert_rows(df, expected, ordered=False):
    """Assert that a DataFrame matches the expected tuples, with a tolerance of 1e-9 for floats."""
    actual = collect_rows(df)
    expected = list(map(tuple, expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row):
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
