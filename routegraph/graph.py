"""The route network as a property graph: one DataFrame per node label and per edge type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from routegraph.core.reshaping import quoted
from routegraph.core.skew import can_broadcast, hot_keys, join_with_hot_keys
from routegraph.functions.routes import usable_weight


@dataclass(frozen=True)
class NodeLabel:
    """A node label with its backing table and primary key column."""

    name: str
    table: str
    key: str


@dataclass(frozen=True)
class Endpoint:
    """A foreign key to a node, and the column prefix used for that node's properties."""

    column: str
    label: NodeLabel
    prefix: str


@dataclass(frozen=True)
class EdgeType:
    """An edge type with its backing table and its source and target endpoints."""

    name: str
    table: str
    source: Endpoint
    target: Endpoint

    def properties_of(self, df: DataFrame) -> DataFrame:
        """Drop the endpoint columns, leaving only the edge properties."""
        return df.drop(self.source.column, self.target.column)


AIRPORT = NodeLabel("Airport", "airports", "airport_id")
AIRLINE = NodeLabel("Airline", "airlines", "airline_id")
OPERATOR = Endpoint("airline_id", AIRLINE, "airline")
DEPARTURE = Endpoint("dep_airport_id", AIRPORT, "dep")
ARRIVAL = Endpoint("arr_airport_id", AIRPORT, "arr")
ROUTE = EdgeType("ROUTE", "routes", DEPARTURE, ARRIVAL)
OPERATES = EdgeType("OPERATES", "operates", OPERATOR, DEPARTURE)
NODE_LABELS = (AIRPORT, AIRLINE)
EDGE_TYPES = (ROUTE, OPERATES)


@dataclass(frozen=True)
class RouteGraph:
    """A directed multigraph of airports and airlines.

    Node ids are unique. A row of ``routes`` or ``operates`` is an *edge* only if both endpoints exist
    as nodes; parallel edges and self-loops are allowed. ``ends_checked`` declares that referential
    integrity already holds, as it does after an import, which saves two joins per query.

    When a node table is too large to broadcast, joins to it spread each hot key (see :meth:`hubs`) across all tasks.
    """

    airports: DataFrame
    airlines: DataFrame
    routes: DataFrame
    operates: DataFrame
    ends_checked: bool = False
    _hubs: dict[tuple[NodeLabel, EdgeType], list] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def with_routes(self, routes: DataFrame) -> RouteGraph:
        """Return a copy with the routes replaced and the endpoints marked as unvalidated."""
        return replace(self, routes=routes, ends_checked=False)

    def cached(self) -> RouteGraph:
        """Return a graph with its nodes and validated edges cached for repeated queries."""
        edges = [self.edges(edge_type) for edge_type in EDGE_TYPES]
        return RouteGraph(
            *[df.cache() for df in (self.airports, self.airlines, *edges)],
            ends_checked=True,
        )

    def table(self, kind: NodeLabel | EdgeType) -> DataFrame:
        """Return the backing DataFrame of a node label or edge type."""
        return getattr(self, kind.table)

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables, keyed by name."""
        return {kind.table: self.table(kind) for kind in (*NODE_LABELS, *EDGE_TYPES)}

    def hubs(self, label: NodeLabel, edge_type: EdgeType = ROUTE) -> list:
        """Return the hot keys of ``label``: ids with too many ``edge_type`` rows for one task. Results are cached."""
        if (label, edge_type) not in self._hubs:
            df = self.table(edge_type)
            endpoint_cols = [
                endpoint.column
                for endpoint in (OPERATOR, DEPARTURE, ARRIVAL)
                if endpoint.label == label
            ]
            ids = array(*[column for column in endpoint_cols if column in df.columns])
            self._hubs[label, edge_type] = hot_keys(
                df.select(explode(ids).alias("id")), "id"
            )
        return self._hubs[label, edge_type]

    def known(
        self,
        df: DataFrame,
        label: NodeLabel,
        *columns: str,
        edge_type: EdgeType = ROUTE,
    ) -> DataFrame:
        """Keep rows whose ``columns`` all reference a ``label`` node. ``edge_type`` determines the hot keys."""
        valid_df = df
        for column in columns:
            valid_df = self._joined(
                valid_df, Endpoint(column, label, column), [], "left_semi", edge_type
            )
        return valid_df.select(*map(quoted, df.columns))

    def between_airports(self, df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        """Keep route-derived rows whose endpoints are both known airports. Aggregate first to validate fewer rows."""
        return df if self.ends_checked else self.known(df, AIRPORT, src_col, dst_col)

    def edges(self, edge_type: EdgeType = ROUTE) -> DataFrame:
        """Return the rows of ``edge_type`` whose endpoints both exist."""
        df = self.table(edge_type)
        if not self.ends_checked:
            for endpoint in (edge_type.source, edge_type.target):
                df = self.known(
                    df, endpoint.label, endpoint.column, edge_type=edge_type
                )
        return df

    def with_properties(
        self,
        df: DataFrame,
        endpoint: Endpoint,
        properties: Sequence[str] | None = None,
        how: str = "inner",
        edge_type: EdgeType = ROUTE,
    ) -> DataFrame:
        """Add the endpoint's properties (default: all) as prefixed columns. ``edge_type`` determines the hot keys."""
        columns = (
            self.table(endpoint.label).drop(endpoint.label.key).columns
            if properties is None
            else properties
        )
        return self._joined(df, endpoint, columns, how, edge_type)

    def triplets(
        self, properties: Sequence[str] | None = None, edge_type: EdgeType = ROUTE
    ) -> DataFrame:
        """Return edges joined with the given properties (default: all) of their source and target nodes."""
        with_source = self.with_properties(
            self.table(edge_type), edge_type.source, properties, edge_type=edge_type
        )
        return self.with_properties(
            with_source, edge_type.target, properties, edge_type=edge_type
        )

    def nodes(self, name: str | None = None) -> DataFrame:
        """Return airport ids in a ``node`` column, optionally filtered by airport ``name``."""
        airports = (
            self.airports if name is None else self.airports.filter(col("name") == name)
        )
        return airports.select(col("airport_id").alias("node"))

    def arcs(
        self,
        undirected: bool = False,
        weight: str | None = None,
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate parallel edges into the ``src, dst, multiplicity`` edge list used by the graph algorithms.

        ``undirected`` adds the reverse of every edge except self-loops. ``weight`` names a column whose
        minimum positive value is returned as ``weight``. ``per`` lists additional grouping columns.
        """
        edges = self.routes.withColumnsRenamed(
            {"dep_airport_id": "src", "arr_airport_id": "dst"}
        )
        if undirected:
            endpoints = array("src", "dst")
            edges = (
                edges.withColumn("way", explode(lit([0, 1])))
                .filter((col("way") == 0) | (col("src") != col("dst")))
                .withColumns(
                    {"src": endpoints[col("way")], "dst": endpoints[1 - col("way")]}
                )
            )
        agg_exprs = [count("*").alias("multiplicity")]
        if weight:
            agg_exprs.append(F.min(usable_weight(weight)).alias("weight"))
        return self.between_airports(
            edges.groupBy("src", "dst", *per).agg(*agg_exprs), "src", "dst"
        )

    def legs(self, weight: str = "flight_duration") -> DataFrame:
        """Return ``src, dst, weight`` for arcs with a positive weight, excluding self-loops."""
        arcs = self.arcs(weight=weight).filter(
            col("weight").isNotNull() & (col("src") != col("dst"))
        )
        # Adding a bigint zero widens integer weights so sums cannot overflow, without truncating fractional ones.
        return arcs.select(
            "src", "dst", (col("weight") + lit(0).cast("bigint")).alias("weight")
        )

    def neighbours(self) -> DataFrame:
        """Return ``src, dst`` for each pair of adjacent airports, once per direction, excluding self-loops."""
        return (
            self.arcs(undirected=True)
            .filter(col("src") != col("dst"))
            .select("src", "dst")
        )

    def _joined(
        self,
        df: DataFrame,
        endpoint: Endpoint,
        properties: Sequence[str],
        how: str,
        edge_type: EdgeType,
    ) -> DataFrame:
        prefixed_cols = [
            col(name).alias(f"{endpoint.prefix}_{name}") for name in properties
        ]
        nodes = self.table(endpoint.label).select(
            col(endpoint.label.key).alias(endpoint.column), *prefixed_cols
        )
        hub_ids = [] if can_broadcast(nodes) else self.hubs(endpoint.label, edge_type)
        # Id columns are enough to distinguish edges, so salting does not need to read string columns.
        id_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]
        return join_with_hot_keys(
            df, nodes, endpoint.column, hub_ids, how, dealt_by=id_cols
        )
