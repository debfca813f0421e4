"""Clean, load and analyse airline route networks."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routegraph.errors import DataQualityError, NotConvergedError
from routegraph.graph import RouteGraph
from routegraph.operators.history import routes_as_of
from routegraph.operators.normalizing import VOTING_STRATEGIES
from routegraph.plans import etl, graph_import, ranking, report, updates, validation
from routegraph.plans.contingency import run_airspace_closure, run_alternate_airports
from routegraph.plans.handover import run_graph_handover
from routegraph.plans.history import read_route_history, run_route_history
from routegraph.plans.intake import run_delivery_diff, run_name_merge
from routegraph.queries.catalog import all_queries
from routegraph.schemas import TABLE_SCHEMAS
from routegraph.session import build_session
from routegraph.sources.csv_tables import read_corrections, read_raw_csv
from routegraph.sources.store import TableStore
from routegraph.sources.tables import (
    read_graph,
    read_graph_as_stored,
    read_table,
    stream_table,
)
from routegraph.streaming.changes import (
    follow_daily_changes,
    follow_degrees,
    follow_route_states,
)
from routegraph.streaming.deliveries import follow_conflicts, follow_route_files
from routegraph.streaming.trips import follow_trip_coverage

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50
_PATH_ARG_HELP = {
    "files": "a route CSV file, or a folder of them",
    "corrections": "a CSV file with the columns name, city and country",
    "export": "the output of etl, or a folder with airports, airlines, routes and operates subfolders",
    "graph": "the output of import, or a folder of <table>.parquet tables",
    "changes": "a Parquet table of route changes",
    "records": "a Parquet table of raw route records",
    "requests": "a Parquet table of trip requests",
    "registry": "a Parquet table of airfields with their coordinates",
    "history": "the output of history",
    "handover": "the folder to publish the CSV files into",
    "tables": "a folder of <table>.parquet tables",
    "output": "the folder to publish into",
}
# Streaming job name -> (start function, source table, readers for its side inputs).
_FEEDS = {
    "route-states": (follow_route_states, "route_changes", []),
    "degrees": (follow_degrees, "route_changes", [read_graph]),
    "daily-changes": (follow_daily_changes, "route_changes", []),
    "conflicts": (
        follow_conflicts,
        "route_records",
        [partial(read_table, name="airport_corrections")],
    ),
    "trip-coverage": (follow_trip_coverage, "trip_requests", [read_graph]),
}
_INTERVAL_HELP = "keep running and look for input this often, such as '1 minute'"
_MULTILINE_HELP = "allow line breaks inside quoted cells"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("routegraph").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(args.master), args)
    except (DataQualityError, NotConvergedError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _run_etl(spark: SparkSession, args: Namespace) -> None:
    """Clean route files into airports, airlines, routes and operates CSV folders."""
    corrections = read_corrections(spark, args.corrections)
    if args.multiline:
        etl.normalize_records(
            read_raw_csv(spark, args.files), corrections, args.output, args.vote
        )
    else:
        etl.run_route_etl(args.files, corrections, args.output, args.vote)


def _run_import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a CSV export into typed graph tables."""
    return graph_import.run_graph_import(
        spark, args.export, args.output, args.strict, args.multiline
    )


def _run_import_batches(spark: SparkSession, args: Namespace) -> None:
    """Import a CSV export in batches, continuing where an earlier run stopped."""
    options = (args.batches, args.stop_after, args.multiline)
    log.info(
        "%d batches remain",
        graph_import.import_in_batches(spark, args.export, args.output, *options),
    )


def _run_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check a graph for dangling ids, repeats, missing properties and schema drift."""
    return validation.run_graph_validation(
        _read_graph(spark, args), args.output, args.strict
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Answer the standing questions about a graph."""
    parameters = report.ReportParameters(
        args.country, args.source, args.target, args.max_hops
    )
    questions = args.question or list(report.QUESTIONS)
    for name, result in report.run_network_report(
        _read_graph(spark, args), args.output, parameters, questions
    ).items():
        print(name)
        result.orderBy("position").show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_rank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank all airports by converged PageRank, continuing from saved progress."""
    return ranking.run_airport_ranking(_read_graph(spark, args), args.output).orderBy(
        "score_rank"
    )


def _run_communities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign every airport to a regional cluster."""
    return ranking.run_community_detection(_read_graph(spark, args), args.output)


def _run_merge_routes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a change feed to a graph's routes, and derive its operates edges anew."""
    changes = _read_table(spark, args.changes, "route_changes")
    graph = _read_graph(spark, args)
    node_tables = (
        {}
        if args.output == args.graph
        else {"airports": graph.airports, "airlines": graph.airlines}
    )
    return (
        updates.run_route_merge(graph.routes, changes, args.output, node_tables)
        .groupBy("status")
        .count()
    )


def _run_history(spark: SparkSession, args: Namespace) -> None:
    """Take a delivery of changes into the stored history of a graph's routes."""
    run_route_history(
        _read_graph(spark, args).routes,
        _read_table(spark, args.changes, "route_changes"),
        args.output,
    )


def _run_as_of(spark: SparkSession, args: Namespace) -> None:
    """Publish the routes as they were at a given time."""
    as_of_time = args.time.replace(tzinfo=args.time.tzinfo or timezone.utc)
    TableStore(spark, args.output).publish(
        {"routes": routes_as_of(read_route_history(spark, args.history), as_of_time)}
    )


def _run_handover(spark: SparkSession, args: Namespace) -> None:
    """Publish a graph as CSV, and rebuild it from those files alone."""
    run_graph_handover(_read_graph(spark, args), args.handover, args.output)


def _run_diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the services that a full delivery would add to a graph, withdraw or change."""
    records = _read_table(spark, args.records, "route_records")
    return (
        run_delivery_diff(_read_graph(spark, args), records, args.output)
        .groupBy("change")
        .count()
    )


def _run_merge_names(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge misspelt airport names, and rewrite the raw records under the merged ones."""
    return run_name_merge(
        _read_table(spark, args.records, "route_records"), args.output
    ).filter("name != merged_name")


def _run_close_airspace(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the requested trips that are lost or get longer when a country's airports close."""
    requests = _read_table(spark, args.requests, "trip_requests")
    return (
        run_airspace_closure(
            _read_graph(spark, args), requests, args.country, args.output
        )
        .groupBy("outcome")
        .count()
    )


def _run_alternates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find each airport's nearest served airports, and how much of its network they cover."""
    return run_alternate_airports(
        _read_graph(spark, args),
        _read_table(spark, args.registry, "airport_registry"),
        args.output,
    )


def _run_follow_files(spark: SparkSession, args: Namespace) -> None:
    """Clean route files as they land in a folder, appending each record once."""
    follow_route_files(
        args.files,
        read_corrections(spark, args.corrections),
        args.output,
        args.interval,
    ).finish()


def _run_follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current from a feed, continuing where an earlier run stopped."""
    start_job, source_table, side_input_readers = _FEEDS[args.job]
    side_inputs = [read(spark, args.tables) for read in side_input_readers]
    return start_job(
        stream_table(spark, args.tables, source_table),
        *side_inputs,
        args.output,
        args.interval,
    ).finish()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query."""
    result = all_queries()[args.name](spark, args.tables)
    return (
        TableStore(spark, args.output).publish({args.name: result})[args.name]
        if args.output
        else result
    )


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def _read_graph(spark: SparkSession, args: Namespace) -> RouteGraph:
    if TableStore(spark, args.graph).last_version() is None:
        return read_graph_as_stored(spark, args.graph)
    return graph_import.read_imported_graph(spark, args.graph)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="routegraph", description=__doc__)
    parser.add_argument("--master", help="the Spark master, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return subparser

    subparser = add_command("etl", _run_etl, "files", "corrections", "output")
    subparser.add_argument(
        "--vote",
        choices=VOTING_STRATEGIES,
        default="distinct",
        help="how conflicting places are settled",
    )
    subparser.add_argument("--multiline", action="store_true", help=_MULTILINE_HELP)

    subparser = add_command("import", _run_import, "export", "output")
    subparser.add_argument(
        "--strict", action="store_true", help="fail if a node id repeats"
    )
    subparser.add_argument("--multiline", action="store_true", help=_MULTILINE_HELP)

    subparser = add_command("import-batches", _run_import_batches, "export", "output")
    subparser.add_argument(
        "--batches",
        type=int,
        default=16,
        help="into how many commits the edges are split",
    )
    subparser.add_argument(
        "--stop-after", type=int, help="end this run after so many batches"
    )
    subparser.add_argument("--multiline", action="store_true", help=_MULTILINE_HELP)

    subparser = add_command("validate", _run_validate, "graph", "output")
    subparser.add_argument(
        "--strict", action="store_true", help="fail if any check does"
    )

    subparser = add_command("report", _report, "graph", "output")
    subparser.add_argument(
        "--country", required=True, help="the country whose active airlines are listed"
    )
    subparser.add_argument(
        "--source", required=True, help="the airport name from which paths are counted"
    )
    subparser.add_argument(
        "--target", required=True, help="the airport name to which paths are counted"
    )
    subparser.add_argument(
        "--max-hops", type=int, default=3, help="the most flights on a counted path"
    )
    subparser.add_argument(
        "--question",
        action="append",
        choices=report.QUESTIONS,
        help="answer only this; may repeat",
    )

    add_command("rank", _run_rank, "graph", "output")
    add_command("communities", _run_communities, "graph", "output")
    add_command("merge-routes", _run_merge_routes, "graph", "changes", "output")
    add_command("history", _run_history, "graph", "changes", "output")

    subparser = add_command("as-of", _run_as_of, "history", "output")
    subparser.add_argument(
        "--time",
        required=True,
        type=datetime.fromisoformat,
        help="in ISO form; UTC by default",
    )

    add_command("handover", _run_handover, "graph", "handover", "output")
    add_command("diff", _run_diff, "graph", "records", "output")
    add_command("merge-names", _run_merge_names, "records", "output")
    add_command("alternates", _run_alternates, "graph", "registry", "output")

    subparser = add_command(
        "close-airspace", _run_close_airspace, "graph", "requests", "output"
    )
    subparser.add_argument(
        "--country", required=True, help="the country whose airports close"
    )

    subparser = add_command(
        "follow-files", _run_follow_files, "files", "corrections", "output"
    )
    subparser.add_argument("--interval", help=_INTERVAL_HELP)

    subparser = add_command("follow", _run_follow, "tables", "output")
    subparser.add_argument(
        "--job", required=True, choices=_FEEDS, help="what to keep current"
    )
    subparser.add_argument("--interval", help=_INTERVAL_HELP)

    subparser = add_command("query", _run_query, "tables")
    subparser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    subparser.add_argument("--output", help=_PATH_ARG_HELP["output"])
    return parser
