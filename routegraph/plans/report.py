"""Run the nine standard network analysis queries and publish their results in a single commit."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, map_from_arrays, posexplode

from routegraph.core.concurrency import run_concurrently
from routegraph.core.ordering import add_row_number
from routegraph.core.reshaping import union_all
from routegraph.graph import RouteGraph
from routegraph.operators import (
    carriers,
    competition,
    degrees,
    metadata,
    paths,
    traffic,
)
from routegraph.operators.lookups import filter_by_values
from routegraph.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportParameters:
    """Report settings: the carrier country filter, path endpoints and top-N limit for each ranking."""

    country: str
    source: str
    target: str
    max_hops: int = 3
    busiest_pairs: int = 1
    diverse_pairs: int = 5
    competitors: int = 5
    hubs: int = 10
    hub_degree: int = degrees.MAJOR_HUB_DEGREE


@dataclass(frozen=True)
class Question:
    """A query that returns a sorted result, and the result columns to include in the digest.

    If neither ``item`` nor ``value`` is set, the result is a single row of metrics that the digest unpivots.
    """

    answer: Callable[[RouteGraph, ReportParameters], DataFrame]
    item: str | None = None
    detail: str | None = None
    value: str | None = None


QUESTIONS = {
    "active_carriers": Question(
        lambda g, p: carriers.active_carriers(g, p.country), item="airline_name"
    ),
    "route_scope_counts": Question(
        lambda g, p: traffic.route_scope_counts(g),
        item="route_type",
        value="record_count",
    ),
    "busiest_pairs": Question(
        lambda g, p: traffic.busiest_pairs(g, p.busiest_pairs),
        "airport1",
        "airport2",
        "total_records",
    ),
    "equipment_diversity": Question(
        lambda g, p: traffic.equipment_diversity(g, p.diverse_pairs),
        "airport1",
        "airport2",
        "distinct_types",
    ),
    "bounded_path_count": Question(
        lambda g, p: paths.bounded_path_count(
            g, p.source, p.target, max_hops=p.max_hops
        ),
        value="distinct_routes",
    ),
    "competing_carriers": Question(
        lambda g, p: competition.competing_carriers(g, p.competitors),
        "airline1",
        "airline2",
        "shared_routes",
    ),
    "top_hubs": Question(
        lambda g, p: degrees.top_hubs(g, p.hubs),
        "airport",
        "country",
        "total_connections",
    ),
    "schema_profile": Question(
        lambda g, p: metadata.schema_profile(g), "label", "property", "n_present"
    ),
    "degree_summary": Question(lambda g, p: degrees.degree_summary(g, p.hub_degree)),
}


def run_network_report(
    graph: RouteGraph,
    output: str,
    parameters: ReportParameters,
    questions: Sequence[str] = tuple(QUESTIONS),
) -> dict[str, DataFrame]:
    """Publish one table per selected question, with a ``position`` row number. Other tables are left unchanged."""
    if unknown := set(questions) - set(QUESTIONS):
        raise ValueError(
            f"Unknown questions {sorted(unknown)}; choose from {list(QUESTIONS)}"
        )
    if "bounded_path_count" in questions:
        _warn_of_unknown_airports(graph, [parameters.source, parameters.target])

    spark = graph.routes.sparkSession
    with TableStore(spark, output).commit() as transaction:

        def publish(name: str) -> DataFrame:
            return transaction.replace(
                name,
                add_row_number(QUESTIONS[name].answer(graph, parameters), "position"),
            )

        return run_concurrently(
            spark, {name: partial(publish, name) for name in questions}
        )


def digest(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union all results into one DataFrame with columns ``question, position, item, detail, value``."""
    return union_all(
        _build_digest_rows(QUESTIONS[name], result_df).select(
            lit(name).alias("question"),
            col("position").cast("int"),
            col("item").cast("string"),
            col("detail").cast("string"),
            col("value").cast("double"),
        )
        for name, result_df in results.items()
    )


def _build_digest_rows(question: Question, result_df: DataFrame) -> DataFrame:
    def col_or_null(column: str | None) -> Column:
        return col(column) if column else lit(None)

    if question.item or question.value:
        return result_df.withColumns(
            {
                field: col_or_null(getattr(question, field))
                for field in ("item", "detail", "value")
            }
        )
    metric_columns = result_df.drop("position").columns
    metric_map = map_from_arrays(lit(metric_columns), array(*metric_columns))
    unpivoted = result_df.select(posexplode(metric_map).alias("index", "item", "value"))
    return unpivoted.withColumns({"position": col("index") + 1, "detail": lit(None)})


def _warn_of_unknown_airports(graph: RouteGraph, names: Sequence[str]) -> None:
    known_names = {
        row.name
        for row in filter_by_values(graph.airports, {"name": names})
        .select("name")
        .distinct()
        .collect()
    }
    for name in names:
        if name not in known_names:
            log.warning("No airport is called %r, so no path can be found", name)
