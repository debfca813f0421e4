"""Check that query plans scale to large, skewed data and that salting hot keys preserves results."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    md5,
    spark_partition_id,
    when,
)

from routegraph.core import skew
from routegraph.core.skew import join_aggregate
from routegraph.graph import AIRLINE, AIRPORT, OPERATES, RouteGraph
from routegraph.learning import links
from routegraph.operators import competition, degrees, metadata, traffic, trips
from routegraph.queries import catalog, journeys, network
from routegraph.sources.tables import read_graph
from tests.support.tables import assert_rows, make_graph, collect_rows, run_sql

ROW_LEVEL_QUERIES = [
    "read_raw_csv",
    "load_edges",
    "resolve_keys",
    "correction_log",
    "merge_airport_delivery",
    "near_duplicate_airport_names",
    "power_law_fit",
    "competing_carriers",
    "similar_airlines",
    "bounded_paths",
    "trip_path_counts",
    "predict_new_routes",
]
HUB_JOIN_QUERIES = [
    "apply_corrections",
    "resolve_keys",
    "load_edges",
    "triplets",
    "active_carriers",
    "graph_counts",
    "project_edges",
    "route_delivery_diff_job",
    "betweenness",
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_LEVEL_QUERIES)
def test_plans_avoid_broadcasts_cross_joins_global_windows_and_python_udfs(
    spark, data_dirs, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(
        get_physical_plan(catalog.all_queries()[name](spark, data_dirs["small"]))
    )
    for plan in plans:
        assert not re.search(r"Broadcast|CartesianProduct|EvalPython", plan)
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_filters_are_pushed_down_to_scan(spark, data_dirs, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "In(city, " in get_physical_plan(
        network.filter_by_values(spark, data_dirs["small"])
    )
    assert "StringContains(name," in get_physical_plan(
        network.search_by_substring(spark, data_dirs["small"])
    )


def test_degrees_read_two_columns_and_shuffle_once(spark, data_dirs):
    plan = get_physical_plan(network.degree_summary(spark, data_dirs["small"]))
    assert "ReadSchema: struct<dep_airport_id:bigint,arr_airport_id:bigint>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_join_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 90_000, numPartitions=10).select(
        key, md5(col("id").cast("string")).alias("text")
    )
    joined = join_aggregate(df, df.groupBy("key").count(), ["key"])
    partition_stats = joined.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max("text"), F.max("count")
    )
    assert max(row.n for row in partition_stats.collect()) < 9_000


@pytest.fixture
def unaided(configure, monkeypatch):
    """Disable automatic broadcast joins and adaptive query execution (AQE), and target 1,000 rows per task."""
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "40",
    }
    configure({f"spark.sql.{name}": value for name, value in settings.items()})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)


@pytest.mark.parametrize("hub", [0, None])
def test_lookup_salts_hot_key_without_aqe(spark, unaided, hub):
    key = when(col("id") % 3 == 0, hub).otherwise(col("id") % 1000).alias("key")
    df = spark.range(9000).select("id", key, create_map("id", "id").alias("odd.name"))
    lookup_df = spark.range(0, 1000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    rows = (
        skew.look_up(df, {"key": lookup_df})
        .select("id", "value", spark_partition_id())
        .collect()
    )
    keys = [row_id % 1000 if row_id % 3 else hub for row_id in range(9000)]
    expected_values = [None if key is None or key % 2 else -key for key in keys]
    assert sorted(row[:2] for row in rows) == list(enumerate(expected_values))
    assert max(Counter(row[2] for row in rows).values()) < 900


def test_small_lookup_table_is_broadcast_without_hot_key_detection(spark, monkeypatch):
    monkeypatch.setattr(skew, "hot_keys", None)
    plan = get_physical_plan(
        skew.look_up(
            spark.range(10**12), {"id": spark.range(10).withColumn("value", -col("id"))}
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_salted_join_spreads_hot_composite_key_across_partitions(spark, unaided):
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 100) AS one", "id % 3 AS other"
    )
    lookup_df = spark.range(200).selectExpr(
        "id % 100 AS one", "id DIV 100 AS other", "id AS answer"
    )
    joined = skew.join_broadcast_or_salted(
        skewed_df, lookup_df, ["one", "other"], "id", "left"
    )
    rows = joined.select("id", "answer", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, (0, 100 + n % 100, None)[n % 3]) for n in range(9000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 900


@pytest.mark.parametrize("view", [RouteGraph.edges, RouteGraph.triplets])
def test_node_joins_salt_hubs_without_hashing_string_columns(spark, unaided, view):
    routes = [
        (n, n % 50, *((n % 997, n % 991) if n % 3 else (1, 0)), "J1")
        for n in range(9000)
    ]
    graph = make_graph(spark, [(n, "Alder") for n in range(900)], routes)
    route_partitions = view(graph).select("route_id", spark_partition_id())
    rows = route_partitions.collect()
    assert sorted(row[0] for row in rows) == [
        route[0] for route in routes if max(route[2:4]) < 900
    ]
    assert max(Counter(row[1] for row in rows).values()) < 900
    assert not re.search(r"xxhash64.*equipment", get_physical_plan(route_partitions))
    assert (sorted(graph.hubs(AIRPORT)), graph.hubs(AIRLINE)) == ([0, 1], [])
    assert graph.with_routes(graph.routes.limit(5)).hubs(AIRPORT) == []


def test_hub_detection_is_skipped_when_nodes_can_be_broadcast(
    spark, data_dirs, monkeypatch
):
    monkeypatch.setattr(RouteGraph, "hubs", None)
    graph = read_graph(spark, data_dirs["small"])
    edges = graph.with_routes(graph.routes.withColumn("odd.`name", lit(1))).edges()
    assert edges.columns == [*graph.routes.columns, "odd.`name"]
    assert "hashpartitioning" not in get_physical_plan(edges) + get_physical_plan(
        graph.triplets()
    )


@pytest.mark.parametrize("name", HUB_JOIN_QUERIES)
def test_salted_lookups_match_reference_sql(
    spark, data_dirs, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    query = catalog.all_queries()[name]
    assert_rows(
        query(spark, data_dirs["odd"]),
        run_sql(data_dirs["odd"], catalog.get_reference_sql(query))[1],
    )


@pytest.mark.parametrize(
    "query", [journeys.trip_path_counts, journeys.trip_best_itineraries]
)
def test_trips_with_sharded_hubs_match_reference_sql(
    spark, data_dirs, monkeypatch, query
):
    monkeypatch.setattr(trips, "ARCS_PER_SHARD", 3)
    assert_rows(
        query(spark, data_dirs["odd"]),
        run_sql(data_dirs["odd"], catalog.get_reference_sql(query))[1],
    )


def test_recommendations_are_independent_of_ranking_page_size(
    spark, data_dirs, monkeypatch
):
    graph = read_graph(spark, data_dirs["odd"])
    expected = collect_rows(links.recommend_routes(graph))
    monkeypatch.setattr(links, "PLACES_PER_PAGE", 3)
    assert_rows(links.recommend_routes(graph), expected)


@pytest.mark.parametrize(
    "question",
    [
        traffic.busiest_pairs,
        traffic.equipment_diversity,
        competition.competing_carriers,
    ],
)
def test_pair_rankings_are_independent_of_direction_and_partitioning(
    spark, data_dirs, question
):
    graph = read_graph(spark, data_dirs["odd"])
    swapped = {
        "dep_airport_id": col("arr_airport_id"),
        "arr_airport_id": col("dep_airport_id"),
    }
    reversed_graph = replace(
        graph, routes=graph.routes.withColumns(swapped).repartition(5)
    )
    assert_rows(
        question(reversed_graph, 8), collect_rows(question(graph, 8)), ordered=True
    )


def test_triplets_of_operates_edges(spark):
    graph = make_graph(
        spark,
        [(1, "Alder")],
        airlines=[(7, "Ace")],
        operates=[(7, 1), (7, 2), (None, 1)],
    )
    assert_rows(
        graph.triplets(["name"], OPERATES).select("airline_name", "dep_name"),
        [("Ace", "Alder")],
    )


def test_cached_graph_returns_same_results_without_revalidating_endpoints(
    spark, data_dirs
):
    graph = read_graph(spark, data_dirs["odd"])
    queries = [
        degrees.degree_summary,
        competition.competing_carriers,
        metadata.graph_counts,
        RouteGraph.neighbours,
    ]
    expected = [collect_rows(query(graph)) for query in queries]
    undirected_arcs = collect_rows(graph.arcs(undirected=True))
    cached = graph.cached()
    try:
        assert cached.edges() is cached.routes
        assert_rows(cached.arcs(undirected=True), undirected_arcs)
        for query, rows in zip(queries, expected):
            assert_rows(query(cached), rows)
    finally:
        spark.catalog.clearCache()
