"""Exact top-k maximum inner product search (MIPS).

Vectors are sorted by descending norm and split into buckets (the ``shelf`` column). Buckets are searched iteratively,
largest norms first, with one query block and one bucket per task. After each iteration, a query's ``k``-th score
becomes its pruning threshold (the ``floor`` column): tasks skip pairs whose upper bound is below it, and the query
terminates early once no remaining vector has a large enough norm to reach it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sqrt,
    struct,
)
from pyspark.sql.types import IntegralType

from routegraph.core.ordering import top_k_per_group, number_rows
from routegraph.core.reshaping import create_literal_table
from routegraph.core.scratch import (
    StagedTable,
    shuffles_freed,
    stage,
    stage_with_cleanup,
)
from routegraph.core.skew import every_shard, one_shard, repartition_by_key
from routegraph.llm.columns import lent_to_workers, with_struct_fields
from routegraph.llm.kernels import inner_products

# Caps the dimension of the second-moment matrix used for rotation. Later components only add to the residual norm.
MAX_ROTATED = 2048
# Limits the shuffle files written per iteration.
TILES_PER_CORE = 16
_WAVE_GROWTH = 8
_MIN_QUERIES_PER_BLOCK = 256


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    skip_own: bool = True,
    energy: float = 0.9,
    shelf_bytes: int = 1 << 23,
) -> DataFrame:
    """Find the top ``k`` ``vec_id, embedding`` rows by inner product for each ``query_id, embedding`` row.

    Returns ``query_id, rank, vec_id, score``. Ranks start at 1, and ties go to the smaller ``vec_id``. ``skip_own``
    excludes vectors with the same ID as the query. Scores are exact integers, which must fit in 64 bits, if both
    inputs have integer components, and doubles otherwise. ``energy`` is the fraction of the total squared norm
    captured by the singular vectors used for partial sums, and ``shelf_bytes`` is the size of each input per task;
    neither affects the result.

    Rows with a null ID, vector or component, or a non-finite norm, are dropped. Shorter or empty vectors are
    zero-padded. Identical rows are deduplicated, but different vectors with the same ID are scored separately.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one vector per query.")
    element_types = [
        rows.select("embedding").schema[0].dataType.elementType
        for rows in (vectors, queries)
    ]
    number = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    spark = vectors.sparkSession
    metrics = {"width": F.max(size("vector")), "longest": F.max("norm")}
    with shuffles_freed(spark):
        corpus = stage(
            _limit_duplicate_vectors(
                _select_valid_vectors(vectors, "vec_id", number), k + 1
            ),
            **metrics,
        )
        # Generated IDs are only stable once materialized.
        indexed_queries = (
            _select_valid_vectors(queries, "query_id", number)
            .distinct()
            .withColumn("query", monotonically_increasing_id())
        )
        staged_queries = stage(indexed_queries, **metrics)
        top_k = create_literal_table(
            spark, [], f"query bigint, id bigint, score {number}, rank int"
        )
        if corpus.count and staged_queries.count:
            if (
                number == "bigint"
                and corpus.metrics["longest"] * staged_queries.metrics["longest"]
                >= 2**63
            ):
                raise ValueError(
                    "These inner products may not fit 64 bits; give the components as doubles."
                )
            shelf_size = max(
                shelf_bytes
                // (
                    8 * max(corpus.metrics["width"], staged_queries.metrics["width"], 1)
                ),
                1,
            )
            with lent_to_workers(
                spark, np.asarray, _compute_principal_axes(corpus, energy)
            ) as get_axes:
                top_k = _search_buckets_iteratively(
                    corpus,
                    staged_queries.rows,
                    top_k,
                    k,
                    shelf_size,
                    _make_search_kernel(get_axes, k, skip_own),
                )
        corpus.discard()
    results = top_k.join(
        staged_queries.rows.select("query", col("id").alias("query_id")), "query"
    )
    return results.select("query_id", "rank", col("id").alias("vec_id"), "score")


def _select_valid_vectors(rows: DataFrame, id_column: str, number: str) -> DataFrame:
    """Return ``id, vector, norm`` for rows with a non-null ID and a finite norm.

    A null component makes the norm null, and Spark orders NaN above infinity, so one comparison drops both.
    """
    typed = rows.select(
        col(id_column).cast("bigint"), col("embedding").cast(f"array<{number}>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = with_struct_fields(
        typed.toDF("id", "vector"), struct(sqrt(squared_norm).alias("norm"))
    )
    return with_norm.filter(col("id").isNotNull() & (col("norm") < math.inf))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest IDs for each distinct vector, dropping the rest map-side.

    Identical vectors tie for every query, so only those with the smallest IDs can reach the top k.
    """
    copy_rank = dense_rank().over(Window.partitionBy("norm", "vector").orderBy("id"))
    return (
        vectors.distinct()
        .withColumn("copy", copy_rank)
        .filter(col("copy") <= max_copies)
        .drop("copy")
    )


def _compute_principal_axes(corpus: StagedTable, energy: float) -> np.ndarray:
    n_axes = min(max(corpus.metrics["width"], 1), MAX_ROTATED)
    kernel = partial(inner_products.second_moments, n_axes)
    sums = (
        corpus.rows.select("vector")
        .mapInArrow(kernel, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    cells, moments = (column.to_numpy() for column in sums.toArrow().columns)
    return inner_products.principal_axes(
        np.bincount(cells, moments, n_axes**2).reshape(n_axes, n_axes), energy
    )


def _make_search_kernel(
    get_axes: Callable[[], np.ndarray], k: int, skip_own: bool
) -> Callable:
    def search(queries: pa.Table, bucket: pa.Table) -> pa.Table:
        return inner_products.search_top_k(get_axes(), k, skip_own, queries, bucket)

    return search


def _search_buckets_iteratively(
    corpus: StagedTable,
    queries: DataFrame,
    top_k: DataFrame,
    k: int,
    shelf_size: int,
    search: Callable,
) -> DataFrame:
    """Update the ``query, id, score, rank`` rows in ``top_k`` until no buckets or active queries remain."""
    buckets = stage_with_cleanup(_assign_buckets, corpus.rows, shelf_size)
    n_buckets = math.ceil(corpus.count / shelf_size)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    start = 0
    previous_tables = []
    while start < n_buckets:
        max_norm = (
            buckets.rows.filter(col("shelf") == start).agg(F.max("norm")).first()[0]
        )
        thresholds = top_k.filter(col("rank") == k).select(
            "query", col("score").cast("double").alias("floor")
        )
        can_improve = col("norm") * max_norm * (1 + inner_products.MARGIN) >= col(
            "floor"
        )
        active_queries = stage(
            queries.join(thresholds, "query", "left").filter(
                col("floor").isNull() | can_improve
            )
        )
        if not active_queries.count:
            break
        n_blocks = math.ceil(active_queries.count / shelf_size)
        batch_size = max(
            min(
                _WAVE_GROWTH * start,
                TILES_PER_CORE * n_cores // n_blocks,
                n_buckets - start,
            ),
            1,
        )
        n_blocks = max(
            n_blocks,
            min(n_cores // batch_size, active_queries.count // _MIN_QUERIES_PER_BLOCK),
        )
        tiles = _tiles(
            active_queries.rows,
            n_blocks,
            buckets.rows,
            range(start, start + batch_size),
        )
        candidates = tiles.applyInArrow(search, top_k.drop("rank").schema)
        ranked = stage(
            top_k_per_group(
                top_k.drop("rank").union(candidates),
                ["query"],
                [desc("score"), "id"],
                k,
                "rank",
            )
        )
        for table in (active_queries, *previous_tables):
            table.discard()
        top_k = ranked.rows
        start = start + batch_size
        previous_tables = [ranked]
    buckets.discard()
    return top_k


def _assign_buckets(vectors: DataFrame, shelf_size: int) -> DataFrame:
    numbered = number_rows(vectors, [desc("norm"), "id"], "number")
    return numbered.withColumn("shelf", floor((col("number") - 1) / shelf_size)).drop(
        "number"
    )


def _tiles(queries: DataFrame, n_blocks: int, vectors: DataFrame, shelves: range):
    """Cogroup every query block with every vector bucket in ``shelves``."""
    block_count = lit(n_blocks)
    tile_keys = ["block", "shelf"]
    bucket_id = explode(sequence(lit(shelves[0]).cast("bigint"), lit(shelves[-1])))
    tiled_queries = queries.select(
        "*", one_shard("query", block_count).alias("block"), bucket_id.alias("shelf")
    )
    tiled_vectors = vectors.filter(
        col("shelf").between(shelves[0], shelves[-1])
    ).withColumn("block", every_shard(block_count))
    return (
        repartition_by_key(tiled_queries, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(repartition_by_key(tiled_vectors, *tile_keys).groupBy(*tile_keys))
    )
