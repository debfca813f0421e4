"""Test that pruned inner product search matches brute force and that pruning skips work."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from routegraph.core.reshaping import create_literal_table
from routegraph.llm import queries, queries_sql, vector_search
from routegraph.llm.kernels import inner_products
from routegraph.llm.vector_search import top_inner_products
from tests.llm.corpus import run_sql
from tests.support.tables import assert_rows


def table(spark, rows, id_column="vec_id", number="bigint"):
    return create_literal_table(
        spark, rows, f"{id_column} bigint, embedding array<{number}>"
    ).repartition(3)


def brute_force_search(vectors, query_vectors, k, skip_own=True):
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if not (skip_own and vec_id == query_id)
        ]
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, 0 - neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        )


def test_query_matches_reference_sql(spark, data_dirs):
    embeddings = queries.read_corpus(spark, data_dirs["medium"], "embeddings")
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, embeddings=embeddings)
    assert len(expected) == embeddings.count()
    assert_rows(queries.nearest_embeddings(spark, data_dirs["medium"]), expected)


def test_query_excludes_invalid_vectors_and_rounds_down(spark, tmp_path):
    rows = [
        (0, [1.0, -0.01]),
        (-20, [0.5, 0.5]),
        (1, [-0.01, 0.01]),
        (20, [math.nan, 1.0]),
        (2, [math.inf, 1.0]),
    ]
    rows += [(40, None), (3, [None, 1.0]), (4, [-math.inf, 0.0])]
    table(spark, rows, number="float").write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(0, 1, -20, 2016), (0, 2, 1, -64), (-20, 1, 0, 2016), (-20, 2, 1, -32)]
    assert_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "shelf_bytes, energy, max_rotated", [(1 << 23, 0.9, 2048), (1500, 0.3, 4)]
)
def test_matches_brute_force_on_ties_zero_vectors_and_skewed_data(
    spark, monkeypatch, shelf_bytes, energy, max_rotated
):
    monkeypatch.setattr(vector_search, "MAX_ROTATED", max_rotated)
    rng = np.random.default_rng(1)
    components = rng.integers(-2, 3, (600, 6)) * rng.integers(0, 4, (600, 1))
    components[::3] = [6, 6, -6, 0, 3, 6]
    vectors = list(zip(rng.permutation(600).tolist(), components.tolist()))
    queries_df = table(spark, vectors[::7], "query_id")
    actual = top_inner_products(
        table(spark, vectors), queries_df, k=5, energy=energy, shelf_bytes=shelf_bytes
    )
    assert_rows(actual, brute_force_search(vectors, vectors[::7], 5))


def test_low_norm_vectors_rank_first_when_all_scores_are_negative(spark):
    vectors = [(i, [i / 7, 1.5]) for i in range(1, 60)]
    query_vectors = [(1, [-1.0, -0.25])]
    tables = table(spark, vectors, number="double"), table(
        spark, query_vectors, "query_id", "double"
    )
    actual = top_inner_products(*tables, k=3, skip_own=False, shelf_bytes=160)
    assert_rows(actual, brute_force_search(vectors, query_vectors, 3, skip_own=False))


def test_queries_terminate_before_scanning_low_norm_buckets(spark, monkeypatch):
    original_tiles = vector_search._tiles
    scanned_buckets = []
    monkeypatch.setattr(
        vector_search,
        "_tiles",
        lambda *args: scanned_buckets.extend(args[-1]) or original_tiles(*args),
    )
    vectors = [(i, [1000 + i, i] if i < 10 else [i, 1]) for i in range(200)]
    actual = top_inner_products(
        table(spark, vectors),
        table(spark, vectors[::9], "query_id"),
        k=3,
        shelf_bytes=160,
    )
    assert_rows(actual, brute_force_search(vectors, vectors[::9], 3))
    assert scanned_buckets == [0]


def test_bounds_prune_most_products_for_unit_vectors(monkeypatch):
    original_products = inner_products._exact_products
    batch_sizes = []
    monkeypatch.setattr(
        inner_products,
        "_exact_products",
        lambda *args: batch_sizes.append(len(args[0])) or original_products(*args),
    )
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(8000, 32)) * 0.8 ** np.arange(32)) @ np.linalg.qr(
        rng.normal(size=(32, 32))
    )[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids = np.arange(len(points))
    rows = pa.table(
        {
            "query": ids,
            "id": ids,
            "vector": list(points),
            "norm": np.linalg.norm(points, axis=1),
        }
    )
    axes = inner_products.principal_axes(np.tril(points.T @ points), 0.9)
    actual = inner_products.search_top_k(
        axes,
        5,
        False,
        rows[:50].append_column("floor", pa.nulls(50, pa.float64())),
        rows,
    )
    assert (
        actual["id"].to_pylist()
        == np.argsort(-points[:50] @ points.T)[:, :5].ravel().tolist()
    )
    assert axes.shape[1] < 10 and sum(batch_sizes) < 0.1 * 50 * len(points)


def test_integer_scores_are_exact_beyond_double_precision_or_raise_on_overflow(spark):
    vectors = [(i, [2**30, i]) for i in range(6)]
    actual = top_inner_products(
        table(spark, vectors), table(spark, vectors[1:2], "query_id"), k=2
    )
    assert actual.orderBy("rank").collect() == [
        (1, 1, 5, 2**60 + 5),
        (1, 2, 4, 2**60 + 4),
    ]
    with pytest.raises(ValueError, match="may not fit"):
        top_inner_products(
            table(spark, [(1, [2**40])]), table(spark, [(2, [2**40])], "query_id")
        )


def test_handles_nulls_duplicates_mixed_dimensions_column_collisions_and_empty_inputs(
    spark,
):
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (2, [0, 1]), (3, []), (4, [1] * 3000)]
    rows = [*valid_rows, *valid_rows[:2], (None, [9]), (5, None), (6, [9, None])]
    colliding_columns = {
        name: lit("mine") for name in ("id", "vector", "norm", "score", "rank", "query")
    }
    vectors_df, queries_df = (
        table(spark, rows, name).withColumns(colliding_columns)
        for name in ("vec_id", "query_id")
    )
    assert_rows(
        top_inner_products(vectors_df.filter("vec_id != 4"), queries_df),
        brute_force_search(valid_rows[:-1], valid_rows, 20),
    )
    assert_rows(
        top_inner_products(
            vectors_df.filter("vec_id = 3"), queries_df.filter("query_id = 1")
        ),
        [(1, 1, 3, 0)],
    )
    assert top_inner_products(vectors_df.limit(0), queries_df).collect() == []
    assert top_inner_products(vectors_df, queries_df.limit(0)).collect() == []
