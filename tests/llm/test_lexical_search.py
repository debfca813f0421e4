"""Test that scoring each document equivalence class once gives the same ranking as scoring every document."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from routegraph.core.reshaping import create_literal_table
from routegraph.llm import lexical_search, queries, queries_sql
from routegraph.llm.lexical_search import rank_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    generate_text,
    run_sql,
)
from tests.support.tables import assert_rows


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs, items, k=20):
    bags = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)

    def bm25_score(query_terms, bag):
        length_norm = 75 + 25 * bag.total() * len(bags) // n_terms
        idfs = [
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1)))
            for term in query_terms
        ]
        return sum(
            idf * (10**9 * bag[term] // (1000 * bag[term] + 12 * length_norm))
            for idf, term in zip(idfs, query_terms)
        )

    for item_id, text in items:
        scores = sorted(
            (-bm25_score(tokenize(text), bag), doc_id is None, doc_id)
            for doc_id, bag in bags
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        )


def test_query_matches_reference_sql(spark, data_dirs):
    docs, items = (
        queries.read_corpus(spark, data_dirs["medium"], name)
        for name in ("documents", "benchmark")
    )
    expected = run_sql(queries_sql.BENCHMARK_SEARCH_HITS, docs, benchmark=items)
    assert len(expected) == 20 * items.count()
    assert_rows(queries.benchmark_search_hits(spark, data_dirs["medium"]), expected)


@pytest.mark.parametrize("k, block_bytes", [(20, 1 << 22), (3, 12_000)])
def test_matches_brute_force_on_edge_cases_long_texts_and_ties(spark, k, block_bytes):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdxyz", k=rng.randrange(5))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(0, 120_000),
        *[generate_text(seed % 30, 40, "south") for seed in range(90)],
    ]
    rng.shuffle(texts)
    items = [
        *EDGE_CASE_TEXTS,
        "a",
        "A, a; b_c",
        "unheard",
        generate_text(1, 30),
        generate_text(2, 12, "south"),
    ]
    actual = rank_documents(
        documents(spark, texts), benchmark(spark, items), k, block_bytes
    )
    assert_rows(actual, brute_force_search(enumerate(texts), enumerate(items), k))


@pytest.mark.parametrize(
    "vocabulary_bytes, shared", [(1 << 26, [4]), (6000, [2, 2]), (1, [1, 1, 1, 1])]
)
def test_item_blocks_share_indexing_pass_within_vocabulary_budget(
    spark, monkeypatch, vocabulary_bytes, shared
):
    original_indexed = lexical_search._indexed
    original_best_documents = lexical_search._best_documents
    blocks_per_pass = []

    def best_documents_spy(*args):
        blocks_per_pass[-1] += 1
        return original_best_documents(*args)

    monkeypatch.setattr(
        lexical_search,
        "_indexed",
        lambda *args: blocks_per_pass.append(0) or original_indexed(*args),
    )
    monkeypatch.setattr(lexical_search, "_best_documents", best_documents_spy)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(rng.choices(["a", "b", *words], k=rng.randrange(6)))
        for _ in range(300)
    ]
    items = [f"a {word} b {word}" for word in words[:80]]
    actual = rank_documents(
        documents(spark, texts), benchmark(spark, items), 3, 400, vocabulary_bytes
    )
    assert_rows(actual, brute_force_search(enumerate(texts), enumerate(items), 3))
    assert blocks_per_pass == shared


def test_documents_differing_only_in_non_query_terms_are_scored_once(
    spark, monkeypatch
):
    original_classes = lexical_search._classes
    class_members = []

    def classes_spy(*args):
        class_members.extend(row.members for row in original_classes(*args).collect())
        return original_classes(*args)

    monkeypatch.setattr(lexical_search, "_classes", classes_spy)
    texts = [f"page {i} needle" for i in range(3000)] + [
        "needle needle x",
        "needle in a longer text",
        "hay",
    ]
    actual = rank_documents(
        documents(spark, texts + ["hay"] * 50), benchmark(spark, ["needle"]), k=4
    )
    assert_rows(actual.select("rank", "doc_id"), [(1, 3000), (2, 0), (3, 1), (4, 2)])
    assert sorted(class_members) == [[0, 1, 2, 3], [3000], [3001]]


def test_term_with_zero_idf_returns_no_hits(spark):
    assert (
        rank_documents(
            documents(spark, ["same"] * 600), benchmark(spark, ["same"])
        ).collect()
        == []
    )


def test_handles_null_ids_duplicates_column_collisions_and_empty_inputs(spark):
    rows = [
        (7, "a b"),
        (7, "a b"),
        (None, "a b"),
        (None, "a c"),
        (3, "a d"),
        (3, "e"),
        (4, None),
    ]
    colliding_columns = {
        name: lit("mine") for name in ("bag", "n_terms", "score", "rank", "query")
    }
    docs = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    ).withColumns(colliding_columns)
    item_rows = [(1, "a"), (1, "e"), (None, "b"), (2, None)]
    items = create_literal_table(
        spark, item_rows * 2, "item_id bigint, text string"
    ).withColumns(colliding_columns)
    assert_rows(
        rank_documents(docs, items, k=4), brute_force_search(rows, item_rows, 4)
    )
    for case_docs, case_items in [
        (docs.limit(0), items),
        (docs, items.limit(0)),
        (docs, benchmark(spark, ["?", ""])),
    ]:
        assert rank_documents(case_docs, case_items).collect() == []
