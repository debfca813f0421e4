"""Test benchmark contamination detection against a reference that computes the full edit distance matrix."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from routegraph.llm import queries
from routegraph.llm.decontamination import drop_contaminated, find_contamination
from routegraph.llm.kernels import edits
from routegraph.llm.kernels.edits import ItemIndex
from routegraph.llm.kernels.myers import Patterns
from routegraph.llm.kernels.texts import sizes_to_bounds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    apply_random_edits,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import assert_rows

WORD = re.compile(r"[\u3040-\u9fff]|[^\W_\u3040-\u9fff]+")


def find_nearest_passage(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (symbol != pattern_symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def brute_force_matches(text, items, percent=20):
    words, *patterns = (
        WORD.findall((raw_text or "").lower()) for raw_text in (text, *items)
    )
    best_matches = [
        (n, *find_nearest_passage(pattern, words), len(pattern))
        for n, pattern in enumerate(patterns)
        if pattern
    ]
    return [match for match in best_matches if match[1] <= match[3] * percent // 100]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.tuples(st.integers(1, 200), st.integers(0, 250)), min_size=1, max_size=4
    ),
    st.integers(0),
)
def test_bit_parallel_distances_match_dynamic_programming(sizes, seed):
    rng = np.random.default_rng(seed)
    patterns, texts = (
        [rng.integers(3, size=size, dtype=np.uint64) for size in lengths]
        for lengths in zip(*sizes)
    )
    texts = [
        np.append(text, pattern[seed % 5 :] if seed % 2 else text[:1])
        for pattern, text in zip(patterns, texts)
    ]
    pattern_bounds, text_bounds = (
        sizes_to_bounds(list(map(len, sequences))) for sequences in (patterns, texts)
    )
    search_windows = (
        np.concatenate([*texts, patterns[0]]),
        text_bounds[:-1],
        text_bounds[1:],
    )
    actual = Patterns(np.concatenate(patterns), pattern_bounds).best_occurrences(
        np.arange(len(sizes)), *search_windows
    )
    actual[1] -= text_bounds[:-1]
    assert list(map(tuple, actual.T)) == [
        find_nearest_passage(a.tolist(), b.tolist()) for a, b in zip(patterns, texts)
    ]


@pytest.mark.parametrize("percent", [0, 20, 45])
def test_index_has_no_false_negatives_with_small_vocabulary(monkeypatch, percent):
    monkeypatch.setattr(edits, "_HITS_AT_ONCE", 2000)
    rng = random.Random(percent)
    items, texts = (
        [" ".join(rng.choices("abc", k=rng.randrange(n))) for _ in range(40)]
        for n in (16, 50)
    )
    actual = (
        ItemIndex(pa.array(range(40)), pa.array(items), percent)
        .matches(pa.array(texts))
        .to_pylist()
    )
    for text, matches in zip(texts, actual, strict=True):
        assert [tuple(match.values()) for match in matches] == brute_force_matches(
            text, items, percent
        )


@pytest.mark.parametrize("block_bytes", [1 << 24, 500])
def test_finds_fuzzy_matches_with_single_or_multiple_blocks(spark, block_bytes):
    items = [
        None,
        "",
        "?!",
        *[generate_text(seed, 10 + 7 * seed, "south") for seed in range(6)],
    ]
    quotes = [
        apply_random_edits(item, n_edits, n_edits)
        for item in items[3:]
        for n_edits in (0, 2, 5, 9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(n, n % 5)} “{quote.upper()}” and more"
            for n, quote in enumerate(quotes)
        ],
    ]
    texts.append(f"{items[4]} {generate_text(1, 50)} {items[3]} {items[4]}")
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), block_bytes=block_bytes
    )
    expected = [brute_force_matches(text, items) for text in texts]
    assert [
        list(map(tuple, row.matches)) for row in result_df.orderBy("doc_id").collect()
    ] == expected
    assert (
        10
        < result_df.filter("contaminated").count()
        == sum(map(bool, expected))
        < len(quotes)
    )


def test_query_flags_all_exact_matches_without_shuffle(spark, data_dirs):
    leaks_df = queries.benchmark_leaks(spark, data_dirs["medium"])
    docs = queries.read_corpus(spark, data_dirs["medium"]).collect()
    items = queries.read_corpus(spark, data_dirs["medium"], "benchmark").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged_ids = {row.doc_id for row in leaks_df.collect() if row.contaminated}
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        brute_force_matches(doc.text, [item.text for item in items])
        for doc in docs
        if doc.doc_id in flagged_ids - exact_match_ids
    )
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_handles_long_texts_duplicates_column_name_collisions_and_empty_input(spark):
    item = generate_text(1, 20, "south")
    docs_df = documents(
        spark,
        [f"{generate_text(2, 150_000)} {item}", "clean", "clean", None],
        ids=[1, 2, 2, None],
    )
    docs_df = docs_df.withColumn("matches", lit("mine"))
    items_df = benchmark(spark, [item])
    expected = [
        (2, "clean", None, "mine"),
        (2, "clean", None, "mine"),
        (None, None, None, "mine"),
    ]
    assert_rows(drop_contaminated(docs_df, items_df), expected)
    [contaminated_row] = (
        find_contamination(docs_df, items_df.union(items_df))
        .filter("contaminated")
        .collect()
    )
    assert contaminated_row.matches == [(0, 0, 150_020, 20)]
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 4
    assert drop_contaminated(docs_df.limit(0), items_df).collect() == []


def test_matches_short_items_and_cjk_text(spark):
    items = ["What is the capital city of France?", "中国的首都是哪一座城市？", "Paris"]
    texts = [
        *items[:2],
        "请问，中国的首都是哪个城市?",
        "It is PARIS.",
        "What is the capital?",
        "中国的首都",
    ]
    actual = (
        find_contamination(documents(spark, texts), benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        [(0, 0, 7, 7)],
        [(1, 0, 11, 11)],
        [(1, 2, 12, 11)],
        [(2, 0, 3, 1)],
        [],
        [],
    ]
    assert [row.matches for row in actual] == expected


def test_common_prefix_does_not_inflate_candidate_count(monkeypatch):
    original_verify = Patterns.best_occurrences
    candidate_counts = []
    monkeypatch.setattr(
        Patterns,
        "best_occurrences",
        lambda *args: candidate_counts.append(len(args[1])) or original_verify(*args),
    )
    prefix = "which of the following statements is"
    items = [f"{prefix} {generate_text(seed, 14)}" for seed in range(2000)]
    texts = [
        f"{generate_text(seed, 50, 'south')} {prefix} {generate_text(-seed, 50, 'south')}"
        for seed in range(100)
    ]
    actual = ItemIndex(pa.array(range(2000)), pa.array(items), 20).matches(
        pa.array([*texts, apply_random_edits(items[7], 4, 1)])
    )
    assert [
        [match["item_id"] for match in matches] for matches in actual.to_pylist()
    ] == [[]] * 100 + [[7]]
    assert sum(candidate_counts) < len(items) * len(texts) / 1000


def test_multi_block_search_does_not_write_document_text(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    written_rows = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_rows.extend(writer._df.collect())
        or original_write(writer, path),
    )
    items = [generate_text(seed, 20) for seed in range(9)]
    docs_df = documents(spark, [f"telltale {item}" for item in items * 2]).withColumn(
        "digest", lit("mine")
    )
    result_df = find_contamination(
        docs_df.withColumn("matches", lit(1)), benchmark(spark, items), block_bytes=400
    )
    assert_rows(
        result_df.select("doc_id", "digest", "matches.item_id"),
        [(n, "mine", [n % 9]) for n in range(18)],
    )
    assert written_rows and "telltale" not in str(written_rows)
