"""Test that the sketch-based Jaccard join exactly matches a brute-force all-pairs comparison."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from routegraph.llm import jaccard_join, queries, queries_sql
from routegraph.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from routegraph.llm.kernels import sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    run_sql,
    split_words,
)
from tests.support.tables import assert_rows


def shingles(text, n):
    words = split_words(text)
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, min(len(words), 1)))
    }


def brute_force_pairs(texts, similarity):
    shingle_sets = enumerate(shingles(text, similarity.shingle_words) for text in texts)
    pairs = (
        (src, dst, len(a & b), len(a | b))
        for (src, a), (dst, b) in itertools.combinations(shingle_sets, 2)
    )
    return [
        (src, dst, overlap / union)
        for src, dst, overlap, union in pairs
        if overlap and 100 * overlap >= similarity.percent * union
    ]


def brute_force_clusters(texts, similarity):
    component_ids = list(range(len(texts)))
    for src, dst, _ in brute_force_pairs(texts, similarity):
        min_id, max_id = sorted((component_ids[src], component_ids[dst]))
        component_ids = (
            component_ids
            if min_id == max_id
            else [min_id if label == max_id else label for label in component_ids]
        )
    return [
        (n, len(shingles(text, similarity.shingle_words)), component_ids[n])
        for n, text in enumerate(texts)
    ]


def make_edge_case_texts():
    """Generate edge-case texts for the similarity join.

    Covers near-duplicate clusters around the threshold and across size bands, a transitive chain,
    shared boilerplate and very short texts.
    """
    rng = random.Random(1)
    lengths = (7, 12, 27, 40, 60, 90, 135)
    texts = [
        apply_random_edits(generate_text(n, n), seed % (2 + n // 25), seed)
        for n in lengths
        for seed in range(14)
    ]
    texts += [
        " ".join(generate_text(0, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, seed % 30, 'south')}"
        for seed in range(70)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(70)]
    texts += [*EDGE_CASE_TEXTS, "SAME\ttext  Twice"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, pairs_per_member",
    [(SimilarityConfig(4, 85), 64), (SimilarityConfig(2, 60), 0)],
)
def test_groups_match_brute_force_clusters(
    spark, monkeypatch, similarity, pairs_per_member
):
    monkeypatch.setattr(jaccard_join, "MEMBERS_PER_SHARD", 5)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_MEMBER", pairs_per_member)
    assert_rows(
        near_duplicate_groups(documents(spark, make_edge_case_texts()), similarity),
        brute_force_clusters(make_edge_case_texts(), similarity),
    )


def test_returns_all_similar_pairs_of_distinct_texts(spark):
    texts = list(dict.fromkeys(make_edge_case_texts()))
    assert_rows(
        similar_pairs(documents(spark, texts + texts[:20])),
        brute_force_pairs(texts, SimilarityConfig()),
    )


def test_query_matches_reference_sql(spark, data_dirs):
    expected = run_sql(
        queries_sql.NEAR_DUPLICATE_GROUPS,
        queries.read_corpus(spark, data_dirs["medium"]),
    )
    assert_rows(queries.near_duplicate_groups(spark, data_dirs["medium"]), expected)


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = [
        *make_edge_case_texts()[:120],
        generate_text(3, 2040),
        generate_text(3, 2060),
        generate_text(4, 3500),
    ]
    shingle_sets, [sketch_batch] = [
        shingles(text, 3) for text in texts
    ], sketches.sketch(3, iter([pa.array(texts)]))
    pairs = list(itertools.combinations(range(len(texts)), 2))
    folded = sketch_batch.field("folded").to_pylist()
    fitted_distances = sketches.distances(
        iter(
            [
                [
                    sketch_batch.field("fitted").take(list(indices))
                    for indices in zip(*pairs)
                ]
            ]
        )
    )
    for (src, dst), distance in zip(
        pairs, pa.concat_arrays(list(fitted_distances)).to_pylist(), strict=True
    ):
        difference = len(shingle_sets[src] ^ shingle_sets[dst])
        assert (
            sum(((x ^ y) % 2**64).bit_count() for x, y in zip(folded[src], folded[dst]))
            <= difference
        )
        assert (
            difference // 5
            <= max(distance, abs(len(shingle_sets[src]) - len(shingle_sets[dst])))
            <= difference
        )


def test_sketches_prune_candidates_for_long_texts_with_shared_boilerplate(
    spark, monkeypatch
):
    pairs_by_step = {"_verify": [], "_compare_texts": []}

    def install_spy(name, step):
        def spy(pairs_df, *args):
            pairs_by_step[name] += map(frozenset, pairs_df.collect())
            return step(pairs_df, *args)

        monkeypatch.setattr(jaccard_join, name, spy)

    for name in pairs_by_step:
        install_spy(name, getattr(jaccard_join, name))
    rng = random.Random(1)
    sections = [generate_text(seed, 90, "south") for seed in range(40)]
    texts = [
        " ".join([generate_text(0, 4000), *sorted(rng.sample(sections, 12))])
        for _ in range(50)
    ]
    assert_rows(
        near_duplicate_groups(documents(spark, texts), SimilarityConfig(4, 85)),
        brute_force_clusters(texts, SimilarityConfig(4, 85)),
    )
    assert len(set(pairs_by_step["_verify"])) == len(pairs_by_step["_verify"])
    assert 0 < len(pairs_by_step["_compare_texts"]) < 0.1 * 50 * 49 / 2


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    original_verify = jaccard_join._verify
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.toDF("src", "dst").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    texts = [
        apply_random_edits(generate_text(0, 300), 1, seed) for seed in range(1500)
    ] + [generate_text(0, 300)] * 1000
    assert_rows(
        near_duplicate_groups(documents(spark, texts)).groupBy("component_id").count(),
        [(0, 2500)],
    )
    assert sum(pair_counts) < 15 * 1500


def test_keeps_one_row_per_group_with_duplicates_nulls_and_column_name_collisions(
    spark,
):
    long_text = generate_text(1, 90_000)
    short_text = generate_text(2, 200)
    rows = [
        (5, long_text),
        (3, apply_random_edits(long_text, 40, 1)),
        (7, short_text),
        (7, short_text),
        (None, apply_random_edits(short_text, 1, 1)),
        (7, "other"),
    ]
    rows += [(None, "only null"), (None, "ONLY null"), (8, None), (8, None), (9, " ")]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = docs_df.withColumns(
        {"digest": lit("mine"), "row": create_map(lit(1), lit(2))}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "digest"),
        [(doc_id, "mine") for doc_id in (3, 7, 7, None, 8, 8, 9)],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
