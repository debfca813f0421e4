"""Test that each corpus pipeline stage drops exactly the bad documents seeded for that stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from routegraph.core import scratch
from routegraph.core.reshaping import create_literal_table
from routegraph.core.scratch import materialize
from routegraph.llm.queries import read_corpus
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support.tables import assert_rows

BENCHMARK_ITEM = generate_text(1000, 30)
CLEAN_DOCS = [
    (seed, generate_text(seed, 200, lang), lang)
    for seed, lang in enumerate(["north", "south"] * 15)
]
CLEAN_DOCS += [
    (None, generate_text(40, 200), "north"),
    (41, generate_text(41, 5000, "south"), None),
]
# Synthetic navigation menu pages with no language label.
MENU_DOCS = [
    (seed, " | ".join(w for w in generate_text(seed, 200).split() if len(w) > 3), None)
    for seed in (112, 113, 114)
]
BAD_DOCS_BY_STAGE = {
    "language_id": [
        (100, None, "north"),
        (101, "", None),
        (102, "1234 5678 " * 40, "south"),
    ],
    "quality_rules": [
        (110, generate_text(110, 20), "north"),
        (111, generate_text(111, 200).upper(), "north"),
        *MENU_DOCS,
    ],
    "near_duplicates": [
        CLEAN_DOCS[0],
        (120, CLEAN_DOCS[1][1], "south"),
        (121, apply_random_edits(CLEAN_DOCS[2][1], 2, 1), "north"),
    ],
    "decontamination": [
        (
            130,
            f"{generate_text(130, 100)} {apply_random_edits(BENCHMARK_ITEM, 3, 1)} {generate_text(131, 100)}",
            "north",
        )
    ],
}


def write_corpus(spark, folder, rows):
    ids, texts, langs = ([row[column] for row in rows] for column in range(3))
    colliding_columns = {
        name: lit("mine")
        for name in ("score", "kept", "digest", "matches", "original", "row")
    }
    documents(spark, texts, ids, langs).withColumns(colliding_columns).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_literal_table(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS),
    )


def test_each_stage_drops_only_its_bad_documents(spark, folder):
    docs = read_corpus(spark, folder)
    remaining_rows = sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = materialize(apply(spark, docs, folder))
        for row in BAD_DOCS_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert_rows(docs, [(*row, *["mine"] * 6) for row in remaining_rows])


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_duplicate_and_long_texts_in_isolation(
    spark, folder, name, apply
):
    long_doc = (202, generate_text(202, 150_000), "north")
    rows = [
        *CLEAN_DOCS,
        (200, None, None),
        (201, "", "north"),
        (201, "", "north"),
        long_doc,
    ]
    ids, texts, langs = map(list, zip(*rows))
    result = apply(spark, documents(spark, texts, ids, langs), folder)
    expected = (
        [*CLEAN_DOCS, long_doc] if name in ("language_id", "quality_rules") else rows
    )
    output_docs = result.filter("start = 0") if name == "packing" else result
    assert_rows(output_docs.select("doc_id"), [row[:1] for row in expected])


def test_run_packs_clean_documents_and_removes_intermediate_files(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    pieces = corpus_pipeline.run(spark, folder)
    assert_rows(
        pieces.filter("start = 0").select("doc_id"), [row[:1] for row in CLEAN_DOCS]
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
