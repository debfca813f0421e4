"""Test that token counts match the reference tokenizers."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from routegraph.llm import queries
from routegraph.llm.kernels import pretokens
from routegraph.llm.token_counts import count_tokens
from routegraph.llm.tokenizer_files import load_tokenizer, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import assert_rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　▁a1.,'éс語",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pretoken_encoding_matches_full_text_encoding_on_cache_overflow(
    name, monkeypatch
):
    monkeypatch.setattr(pretokens, "_CACHED_IDS", 200)
    monkeypatch.setattr(pretokens, "_CACHE_SLOT_BITS", 4)
    (_, encoder), encode = load_tokenizer(
        get_tokenizer_path(name)
    ), load_reference_encoder(name)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6
        )
    )
    def check(texts):
        spans = encoder.split(pa.array(texts, pa.string()))
        ids, offsets = encoder.ids(spans, spans.hashes())
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(encode, texts))

    check()


@pytest.mark.parametrize(
    "name, warm_up_rows",
    [(TOKENIZER_FILES[0], 0), (TOKENIZER_FILES[0], 2000), (TOKENIZER_FILES[1], 2000)],
)
def test_counts_edge_case_and_long_texts_regardless_of_warm_up(
    spark, name, warm_up_rows
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(2, 120_000, "south"),
    ]
    encode = load_reference_encoder(name)
    counts = count_tokens(
        documents(spark, texts),
        get_tokenizer_path(name),
        limit=9,
        warm_up_rows=warm_up_rows,
    )
    sizes = [(len((text or "").encode()), len(encode(text or ""))) for text in texts]
    assert_rows(
        counts.drop("text", "lang"),
        [(n, *size, size[1] > 9) for n, size in enumerate(sizes)],
    )


def test_query_counts_tokens_in_every_document_without_shuffle(spark, data_dirs):
    counts = queries.token_counts(spark, data_dirs["small"])
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    docs = queries.read_corpus(spark, data_dirs["small"]).collect()
    assert_rows(
        counts.select("doc_id", "n_tokens"),
        [(doc.doc_id, len(encode(doc.text))) for doc in docs],
    )
    assert "Exchange" not in get_physical_plan(counts)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["a", "a"], ids=[None, None]).withColumns(
        {"N_TOKENS": lit("x"), "a.b": lit(7)}
    )
    assert_rows(
        count_tokens(docs, get_tokenizer_path(TOKENIZER_FILES[0])),
        [(None, "a", None, 7, 1, 1, False)] * 2,
    )
    assert (
        count_tokens(docs.limit(0), get_tokenizer_path(TOKENIZER_FILES[0])).collect()
        == []
    )


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    # A synthetic vocabulary whose only merge joins a letter to the following space.
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).save(
        str(tmp_path / "across.json")
    )
    with pytest.raises(ValueError, match="across words"):
        load_tokenizer(str(tmp_path / "across.json"))
