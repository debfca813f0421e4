"""Test that packing preserves all token IDs, fills every sequence, and keeps similar documents together."""

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from routegraph.llm import queries
from routegraph.llm.kernels.hilbert import hilbert_index
from routegraph.llm.kernels.texts import mix64
from routegraph.llm.packing import assemble_sequences, pack_documents
from routegraph.llm.tokenizer_files import load_tokenizer, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.tables import assert_rows


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def assert_contiguous(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.mark.parametrize("n_dimensions, bits", [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=n_dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_and_long_texts_round_trip_regardless_of_partitioning(
    spark, path, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *[generate_text(seed, 30, "south") for seed in range(20)],
    ]
    packed = pack_documents(documents(spark, texts), path, sequence_length=100)
    pieces = packed.orderBy("sequence_id", "offset").collect()
    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += unpack_token_ids(piece.token_ids)
    assert restored == dict(enumerate(map(ids_of, texts)))
    assert_contiguous(pieces, 100)
    assert_rows(
        pack_documents(
            documents(spark, texts, partitions=1), path, sequence_length=100
        ),
        pieces,
    )

    sequences = assemble_sequences(packed, 100).orderBy("sequence_id").collect()
    stream = [
        token
        for sequence in sequences
        for token in unpack_token_ids(sequence.token_ids)[: sequence.n_tokens]
    ]
    assert stream == [
        token for piece in pieces for token in unpack_token_ids(piece.token_ids)
    ]


def test_query_returns_correct_checksum_for_every_piece(spark, data_dirs, ids_of):
    ids_by_doc = {
        doc.doc_id: ids_of(doc.text)
        for doc in queries.read_corpus(spark, data_dirs["small"]).collect()
    }
    pieces = queries.packed_pieces(spark, data_dirs["small"]).collect()
    assert_contiguous(pieces, 1024)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )


def test_documents_are_sorted_by_hilbert_index_of_projected_word_counts(spark, path):
    texts = [
        None,
        "",
        *[
            generate_text(seed % 50, 5 + 9 * (seed % 50), ("north", "south")[seed % 2])
            for seed in range(60)
        ],
    ]
    signs = np.where(
        mix64(np.arange(1, 512 * 8 + 1, dtype=np.uint64)) >= 2**63, -1, 1
    ).reshape(512, 8)
    encoder = load_tokenizer(path)[1]

    def get_sort_key(doc_id):
        hashes = encoder.split(pa.array([texts[doc_id] or ""])).hashes().tolist()
        point = sum((signs[word_hash % 512] for word_hash in hashes), np.zeros(8))
        cell = [
            min(int((x / max(np.linalg.norm(point), 1) + 1) * 64), 127) for x in point
        ]
        return hilbert_index(np.array([cell]), bits=7)[0], doc_id

    first_pieces = (
        pack_documents(documents(spark, texts), path)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [piece.doc_id for piece in first_pieces] == sorted(
        range(len(texts)), key=get_sort_key
    )


def test_hilbert_order_clusters_documents_by_language(spark, path):
    texts = [
        generate_text(seed, 300, ("north", "south")[seed % 2]) for seed in range(100)
    ]
    first_pieces = (
        pack_documents(documents(spark, texts), path)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert (
        sum(
            prev.doc_id % 2 != curr.doc_id % 2
            for prev, curr in itertools.pairwise(first_pieces)
        )
        < 10
    )


@pytest.mark.parametrize(
    "n_rows, padded",
    [(0, []), (2, [[64, 70_000] * 2]), (3, [[64, 70_000] * 3 + [9] * 10])],
)
def test_handles_duplicate_rows_large_token_ids_and_padding(
    spark, path, n_rows, padded
):
    docs = documents(spark, ["a"] * n_rows, ids=[None] * n_rows).withColumns(
        {"row": lit(1), "ids": lit(2)}
    )
    sequences = assemble_sequences(
        pack_documents(docs, path, 16, end_id=70_000), 16, pad_id=9
    )
    assert [
        unpack_token_ids(sequence.token_ids) for sequence in sequences.collect()
    ] == padded
