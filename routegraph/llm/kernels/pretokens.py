"""Tokenise texts by pre-token, caching the results to avoid re-encoding common words.

A pre-token is a word with its leading spaces, or the punctuation that follows a word. Tokens never cross
pre-token boundaries, so a text's token ids are the concatenation of its pre-tokens' ids.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from routegraph.llm.kernels.tables import MISSING, HashTable
from routegraph.llm.kernels.texts import (
    Spans,
    sizes_to_bounds,
    concat_ranges,
    raw_bytes,
    rebatch_by_bytes,
    reduce_segments,
)

FREQUENT_SLOT_BITS = 17
_CACHE_SLOT_BITS = 22
_CACHED_IDS = 1 << 24
_ENCODED_AT_ONCE = 1024

# Unicode whitespace, plus the character that SentencePiece treats as a space.
_BLANKS = [*filter(str.isspace, map(chr, range(0x3001))), "▁"]
_WORD_ENDS = b".,\n"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class Encoder:
    """A tokenizer with a bounded cache that maps pre-tokens to token ids."""

    def __init__(self, is_sentencepiece: bool, content: bytes) -> None:
        self._is_sentencepiece = is_sentencepiece
        if is_sentencepiece:
            self._tokenizer = SentencePieceProcessor(model_proto=content)
            self.n_ids = self._tokenizer.vocab_size()
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_buffer(content)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self.n_ids = self._tokenizer.get_vocab_size()
        self._ends_blank = _build_whitespace_suffix_table()
        # Pool entries are length-prefixed: a token count followed by the token ids.
        self._cache = HashTable(_CACHE_SLOT_BITS)
        self._pool = np.empty(_CACHED_IDS, np.int32)
        self._used = 0

    def encode_plainly(self, texts: list[str]) -> list[list[int]]:
        """Encode texts without special tokens, bypassing the cache."""
        if self._is_sentencepiece:
            return self._tokenizer.encode(texts, num_threads=1)
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def token_texts(self) -> list[str]:
        """Return the text of every token, indexed by token id."""
        if self._is_sentencepiece:
            return self._tokenizer.id_to_piece(list(range(self.n_ids)))
        return self._tokenizer.decode_batch(
            [[i] for i in range(self.n_ids)], skip_special_tokens=False
        )

    def split(self, texts: pa.Array) -> Spans:
        """Split texts into pre-tokens.

        A pre-token starts at each space not preceded by whitespace, and at each period, comma or newline
        preceded by an ASCII letter.
        """
        data, bounds = raw_bytes(texts)
        non_empty = np.diff(bounds) > 0
        if self._is_sentencepiece:
            data = np.insert(data, bounds[:-1][non_empty], ord(" "))
            bounds = bounds + sizes_to_bounds(non_empty)
        is_start = data == ord(" ")
        spaces = np.flatnonzero(is_start)
        prev_bytes = data.take(spaces - 2, mode="clip").astype(
            np.int64
        ) << 8 | data.take(spaces - 1, mode="clip")
        is_start[spaces[self._ends_blank.take(prev_bytes)]] = False
        for delimiter in _WORD_ENDS:
            positions = np.flatnonzero(data == delimiter)
            is_start[positions] = _IS_LETTER[data[positions - 1]]
        is_start[bounds[:-1][non_empty]] = True
        offsets = np.append(np.flatnonzero(is_start), len(data))
        return Spans(
            data, offsets[:-1], offsets[1:], np.searchsorted(offsets[:-1], bounds)
        )

    def lengths(self, spans: Spans, hashes: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token."""
        offsets = self._entries(spans, hashes)
        return self._pool.take(offsets)

    def ids(self, spans: Spans, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        offsets = self._entries(spans, hashes)
        lengths = self._pool.take(offsets)
        return (
            self._pool.take(concat_ranges(offsets + 1, lengths)),
            sizes_to_bounds(lengths)[spans.bounds],
        )

    def _entries(self, spans: Spans, hashes: np.ndarray) -> np.ndarray:
        if self._used > _CACHED_IDS:
            self._cache.clear()
            self._pool, self._used = np.empty(_CACHED_IDS, np.int32), 0
        offsets = self._cache.get(hashes)
        misses = np.flatnonzero(offsets == MISSING)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_offsets = self._add(spans.strings(misses[first_indices]))
        self._cache.put(new_hashes, new_offsets)
        offsets[misses] = new_offsets[inverse]
        return offsets

    def _add(self, pretokens: list[str]) -> np.ndarray:
        encoded = list(self._encode(pretokens))
        lengths = np.fromiter(map(len, encoded), np.int64)
        starts = sizes_to_bounds(lengths)[:-1]
        values = np.insert(
            np.fromiter(chain.from_iterable(encoded), np.int32), starts, lengths
        )
        base_offset, self._used = self._used, self._used + len(values)
        if self._used > len(self._pool):
            self._pool = np.concatenate([self._pool[:base_offset], values])
        else:
            self._pool[base_offset : self._used] = values
        return base_offset + starts + np.arange(len(starts))

    def _encode(self, pretokens: list[str]) -> Iterator[list[int]]:
        # SentencePiece prepends a space to every text. Add a dummy word to absorb it, then drop that word's ids.
        prefix = "a" if self._is_sentencepiece else ""
        n_prefix_ids = len(self.encode_plainly([prefix])[0])
        for start in range(0, len(pretokens), _ENCODED_AT_ONCE):
            batch = [
                prefix + pretoken
                for pretoken in pretokens[start : start + _ENCODED_AT_ONCE]
            ]
            yield from (ids[n_prefix_ids:] for ids in self.encode_plainly(batch))


class TokenCounter:
    """Counts tokens using a small fixed table of frequent pre-tokens, falling back to the encoder and its cache."""

    def __init__(
        self,
        tokenizer: tuple[bool, bytes],
        frequent_hashes: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        self._encoder = Encoder(*tokenizer)
        self._frequent = HashTable(FREQUENT_SLOT_BITS)
        self._frequent.put(frequent_hashes, lengths)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        spans = self._encoder.split(texts)
        hashes = spans.hashes()
        lengths = self._frequent.get(hashes)
        misses = np.flatnonzero(lengths == MISSING)
        missed_spans = spans._replace(
            starts=spans.starts[misses], ends=spans.ends[misses]
        )
        lengths[misses] = self._encoder.lengths(missed_spans, hashes[misses])
        return reduce_segments(lengths, spans.bounds)


def frequent_pretoken_lengths(
    encoder: Encoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and token counts of the most frequent repeated pre-tokens, in ascending order of frequency."""
    spans = encoder.split(texts)
    hashes, first_indices, counts = np.unique(
        spans.hashes(), return_index=True, return_counts=True
    )
    top = np.argsort(counts, kind="stable")[-(1 << FREQUENT_SLOT_BITS) :]
    top = top[counts[top] > 1]
    top_spans = spans._replace(
        starts=spans.starts[first_indices[top]], ends=spans.ends[first_indices[top]]
    )
    return hashes[top], encoder.lengths(top_spans, hashes[top])


def count_tokens(
    counter: Callable[[], TokenCounter], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Count the tokens in each text, one batch at a time."""
    return (
        pa.array(counter().count(texts), pa.int64())
        for texts in rebatch_by_bytes(batches)
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table that flags the byte pairs that may end a whitespace character."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, _BLANKS):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table.ravel()
