"""Fuzzy-match test items in texts, allowing a few word insertions, deletions or substitutions.

An item with a maximum edit distance of ``k`` is split into ``k + 1`` non-overlapping n-grams (seeds). Each edit
affects at most one seed, so by the pigeonhole principle every match contains an exact seed hit. Only the regions
around those hits need verification. Any non-overlapping seeds work, so they are chosen to avoid common words and
phrases shared by many items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routegraph.llm.kernels.myers import Patterns
from routegraph.llm.kernels.texts import (
    Spans,
    sizes_to_bounds,
    to_list_array,
    ngram_hashes,
    segment_ids,
    concat_ranges,
    raw_bytes,
    mask_to_spans,
    slice_bounds,
    rebatch_by_bytes,
    to_struct_array,
)

_SIEVE_SLOTS_PER_PIECE = 64
_MAX_PIECE_WORDS = 8
_HITS_AT_ONCE = 1 << 18
# A phrase shared by several items is assumed to be this many bits rarer in the corpus than among the items.
_PHRASE_BITS = 10
# Half-open code point ranges for Latin-1 symbols and for general, CJK and full-width punctuation.
_SEPARATORS = (
    (0x80, 0xC0),
    (0x2000, 0x2070),
    (0x3000, 0x3040),
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
)
# Half-open ranges for scripts without spaces: Thai to Myanmar, Khmer, and kana and Han with their extensions.
_UNSPACED = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)


def tokenize_words(texts: pa.Array) -> Spans:
    """Lowercase and split on whitespace and punctuation. Scripts without spaces get one token per character."""
    data, bounds = raw_bytes(pc.utf8_lower(texts))
    in_word = (
        (data >= 0x80)
        | (data >= ord("a")) & (data <= ord("z"))
        | (data >= ord("0")) & (data <= ord("9"))
    )
    char_starts = np.flatnonzero(data >= 0xC0)
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_sizes = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    is_separator, is_unspaced = (
        np.searchsorted(np.ravel(ranges), code_points, "right") % 2 == 1
        for ranges in (_SEPARATORS, _UNSPACED)
    )
    in_word[concat_ranges(char_starts[is_separator], char_sizes[is_separator])] = False
    words = mask_to_spans(
        data,
        np.concatenate(
            [
                bounds,
                char_starts[is_unspaced],
                char_starts[is_unspaced] + char_sizes[is_unspaced],
            ]
        ),
        in_word,
    )
    return words._replace(bounds=words.bounds[: len(bounds)])


class ItemIndex:
    """Index of the test items' seed n-grams, keyed by length in words and by hash."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, error_percent: int) -> None:
        spans = tokenize_words(texts)
        words = spans.hashes()
        self._sizes = np.diff(spans.bounds)
        self._item_ids = item_ids
        self._patterns = Patterns(words, spans.bounds)
        self._budgets = self._sizes * error_percent // 100
        n_seeds = np.minimum(self._budgets + 1, self._sizes)
        item_idx, (starts, lengths) = segment_ids(
            sizes_to_bounds(n_seeds)
        ), _select_rare_ngrams(words, spans.bounds, n_seeds)
        self._tables = []
        for length in np.unique(lengths).tolist():
            seed_idx = np.flatnonzero(lengths == length)
            hashes = ngram_hashes(words, length)[starts[seed_idx]].view(np.int64)
            prefilter = np.zeros(
                1 << (len(seed_idx) * _SIEVE_SLOTS_PER_PIECE).bit_length(), bool
            )
            prefilter[hashes & (len(prefilter) - 1)] = True
            seed_idx = seed_idx[np.argsort(hashes)]
            offsets = starts[seed_idx] - spans.bounds[item_idx[seed_idx]]
            self._tables.append(
                (length, prefilter, np.sort(hashes), item_idx[seed_idx], offsets)
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return, per text, ``item_id, distance, end_word, n_words`` of each item's best match within its edit limit."""
        spans = tokenize_words(texts)
        words = spans.hashes()
        best_matches = np.empty((4, 0), np.int64)
        pending_hits = np.empty((3, 0), np.int64)
        for hits in self._hits(words, spans.bounds):
            pending_hits = np.hstack([pending_hits, hits])
            if pending_hits.shape[1] >= _HITS_AT_ONCE:
                best_matches = self._improved(
                    best_matches, pending_hits, words, spans.bounds
                )
                pending_hits = pending_hits[:, :0]
        text_idx, item_idx, distance, end = self._improved(
            best_matches, pending_hits, words, spans.bounds
        )
        entries = to_struct_array(
            item_id=self._item_ids.take(item_idx),
            distance=distance,
            end_word=end,
            n_words=self._sizes[item_idx],
        )
        return to_list_array(
            entries, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    def _hits(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bounded batches of exact seed hits as text index, item index and item start assuming no edits."""
        for length, prefilter, hashes, item_idx, offsets in self._tables:
            ngrams = ngram_hashes(words, length).view(np.int64)
            candidates = np.flatnonzero(prefilter.take(ngrams & (len(prefilter) - 1)))
            first_seeds = np.searchsorted(hashes, ngrams[candidates])
            counts = np.searchsorted(hashes, ngrams[candidates], "right") - first_seeds
            for start, end in slice_bounds(counts, _HITS_AT_ONCE):
                batch = slice(start, end)
                positions = np.repeat(candidates[batch], counts[batch])
                seed_idx = concat_ranges(first_seeds[batch], counts[batch])
                yield np.stack(
                    [
                        np.searchsorted(bounds, positions, "right") - 1,
                        item_idx[seed_idx],
                        positions - offsets[seed_idx],
                    ]
                )

    def _improved(
        self,
        best_matches: np.ndarray,
        hits: np.ndarray,
        words: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Verify and merge hits into ``best_matches``, keeping the best (text, item, distance, end) per text and item."""
        text_idx, item_idx, item_start = hits[:, np.lexsort(hits[::-1])]
        # Bucket hits by item length so that nearby hits share a search region and every region stays short.
        group_starts = _run_starts(
            np.stack([text_idx, item_idx, item_start // self._sizes[item_idx]])
        )
        text_idx = text_idx[group_starts]
        item_idx = item_idx[group_starts]
        min_start = item_start[group_starts]
        max_start = np.maximum.reduceat(item_start, group_starts)
        starts = np.maximum(min_start - self._budgets[item_idx], bounds[text_idx])
        ends = np.minimum(
            max_start + self._sizes[item_idx] + self._budgets[item_idx],
            bounds[text_idx + 1],
        )
        distance, end = self._patterns.best_occurrences(item_idx, words, starts, ends)
        new_matches = np.stack([text_idx, item_idx, distance, end - bounds[text_idx]])[
            :, distance <= self._budgets[item_idx]
        ]
        best_matches = np.hstack([best_matches, new_matches])
        best_matches = best_matches[:, np.lexsort(best_matches[::-1])]
        return best_matches[:, _run_starts(best_matches[:2])]


def find_items(
    index: Callable[[], ItemIndex], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Find the test items that match each text."""
    return (index().matches(texts) for texts in rebatch_by_bytes(batches))


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=keys[:, :1] - 1).any(axis=0))


def _select_rare_ngrams(
    words: np.ndarray, bounds: np.ndarray, n_seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and lengths of ``n_seeds`` non-overlapping n-grams per item, maximising their minimum surprisal."""
    longest = min(
        np.ceil(np.diff(bounds) / n_seeds.clip(1)).astype(int).max(initial=1),
        _MAX_PIECE_WORDS,
    )
    surprisals = _ngram_surprisals(words, longest)
    seed_bounds = sizes_to_bounds(n_seeds)
    item_idx = segment_ids(bounds)
    nonempty_items = np.flatnonzero(n_seeds)
    first_seeds = seed_bounds[nonempty_items]
    last_seeds = seed_bounds[nonempty_items + 1] - 1

    def find_earliest_ends(min_surprisal: np.ndarray) -> np.ndarray:
        n_too_common = (surprisals < min_surprisal[item_idx]).sum(axis=0)
        ngram_end = (
            np.where(
                n_too_common < longest, np.arange(len(words)) + n_too_common, len(words)
            )
            + 1
        )
        next_end = np.minimum.accumulate(
            np.append(ngram_end, [len(words) + 1] * 2)[::-1]
        )[::-1]
        ends, seed_idx, last_seed, position = (
            np.empty(seed_bounds[-1], np.int64),
            first_seeds,
            last_seeds,
            bounds[nonempty_items],
        )
        while len(seed_idx):
            ends[seed_idx] = position = next_end[position]
            seed_idx, last_seed, position = (
                values[seed_idx < last_seed]
                for values in (seed_idx + 1, last_seed, position)
            )
        return ends

    thresholds = np.zeros(len(n_seeds), np.float32)
    for bits in 2.0 ** np.arange(6, -2, -1):
        thresholds[nonempty_items] += bits * (
            find_earliest_ends(thresholds + bits)[last_seeds]
            <= bounds[nonempty_items + 1]
        )
    ends = find_earliest_ends(thresholds)
    starts = np.roll(ends, 1)
    starts[first_seeds] = bounds[nonempty_items]
    starts = np.maximum(starts, ends - longest)
    ends[last_seeds] = np.minimum(
        starts[last_seeds] + longest, bounds[nonempty_items + 1]
    )
    return starts, ends - starts


def _ngram_surprisals(words: np.ndarray, longest: int) -> np.ndarray:
    """Estimate n-gram surprisal in bits from word and repeated-phrase frequencies, indexed by length and start."""
    cum_surprisal = np.append(
        0, np.cumsum(np.log2(len(words) / _occurrence_counts(words)))
    )
    surprisals = np.zeros((longest, len(words)), np.float32)
    for length in range(1, longest + 1):
        repeats = _occurrence_counts(ngram_hashes(words, length)) - 1
        phrase_surprisal = np.where(
            repeats > 0, np.log2(len(words) / repeats.clip(1)) + _PHRASE_BITS, np.inf
        )
        surprisals[length - 1, : len(repeats)] = np.minimum(
            cum_surprisal[length:] - cum_surprisal[:-length], phrase_surprisal
        )
    return np.maximum.accumulate(surprisals)


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]
