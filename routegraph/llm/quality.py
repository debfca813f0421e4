"""Reject text that does not look like prose in any of the corpus's languages, with built-in functions only.

Menus, shouting and symbol noise differ from prose in their mix of characters, or in how they use a language's
commonest words. Both mixes are compared with those of reference languages by the Jensen-Shannon distance
(Endres and Schindelin, 2003), which runs from 0 for equal mixes to 1 for mixes with nothing in common.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    log2,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from routegraph.core.ordering import top_k_per_group
from routegraph.core.scratch import materialize
from routegraph.functions.aggregates import total
from routegraph.llm.columns import (
    add_non_inlined_column,
    filter_documents,
    columns_except,
)

# To the JVM these are ASCII white space and its complement.
_SPACE, _NOT_SPACE = r"\s", r"\S"
# Characters are lower-case or caseless letters, white space, one of the marked classes, or else symbols.
# The commonest are spelt out, since the JVM matches a listed set many times faster than Unicode categories.
_PLAIN_TEXT_PATTERNS = (
    f"[ {string.ascii_lowercase}]+",
    r"[\p{Ll}\s\p{Lo}\p{Lm}\p{M}]+",
)
_CHAR_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]""",
    "[!?¡¿！？]",
)
_N_CHAR_CLASSES = len(_CHAR_CLASS_PATTERNS) + 3
_NOISE_SYMBOL_PATTERN = "[#*$%&|<>]"
_UNDETERMINED_LANG = "und"
_SHINGLE_SIZE = 3
_SHARE_BINS = 1000
_LANGUAGE_FIT_SCHEMA = (
    "struct<lang: string, char_distance: double, word_distance: double>"
)


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet. The distances are limits for long texts; shorter ones are allowed their noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25


@dataclass(frozen=True)
class LanguageProfile:
    """A language's usual shares of the character classes, and of its commonest words followed by all others."""

    lang: str
    char_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


class _CharCounts(NamedTuple):
    """A text's characters. The ``unusual`` ones are neither plain letters nor white space."""

    total: Column
    spaces: Column
    unusual: Column
    noise: Column
    marked: list[Column]

    def shares(self) -> list[Column]:
        letters = self.total - self.spaces - self.unusual
        symbols = self.unusual - sum(self.marked)
        return [
            try_divide(count, self.total)
            for count in (letters, self.spaces, *self.marked, symbols)
        ]


def build_language_profiles(
    docs: DataFrame,
    n_words: int = 20,
    max_word_length: int = 5,
    min_length: int = 250,
    min_documents: int = 10,
    max_languages: int = 500,
) -> list[LanguageProfile]:
    """A reference for each ``lang`` with ``min_documents`` texts of ``min_length`` characters, from all those texts.

    Its words are the ``n_words`` commonest of at most ``max_word_length`` characters, which are function words
    rather than those of a topic. Its character shares are medians over the documents, which junk hardly moves.
    Texts without a language are often junk, which must not become its own yardstick, so they form a reference,
    ``und``, only if no language has one. References become part of the plan, so more than ``max_languages`` are
    refused. Null and empty texts teach nothing, repeated rows count each time, and no rows give no references.
    """
    texts = docs.filter(
        (F.length("text") >= min_length) & col("text").rlike(_NOT_SPACE)
    )
    texts, pieces = add_non_inlined_column(
        texts.select(coalesce("lang", lit(_UNDETERMINED_LANG)).alias("lang"), "text"),
        _split_on_whitespace(),
    )
    texts, char_counts = _with_char_counts(texts, pieces)
    # One pass tallies words and rounded character shares. The latter go by names with a space, which no word has.
    shares = [
        F.round(share * _SHARE_BINS).cast("int") for share in char_counts.shares()
    ]
    marks = array(
        *[concat_ws(" ", lit(number), share) for number, share in enumerate(shares)]
    )
    is_mark = col("item").contains(" ")
    items = texts.select("lang", explode(concat(marks, pieces)).alias("item")).filter(
        col("item") != ""
    )
    null_if_long = when(
        (F.length("item") <= max_word_length) | is_mark, col("item")
    ).alias("item")
    counts = materialize(items.groupBy("lang", null_if_long).count())

    n_documents = total("count", where=is_mark) / _N_CHAR_CLASSES
    n_all_words = total("count", where=~is_mark.eqNullSafe(True))
    languages = (
        counts.groupBy("lang")
        .agg(n_all_words, (n_documents >= min_documents).alias("enough"))
        .filter("enough")
    )
    sizes = dict(languages.drop("enough").orderBy("lang").take(max_languages + 2))
    sizes = {
        lang: size for lang, size in sizes.items() if lang != _UNDETERMINED_LANG
    } or sizes
    if len(sizes) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages.")
    counts = counts.filter(col("lang").isin(*sizes))
    commonest = top_k_per_group(
        counts.filter(~is_mark), ["lang"], [desc("count"), "item"], n_words
    )
    tallies = defaultdict(dict)
    for lang, item, count in (
        counts.filter(is_mark).union(commonest.drop("position")).collect()
    ):
        tallies[lang][item] = count
    return [
        _build_language_profile(lang, size, tallies[lang])
        for lang, size in sizes.items()
    ]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the measures of each whole ``text`` and the verdict ``kept``, without any shuffle.

    - ``n_words`` are the runs between ASCII white space, and ``word_chars`` their code points.
    - ``n_symbols`` counts ``#*$%&|<>``, and ``n_dup_lines`` the lines with a word that equal an earlier one.
    - ``n_repeat_words`` lie in a window of three words that the text has more than once.
    - ``base_failed`` is set for too few words, or too many repeated ones.
    - ``char_distance`` and ``word_distance`` are those to ``reference_lang``, the reference whose words make up
      most of the text, or the first of several. The document's own ``lang`` plays no part.

    A null text has no words. Without words or without references the distances are null, and only
    ``base_failed`` decides. Every row is kept, repeated or not, and other columns pass through unless an
    added one has their name. No rows give none.
    """
    all_lines = split(coalesce("text", lit("")), "\n")
    rows, lines = add_non_inlined_column(
        docs, F.filter(all_lines, lambda line: line.rlike(_NOT_SPACE))
    )
    rows, n_dup_lines = add_non_inlined_column(
        rows, (F.size(lines) - F.size(array_distinct(lines))).cast("bigint")
    )
    rows, pieces = add_non_inlined_column(rows, _split_on_whitespace())
    rows, char_counts = _with_char_counts(rows, pieces)
    rows, char_shares = add_non_inlined_column(rows, array(*char_counts.shares()))
    rows, words = add_non_inlined_column(rows, array_remove(pieces, ""))
    rows, n_repeat_words = _with_repeated_word_count(rows, words)
    rows, n_words = add_non_inlined_column(rows, F.size(words).cast("bigint"))
    rows, fit = _with_language_fit(rows, words, n_words, char_shares, references)
    n_bins = max((len(reference.word_shares) for reference in references), default=1)
    like_prose = (
        fit.char_distance
        <= _adjust_threshold(rules.max_char_distance, _N_CHAR_CLASSES, n_words)
    ) & (
        fit.word_distance <= _adjust_threshold(rules.max_word_distance, n_bins, n_words)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    added = {
        "n_words": n_words,
        "word_chars": (char_counts.total - char_counts.spaces).cast("bigint"),
        "n_symbols": char_counts.noise.cast("bigint"),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & coalesce(like_prose, lit(True)),
        "reference_lang": fit.lang,
        "char_distance": fit.char_distance,
        "word_distance": fit.word_distance,
    }
    return rows.select(
        *columns_except(docs, added),
        *[value.alias(name) for name, value in added.items()],
    )


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The unchanged rows that meet the rules."""
    return filter_documents(
        docs, partial(assess_quality, references=references, rules=rules), col("kept")
    )


def _build_language_profile(
    lang: str, n_words: int, tallies: dict[str, int]
) -> LanguageProfile:
    words = sorted(item for item in tallies if " " not in item)
    word_counts = [tallies[word] for word in words]
    word_shares = tuple(
        count / n_words for count in (*word_counts, n_words - sum(word_counts))
    )
    medians = []
    for number in range(_N_CHAR_CLASSES):
        up_to = list(
            accumulate(
                tallies.get(f"{number} {share}", 0) for share in range(_SHARE_BINS + 1)
            )
        )
        medians.append(bisect_left(up_to, up_to[-1] / 2))
    return LanguageProfile(
        lang,
        tuple(median / (sum(medians) or 1) for median in medians),
        tuple(words),
        word_shares,
    )


def _split_on_whitespace() -> Column:
    """The text cut at every white space character: its words, and an empty piece wherever there is none."""
    return split(coalesce("text", lit("")), _SPACE)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(regexp_replace(text, characters + "+", ""))


def _with_char_counts(rows: DataFrame, pieces: Column) -> tuple[DataFrame, _CharCounts]:
    """Count the characters by class. Removing the plain ones first leaves little for the other passes."""
    unusual = text = coalesce("text", lit(""))
    for plain in _PLAIN_TEXT_PATTERNS:
        unusual = regexp_replace(unusual, plain, "")
    rows, unusual = add_non_inlined_column(rows, unusual)
    measures = [F.length(text), F.size(pieces) - 1, F.length(unusual)]
    measures += [
        _count(unusual, characters)
        for characters in (_NOISE_SYMBOL_PATTERN, *_CHAR_CLASS_PATTERNS)
    ]
    rows, counts = add_non_inlined_column(rows, array(*measures))
    length, spaces, n_unusual, noise, *marked = (
        counts[index] for index in range(len(measures))
    )
    return rows, _CharCounts(length, spaces, n_unusual, noise, marked)


def _with_repeated_word_count(
    rows: DataFrame, words: Column
) -> tuple[DataFrame, Column]:
    """Sorting a text's windows brings equal ones together, so even a very long text takes ``n log n`` steps."""
    n_windows = greatest(F.size(words) - _SHINGLE_SIZE + 1, lit(0))
    parts = {
        f"word_{shift}": F.slice(words, shift + 1, n_windows)
        for shift in range(_SHINGLE_SIZE)
    }
    places = F.slice(sequence(lit(0), n_windows), 1, n_windows).alias("place")
    # Apart from any lambda, the sort is generated code.
    zipped = arrays_zip(*[part.alias(name) for name, part in parts.items()], places)
    rows, windows = add_non_inlined_column(rows, sort_array(zipped))

    def places_if_equal(one: Column, other: Column) -> Column:
        equal = reduce(and_, (one[name] == other[name] for name in reversed(parts)))
        return when(
            equal,
            array(
                *[
                    each.place + shift
                    for each in (one, other)
                    for shift in range(_SHINGLE_SIZE)
                ]
            ),
        )

    repeats = zip_with(windows, F.slice(windows, 2, F.size(windows)), places_if_equal)
    return add_non_inlined_column(
        rows, F.size(array_distinct(flatten(array_compact(repeats)))).cast("bigint")
    )


def _with_language_fit(
    rows: DataFrame,
    words: Column,
    n_words: Column,
    char_shares: Column,
    references: Sequence[LanguageProfile],
) -> tuple[DataFrame, Column]:
    """``lang, char_distance, word_distance`` for the reference whose words make up most of the text."""
    if not references:
        return rows, lit(None).cast(_LANGUAGE_FIT_SCHEMA)
    listed = sorted({word for reference in references for word in reference.words})
    rows, common = add_non_inlined_column(
        rows, F.filter(words, lambda word: word.isin(listed))
    )
    rows, common = add_non_inlined_column(rows, sort_array(common))
    rows, used = add_non_inlined_column(rows, array_distinct(common))
    # In sorted order, each word lasts until the next one begins.
    beginnings = transform(used, lambda word: array_position(common, word))
    rows, bounds = add_non_inlined_column(
        rows, array_append(beginnings, F.size(common).cast("bigint") + 1)
    )

    def counts(wanted: Column) -> Column:
        runs = transform(wanted, lambda word: array_position(used, word).cast("int"))
        return transform(
            runs, lambda run: when(run > 0, bounds[run] - bounds[run - 1]).otherwise(0)
        )

    table = array(*map(_profile_to_struct, references))
    ranks = transform(
        table,
        lambda each, number: array(
            -_array_sum(counts(array_intersect(each.words, used))), number
        ),
    )
    rows, chosen = add_non_inlined_column(rows, array_min(ranks)[1].cast("int"))
    reference = table[chosen]
    rows, shares = add_non_inlined_column(
        rows,
        transform(counts(reference.words), lambda count: try_divide(count, n_words)),
    )
    fit = struct(
        reference.lang.alias("lang"),
        _js_distance(char_shares, reference.char_shares).alias("char_distance"),
        _js_distance(
            array_append(shares, 1 - _array_sum(shares)), reference.word_shares
        ).alias("word_distance"),
    )
    return add_non_inlined_column(rows, when(n_words > 0, fit))


def _profile_to_struct(reference: LanguageProfile) -> Column:
    return struct(
        lit(reference.lang).alias("lang"),
        lit(list(reference.char_shares)).alias("char_shares"),
        lit(list(reference.words)).cast("array<string>").alias("words"),
        lit(list(reference.word_shares)).alias("word_shares"),
    )


def _adjust_threshold(distance: float, n_bins: int, n_draws: Column) -> Column:
    """A limit widened by the divergence that so few draws show by chance alone."""
    return sqrt(
        distance**2 + try_divide(lit((n_bins - 1) / (8 * math.log(2))), n_draws)
    )


def _js_distance(shares: Column, others: Column) -> Column:
    def surprise(share: Column, other: Column) -> Column:
        return when(
            share > 0, share * log2(2 * share / (share + greatest(other, lit(0.0))))
        ).otherwise(0.0)

    divergence = (
        _array_sum(
            zip_with(shares, others, lambda p, q: surprise(p, q) + surprise(q, p))
        )
        / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)
