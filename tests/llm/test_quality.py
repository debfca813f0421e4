"""Test quality metrics against SQL and pure-Python implementations, and filter decisions against labels."""

import math
import re
import statistics
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from routegraph.llm import queries, queries_sql
from routegraph.llm.quality import (
    LanguageProfile,
    assess_quality,
    filter_by_quality,
    build_language_profiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    run_sql,
)
from tests.support.tables import assert_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def references(spark):
    langs = ["north", "south"] * 10
    texts = [generate_text(seed, 400, lang) for seed, lang in enumerate(langs)]
    return build_language_profiles(
        documents(
            spark,
            [*texts, *EDGE_CASE_TEXTS],
            langs=langs + ["odd"] * len(EDGE_CASE_TEXTS),
        )
    )


def js_distance(counts, reference):
    freqs = [count / sum(counts) for count in counts]
    pairs = [*zip(freqs, reference), *zip(reference, freqs)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def plain_words(text):
    return re.findall(r"\S+", text or "", re.ASCII)


def char_class(char):
    category = unicodedata.category(char)
    is_lower_or_uncased = category in ("Ll", "Lo", "Lm") or category[0] == "M"
    is_punctuation = char in ".,;:'\"()、。，" or category in ("Pd", "Pi", "Pf")
    class_flags = [
        category in ("Lu", "Lt"),
        category[0] == "N",
        is_punctuation,
        char in "!?¡¿！？",
    ]
    return [is_lower_or_uncased, char in " \t\n\x0b\x0c\r", *class_flags, True].index(
        True
    )


def class_counts(text):
    counts = [0] * 7
    for char, count in Counter(text).items():
        counts[char_class(char)] += count
    return counts


def expected_reference(lang, texts):
    counts = Counter(word for text in texts for word in plain_words(text))
    stopwords = sorted(
        sorted(
            (word for word in counts if len(word) <= 5),
            key=lambda word: (-counts[word], word),
        )[:20]
    )
    word_freqs = [counts[word] / counts.total() for word in stopwords]
    per_mille_freqs = (
        [math.floor(count / len(text) * 1000 + 0.5) for count in class_counts(text)]
        for text in texts
    )
    medians = list(map(statistics.median_low, zip(*per_mille_freqs)))
    return LanguageProfile(
        lang,
        tuple(median / sum(medians) for median in medians),
        tuple(stopwords),
        (*word_freqs, 1 - sum(word_freqs)),
    )


def expected_quality_result(text, references):
    words = plain_words(text)
    lines = list(filter(plain_words, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(words)
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram in repeated
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    base_metrics = (
        len(words),
        len("".join(words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    if base_failed:
        return *base_metrics, n_repeat_words, True, False
    best_profile = max(
        references, key=lambda reference: sum(map(counts.__getitem__, reference.words))
    )
    stopword_counts = [counts[word] for word in best_profile.words]
    histograms = [
        class_counts(text),
        [*stopword_counts, len(words) - sum(stopword_counts)],
    ]
    distances = map(
        js_distance, histograms, (best_profile.char_shares, best_profile.word_shares)
    )
    squared_limits = [
        limit**2 + (len(hist) - 1) / (8 * math.log(2) * len(words))
        for limit, hist in zip((0.2, 0.25), histograms)
    ]
    return (
        *base_metrics,
        n_repeat_words,
        False,
        all(distance**2 <= limit for distance, limit in zip(distances, squared_limits)),
    )


def test_profiles_metrics_and_verdicts_match_python_reference(spark, data_dirs):
    docs = queries.read_corpus(spark, data_dirs["medium"])
    rows = docs.collect()
    long_docs = [row for row in rows if len(row.text) >= 250]
    langs = sorted({row.lang for row in rows})
    expected_profiles = [
        expected_reference(lang, [row.text for row in long_docs if row.lang == lang])
        for lang in langs
    ]
    for actual, expected in zip(
        build_language_profiles(docs), expected_profiles, strict=True
    ):
        assert (actual.lang, actual.words) == (expected.lang, expected.words)
        assert actual.char_shares + actual.word_shares == pytest.approx(
            expected.char_shares + expected.word_shares
        )
    verdicts = queries.quality_verdicts(spark, data_dirs["medium"]).select(
        *BASE_COLUMNS, "kept"
    )
    assert_rows(
        verdicts,
        [
            (row.doc_id, *expected_quality_result(row.text, expected_profiles))
            for row in rows
        ],
    )


@pytest.mark.parametrize("junk_langs", [[None] * 23, ["rare"] * 3 + ["north"] * 20])
def test_no_profile_is_built_from_junk_with_null_or_rare_language(spark, junk_langs):
    # Synthetic navigation menu pages.
    menus = [
        " | ".join(word for word in generate_text(seed, 200).split() if len(word) > 3)
        for seed in range(23)
    ]
    docs = documents(
        spark,
        [generate_text(seed, 200) for seed in range(200)] + menus,
        langs=["north"] * 200 + junk_langs,
    )
    references = build_language_profiles(docs)
    assert [reference.lang for reference in references] == ["north"]
    assert_rows(
        filter_by_quality(docs, references).select("doc_id"), [(n,) for n in range(200)]
    )


def test_query_matches_reference_sql_and_labels_without_python_udfs(spark, data_dirs):
    verdicts = queries.quality_verdicts(spark, data_dirs["medium"])
    docs, labels = (
        queries.read_corpus(spark, data_dirs["medium"], name)
        for name in ("documents", "labels")
    )
    assert_rows(
        verdicts.select(*BASE_COLUMNS), run_sql(queries_sql.BASE_QUALITY_MEASURES, docs)
    )
    labelled_verdicts = verdicts.where("NOT base_failed").join(labels, "doc_id")
    keep_rates = dict(
        labelled_verdicts.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Exchange", get_physical_plan(verdicts)
    )


def test_metrics_match_reference_sql_on_edge_case_and_long_texts(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\r\nx\n \n \n<#>",
        generate_text(1, 30_000) * 2,
        generate_text(2, 40_000),
    ]
    docs = documents(spark, texts)
    assert_rows(
        assess_quality(docs, references).select(*BASE_COLUMNS),
        run_sql(queries_sql.BASE_QUALITY_MEASURES, docs),
    )


def test_distances_match_python_reference(spark, references):
    assert [reference.lang for reference in references] == ["north", "south"]
    text = generate_text(99, 150, "south") + " ABC 12 ?! =="
    south_profile = references[1]
    row = assess_quality(documents(spark, [text], langs=["north"]), references).first()
    class_predicates = [
        str.islower,
        str.isspace,
        str.isupper,
        str.isdigit,
        ".,".count,
        "?!".count,
        "=".count,
    ]
    stopword_counts = [Counter(text.split())[word] for word in south_profile.words]
    assert (row.reference_lang, row.kept) == ("south", True)
    counts_by_class = [sum(map(predicate, text)) for predicate in class_predicates]
    assert row.char_distance == pytest.approx(
        js_distance(counts_by_class, south_profile.char_shares)
    )
    assert row.word_distance == pytest.approx(
        js_distance(
            [*stopword_counts, row.n_words - sum(stopword_counts)],
            south_profile.word_shares,
        )
    )


def test_filter_drops_junk_and_keeps_prose_unchanged(spark, references):
    clean = generate_text(50, 200)
    # Deliberately corrupted variants of one synthetic text.
    menu = " | ".join(word for word in clean.split() if len(word) > 3)
    junk = [
        clean.upper(),
        clean.replace(" ", "### "),
        menu,
        clean * 3,
        generate_text(51, 49),
        *EDGE_CASE_TEXTS,
    ]
    good = [clean, clean, generate_text(52, 50, "south")]
    docs = documents(
        spark, good + junk, ids=[1, 1, None, *range(len(junk))]
    ).withColumn("kept", lit("mine"))
    assert_rows(
        filter_by_quality(docs, references),
        [(n, text, None, "mine") for n, text in zip([1, 1, None], good)],
    )


def test_mixed_language_document_uses_dominant_language_profile(spark, references):
    docs = documents(
        spark, [f"{generate_text(60, 3000, 'south')} {generate_text(61, 900)}"]
    )
    assert_rows(
        assess_quality(docs, references).select("reference_lang", "kept"),
        [("south", True)],
    )


def test_only_base_rules_apply_without_profiles(spark):
    docs = documents(spark, [generate_text(1, 80).upper(), "short", None])
    assert build_language_profiles(docs) == build_language_profiles(docs.limit(0)) == []
    actual = assess_quality(docs, []).select("doc_id", "kept", "char_distance")
    assert_rows(actual, [(0, True, None), (1, False, None), (2, False, None)])
    assert assess_quality(docs.limit(0), []).collect() == []


def test_language_without_short_words_is_assessed_by_char_distance(spark):
    texts = [
        " ".join(word for word in generate_text(seed, 300).split() if len(word) > 5)
        for seed in range(10)
    ]
    docs = documents(spark, texts)
    assert_rows(
        assess_quality(docs, build_language_profiles(docs)).select(
            "kept", "word_distance"
        ),
        [(True, 0.0)] * 10,
    )


def test_profiles_use_unlabelled_texts_only_as_fallback_and_enforce_max_languages(
    spark,
):
    docs = documents(
        spark,
        [generate_text(seed, 60) for seed in range(30)],
        langs=[None, "north", "west"] * 10,
    )
    assert [reference.lang for reference in build_language_profiles(docs)] == [
        "north",
        "west",
    ]
    assert [
        reference.lang
        for reference in build_language_profiles(docs.where("lang IS NULL"))
    ] == ["und"]
    with pytest.raises(ValueError, match="more than 1 languages"):
        build_language_profiles(docs, max_languages=1)
