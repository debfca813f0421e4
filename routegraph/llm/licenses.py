"""Detect license notices anywhere in a text with fuzzy matching, using only built-in Spark functions.

A term is a lowercased word or a number such as 2.1, stripped of punctuation and any trailing ".0". A shingle is two
consecutive terms. Texts are split into sliding windows, and templates into passages short enough that every
occurrence fits inside one window. When a window and a passage share a MinHash band (Broder, 1997), the template
becomes a candidate and is verified exactly. If a template has a required phrase, only one passage of it is indexed.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    forall,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from routegraph.llm.columns import add_non_inlined_column, with_struct_fields
from routegraph.llm.license_templates import TEMPLATES, LicenseTemplate

WINDOW_SHINGLES = 8
STRIDE = 4
PASSAGE_SHINGLES = WINDOW_SHINGLES - STRIDE + 1
# Shingles a window must share with a passage to retrieve its template, even with words inserted around them.
MIN_SHARED_SHINGLES = 2
# Limits the broadcast size to tens of megabytes.
MAX_TEMPLATE_CHARS = 500_000

_TERM_PATTERN = r"([a-z\p{L}]+|\p{N}+(?:\.0*[1-9]\d*){0,3})(?:\.0\b)?"
_REQUIRED_PHRASE_PATTERN = "(?s)<<(.*?)>>"
_HASH_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class LshConfig:
    """The containment threshold for a match, and the LSH band size and per-window false negative rate."""

    containment: float = 0.8
    miss_probability: float = 0.001
    rows_per_band: int = 1

    @property
    def least_similarity(self) -> float:
        """The minimum Jaccard similarity at which a window must retrieve a passage."""
        return MIN_SHARED_SHINGLES / (
            WINDOW_SHINGLES + PASSAGE_SHINGLES - MIN_SHARED_SHINGLES
        )

    @property
    def n_bands(self) -> int:
        """The minimum number of bands needed to meet ``miss_probability`` at ``least_similarity``."""
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.least_similarity**self.rows_per_band))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return ``doc_id, license, category, containment, start_term, end_term`` for each license found in a document.

    A notice matches if it contains all of a template's required phrases and enough of its shingles; ``containment``
    is the exact fraction of shingles found. If the first required phrases of two matches in the same family overlap,
    the versioned match takes priority, then the one with more shared shingles. Non-overlapping notices all count.
    The span is a zero-based, end-exclusive term range for the license's match with the most shared shingles, with ties
    going to the earliest. Windows are hashed map-side; only the terms around candidate matches are shuffled.

    Null, empty and unlicensed texts produce no rows, as does empty input. Rows with the same id, including null, are
    treated as one document. Other columns are ignored. Each template and its first required phrase must have at least
    three terms.
    """
    catalog, max_key_length = _build_catalog(docs.sparkSession, templates)
    candidates = _find_candidates(docs, catalog, config).join(
        broadcast(catalog), "template"
    )
    candidates, region_terms = add_non_inlined_column(candidates, split("region", " "))
    n_shared = size(array_intersect("shingles", _shingles(region_terms)))
    has_required = forall(
        "required",
        lambda phrase: _pad_with_spaces(col("region")).contains(
            _pad_with_spaces(phrase)
        ),
    )
    scored = with_struct_fields(
        candidates.filter(has_required), struct(n_shared.alias("n_shared"))
    )
    matches = scored.withColumn("containment", col("n_shared") / size("shingles"))
    notices = _resolve_overlapping_matches(
        matches.filter(col("containment") >= config.containment), max_key_length
    )
    match_cols = ("containment", "start_term", "end_term")
    best_match = F.max(struct("n_shared", -col("start_term"), *match_cols))
    return notices.groupBy("doc_id", "license", "category").agg(
        *[best_match[name].alias(name) for name in match_cols]
    )


def _find_candidates(
    docs: DataFrame, catalog: DataFrame, config: LshConfig
) -> DataFrame:
    """Return LSH candidate matches, each with its ``template``, estimated span and surrounding ``region``."""
    texts, terms = add_non_inlined_column(
        docs.select("doc_id", "text"), _tokenize(col("text"))
    )
    starts = sequence(
        lit(0), greatest(size("terms") - PASSAGE_SHINGLES - 1, lit(0)), lit(STRIDE)
    )
    texts = texts.select(
        "doc_id", xxhash64("text").alias("content"), terms.alias("terms")
    )
    windows = _explode_lsh_bands(
        texts.withColumn("start", explode(starts)), WINDOW_SHINGLES, config
    )
    hits = windows.join(broadcast(_build_passage_index(catalog, config)), "band")

    hashes = array(*[f"hash_{index}" for index in range(WINDOW_SHINGLES)])
    shared_hashes = array_intersect("passage", hashes)
    anchor_positions = F.filter(
        lit(list(range(WINDOW_SHINGLES))), lambda pos: hashes[pos] == col("anchor")
    )
    anchor_offset = (
        col("offset") + array_position("passage", col("anchor")).cast("int") - 1
    )
    match_start = col("start") + col("place") - anchor_offset
    length = col("n_terms")
    key_start = greatest(match_start + col("key_offset"), lit(0))
    # Extend the region by half the template length on each side to allow for inserted words.
    region = F.slice(
        "terms",
        greatest(match_start - shiftright(length, 1), lit(0)) + 1,
        2 * length + 1,
    )
    return (
        hits.filter(size(shared_hashes) >= col("n_needed"))
        .withColumn("anchor", explode(F.slice(shared_hashes, 1, 1)))
        .withColumn("place", explode(anchor_positions))
        .filter(F.slice("terms", key_start + 1, size("key")) == col("key"))
        .select(
            "doc_id",
            "content",
            "template",
            key_start.alias("key_start"),
            greatest(match_start, lit(0)).alias("start_term"),
            least(match_start + length, size("terms")).alias("end_term"),
            array_join(region, " ").alias("region"),
        )
        .distinct()
    )


def _resolve_overlapping_matches(matches: DataFrame, max_len: int) -> DataFrame:
    """Drop matches whose key overlaps that of a higher-priority match in the same family.

    The key is the first required phrase, or the whole template if it has none. ``max_len`` is the maximum key length.
    """
    priority = struct(
        col("license").rlike(r"\d").alias("has_version"), "n_shared"
    ).alias("fullness")
    span = struct(
        "key_start", (col("key_start") + col("key_length")).alias("key_end"), priority
    )
    window = (
        Window.partitionBy("doc_id", "content", "family")
        .orderBy("key_start")
        .rangeBetween(-max_len, max_len)
    )

    def supersedes(other: Column) -> Column:
        return (
            (other.fullness > span.fullness)
            & (other.key_start < span.key_end)
            & (span.key_start < other.key_end)
        )

    return matches.withColumn("rivals", collect_list(span).over(window)).filter(
        ~exists("rivals", supersedes)
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 1)


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _shingles(terms: Column) -> Column:
    first_terms = F.slice(terms, 1, greatest(size(terms) - 1, lit(0)))
    return array_distinct(
        transform(
            first_terms, lambda term, index: concat_ws(" ", term, terms[index + 1])
        )
    )


def _build_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, int]:
    """Return the templates with their terms, shingles and required phrases, and the maximum key length in terms."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Give some templates, of at most {MAX_TEMPLATE_CHARS} characters in all."
        )
    exploded = posexplode(
        from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    )
    df = spark.range(1, numPartitions=1).select(exploded.alias("template", "fields"))
    df = df.select(
        "template",
        *[
            col("fields")[i].alias(name)
            for i, name in enumerate(LicenseTemplate._fields)
        ],
    )
    text = col("text")
    terms = col("terms")
    key = col("key")
    tokenized = struct(
        _tokenize(text).alias("terms"),
        _tokenize(regexp_extract(text, _REQUIRED_PHRASE_PATTERN, 1)).alias("key"),
    )
    phrases = regexp_extract_all(text, lit(_REQUIRED_PHRASE_PATTERN), 1)
    catalog = with_struct_fields(df, tokenized).withColumns(
        {
            "shingles": _shingles(terms),
            "required": transform(
                phrases, lambda phrase: array_join(_tokenize(phrase), " ")
            ),
            "key_offset": when(
                size(key) > 0, size(_tokenize(substring_index(text, "<<", 1)))
            ).otherwise(0),
            "key_length": when(size(key) > 0, size(key)).otherwise(size(terms)),
        }
    )
    too_short = (col("key_length") <= MIN_SHARED_SHINGLES) | (
        size("shingles") < MIN_SHARED_SHINGLES
    )
    short_template, max_key_length = catalog.agg(
        F.min(when(too_short, text)), F.max("key_length")
    ).first()
    if short_template is not None:
        raise ValueError(
            f"The template {short_template!r} is too short to be found reliably."
        )
    return catalog.drop("text"), max_key_length


def _build_passage_index(catalog: DataFrame, config: LshConfig) -> DataFrame:
    """Build the LSH index, with one row per passage and ``band``. A window must share ``n_needed`` shingles to match.

    Only the last passage of a required phrase is indexed: it contains the version, so it is the most selective.
    """
    has_key = size("key") > 0
    key_end = col("key_offset") + col("key_length")
    last_start = greatest(key_end - PASSAGE_SHINGLES - 1, "key_offset")
    passages = catalog.select(
        "template",
        "key",
        "key_offset",
        size("terms").alias("n_terms"),
        F.slice("terms", 1, key_end).alias("terms"),
        explode(sequence(when(has_key, last_start).otherwise(0), last_start)).alias(
            "start"
        ),
    )
    hashes = array(*[f"hash_{index}" for index in range(PASSAGE_SHINGLES)])
    return _explode_lsh_bands(passages, PASSAGE_SHINGLES, config).select(
        "band",
        *passages.drop("terms", "start").columns,
        col("start").alias("offset"),
        hashes.alias("passage"),
        when(has_key, size(array_distinct(hashes)))
        .otherwise(MIN_SHARED_SHINGLES)
        .alias("n_needed"),
    )


def _explode_lsh_bands(
    windows: DataFrame, n_shingles: int, config: LshConfig
) -> DataFrame:
    """Hash the shingles of ``terms`` from ``start`` into ``hash_0``, ``hash_1``, etc., and emit one row per ``band``.

    Hashes are stored as columns and bands as rows because higher-order array functions do not support codegen.
    A window that extends past the end of its text repeats the last shingle, which does not affect the MinHash.
    """
    positions = [
        least(col("start") + index, size("terms") - 2) for index in range(n_shingles)
    ]
    hashes = {
        f"hash_{index}": xxhash64(get("terms", pos), get("terms", pos + 1)).bitwiseAND(
            _HASH_MASK
        )
        for index, pos in enumerate(positions)
    }
    hashed = windows.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in hashes.items()]))),
    )
    rng = random.Random(0)
    multipliers = [
        [rng.getrandbits(31) | 1 for _ in range(config.rows_per_band)]
        for _ in range(config.n_bands)
    ]
    minhashes = [
        least(
            *[
                (col(name) * col("factors")[row]).bitwiseAND(_HASH_MASK)
                for name in hashes
            ]
        )
        for row in range(config.rows_per_band)
    ]
    banded = hashed.select("*", posexplode(lit(multipliers)).alias("number", "factors"))
    return banded.withColumn("band", xxhash64("number", *minhashes))
