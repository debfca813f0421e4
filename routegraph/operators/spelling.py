"""Exact edit-distance searches that generate candidates with equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc_nulls_first,
    bit_count,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from routegraph.core.reshaping import union_all
from routegraph.core.scratch import materialize, stage
from routegraph.core.skew import (
    every_shard,
    join_exploded,
    one_shard,
    shard_count,
    repartition_by_key,
)

# Groups with more distinct entries than this are searched using a trigram index.
SMALL_GROUP_THRESHOLD = 32
_NGRAM_SIZE = 3
_RARE_NGRAM_THRESHOLD = 32
_ENTRIES_PER_SHARD = 256
_BAND_GROWTH_FACTOR = 4


def near_duplicate_names(
    records: DataFrame, columns: Sequence[str] = ("dep_name", "arr_name")
) -> DataFrame:
    """Return all name pairs within a case-insensitive edit distance of one, with each name's occurrence count.

    Two names are one substitution apart if they match after deleting the same position from both,
    and one insertion apart if a deletion from one gives the other. Joining on these deletion variants
    therefore only matches near-identical names, regardless of how many others share their words.
    """
    names = materialize(
        records.select(explode(array(*columns)).alias("name"))
        .filter(col("name") != "")
        .groupBy("name")
        .agg(count("*").alias("mentions"))
        .select(
            struct("name", "mentions").alias("spelling"), lower("name").alias("text")
        )
    )
    position = col("gap")
    deletion_variant = when(position == 0, col("text")).otherwise(
        overlay("text", lit(""), position, 1)
    )
    # Position 0 deletes nothing and represents the full name.
    deletions = (
        repartition_by_key(names, "spelling")
        .withColumn("gap", explode(sequence(lit(0), length("text"))))
        .select(xxhash64(deletion_variant), "gap", "spelling")
    )
    within_one_edit = (col("gap1") == col("gap2")) | (least("gap1", "gap2") == 0)
    pairs = (
        join_exploded(
            deletions.toDF("rest", "gap1", "first"),
            deletions.toDF("rest", "gap2", "second"),
            ["rest"],
        )
        .filter((col("first") < col("second")) & within_one_edit)
        .select("first", "second")
        .distinct()
    )
    return pairs.select(
        col("first.name").alias("name1"),
        col("second.name").alias("name2"),
        levenshtein(lower("first.name"), lower("second.name"), 1).alias("distance"),
        col("first.mentions").alias("mentions1"),
        col("second.mentions").alias("mentions2"),
    ).filter(col("distance") >= 0)


def find_closest_matches(
    queries: DataFrame,
    entries: DataFrame,
    group_key: Sequence[str],
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Return the ``entry_id`` and ``distance`` of the closest entry for each distinct query ``text`` in a group.

    There is no maximum distance, and ties are broken by lowest id. Null group keys never match.
    """
    group_key = list(group_key)
    distinct_entries = materialize(
        entries.dropna(subset=group_key)
        .groupBy(*group_key, col("text").alias("entry"))
        .agg(F.min("entry_id").alias("entry_id"))
    )
    size_flags = distinct_entries.groupBy(*group_key).agg(
        (count("*") > small_group_threshold).alias("crowded")
    )
    staged_queries = stage(
        queries.select(*group_key, "text")
        .distinct()
        .join(materialize(size_flags), group_key),
        n_crowded=count_if("crowded"),
    )
    candidates = staged_queries.rows.filter(~col("crowded")).join(
        distinct_entries, group_key
    )
    candidates = candidates.select(
        *group_key, "text", "entry_id", levenshtein("text", "entry").alias("distance")
    )
    if staged_queries.metrics["n_crowded"]:
        candidates = candidates.unionByName(
            _search_ngram_index(
                staged_queries.rows.filter("crowded").drop("crowded"),
                distinct_entries,
                group_key,
            )
        )
    return _select_best_match(candidates, group_key)


def _select_best_match(candidates: DataFrame, group_key: list[str]) -> DataFrame:
    closest = candidates.groupBy(*group_key, "text").agg(
        F.min(struct("distance", "entry_id")).alias("best")
    )
    return closest.select(*group_key, "text", "best.entry_id", "best.distance")


def _search_ngram_index(
    queries: DataFrame, entries: DataFrame, group_key: list[str]
) -> DataFrame:
    """Return the candidates for each query's closest match, with their distances (Qin et al., SIGMOD 2011)."""
    index_key = [*group_key, "gram"]
    relevant_entries = repartition_by_key(
        entries.join(materialize(queries.select(*group_key).distinct()), group_key),
        "entry_id",
    )
    ngram = explode(array_distinct(_extract_ngrams("entry", 1)))
    postings = materialize(
        relevant_entries.withColumn(
            "entry_letters", _char_count_signature("entry")
        ).withColumn("gram", ngram)
    )
    ngram_stats = materialize(
        postings.groupBy(*index_key).agg(
            count("*").alias("n_entries"), F.min("entry_id").alias("first_id")
        )
    )
    index = postings.join(ngram_stats, index_key)

    probes = _select_probe_ngrams(
        _compute_upper_bounds(queries, index, group_key), ngram_stats, group_key
    ).withColumn("letters", _char_count_signature("text"))
    probes = materialize(probes)
    is_empty = col("gram") == ""
    length_matches = _search_length_bands(
        probes.filter(is_empty).drop("n_entries"), postings.filter(is_empty), group_key
    )
    return union_all(
        [
            _match_within_bound(probes.filter(~is_empty), index, group_key, "gram"),
            *length_matches,
        ]
    )


def _search_length_bands(
    queries: DataFrame, entries: DataFrame, group_key: list[str]
) -> list[DataFrame]:
    """Match queries without selective trigrams against entries of equal length, then in widening length bands.

    Length difference is a lower bound on edit distance, so a query's band widens only while an entry
    outside it could still tie or beat the current best match.
    """
    length_key = [*group_key, "length"]
    entries = entries.withColumn("length", length("entry"))
    length_counts = materialize(
        entries.groupBy(*length_key).agg(count("*").alias("n_entries"))
    )
    length_diff = F.abs(col("length") - length("text"))
    matches = []
    searched_width = -1
    remaining = stage(queries)
    while remaining.count:
        width = (searched_width + 1) * _BAND_GROWTH_FACTOR
        band = remaining.rows.join(length_counts, group_key).filter(
            (length_diff > searched_width) & (length_diff <= least("bound", lit(width)))
        )
        matches.append(
            materialize(
                _select_best_match(
                    _match_within_bound(
                        band,
                        entries.join(length_counts, length_key),
                        group_key,
                        "length",
                    ),
                    group_key,
                )
            )
        )
        with_matches = remaining.rows.join(matches[-1], [*group_key, "text"], "left")
        updated_bounds = with_matches.withColumn("bound", least("bound", "distance"))
        searched_width = width
        remaining = stage(
            updated_bounds.filter(col("bound") > width).select(*queries.columns)
        )
    return matches


def _match_within_bound(
    probes: DataFrame, index: DataFrame, group_key: list[str], blocking_column: str
) -> DataFrame:
    """Return the entries that match a probe on its group and ``blocking_column`` and are within its distance bound."""
    join_key = [*group_key, blocking_column, "shard"]
    n_shards = shard_count("n_entries", _ENTRIES_PER_SHARD)
    probes = probes.withColumn("shard", every_shard(n_shards)).select(
        *join_key, "text", "bound", "letters"
    )
    salted_index = index.withColumn("shard", one_shard("entry_id", n_shards))
    postings = salted_index.select(*join_key, "entry", "entry_id", "entry_letters")
    # Explode a single-element array so that the final filter does not recompute each distance.
    distance = explode(array(expr("levenshtein(text, entry, bound)"))).alias("distance")
    return (
        join_exploded(repartition_by_key(probes, *join_key), postings, join_key)
        .filter(
            _edit_distance_lower_bound(col("letters"), col("entry_letters"))
            <= col("bound")
        )
        .select(*group_key, "text", "entry_id", distance)
        .filter(col("distance") >= 0)
    )


def _compute_upper_bounds(
    queries: DataFrame, index: DataFrame, group_key: list[str]
) -> DataFrame:
    """Compute an upper ``bound`` on each query's distance from all entries per rare trigram and one per common trigram."""
    samples = index.filter(
        (col("n_entries") <= _RARE_NGRAM_THRESHOLD)
        | (col("entry_id") == col("first_id"))
    )
    query_ngrams = repartition_by_key(queries, *group_key, "text").withColumn(
        "gram", explode(_extract_ngrams("text", 1))
    )
    candidates = join_exploded(query_ngrams, samples, [*group_key, "gram"])
    return candidates.groupBy(*group_key, "text").agg(
        F.min(levenshtein("text", "entry")).alias("bound")
    )


def _select_probe_ngrams(
    bounds: DataFrame, ngram_stats: DataFrame, group_key: list[str]
) -> DataFrame:
    """Select the trigrams to look up so that no entry within a query's distance bound is missed.

    After ``bound`` edits, at least one of any ``bound + 1`` disjoint trigrams is intact, so the rarest ones suffice.
    If they are too few or too common, the query is assigned the empty trigram and falls back to a search by length.
    """
    # Each window partition holds only the trigrams of one query.
    query_window = Window.partitionBy(*group_key, "text")
    is_empty = col("gram") == ""
    is_needed = col("needed")
    rarity_rank = row_number().over(
        query_window.orderBy(is_empty, asc_nulls_first("n_entries"), "gram")
    )
    n_postings = zeroifnull(F.sum(when(is_needed, col("n_entries"))).over(query_window))
    is_selective = n_postings < F.max("n_entries").over(query_window)
    return (
        bounds.withColumn("gram", explode(_extract_ngrams("text", _NGRAM_SIZE)))
        .join(ngram_stats, [*group_key, "gram"], "left")
        .withColumn("needed", rarity_rank <= col("bound") + 1)
        .withColumn("chosen", when(is_selective, is_needed).otherwise(is_empty))
        .filter(col("chosen") & isnotnull("n_entries"))
    )


def _extract_ngrams(text: str, step: int) -> Column:
    """Return the trigrams starting at every ``step``-th character, plus an empty-string sentinel."""
    starts = sequence(lit(1), length(text) + 1, lit(step))
    ngrams = transform(starts, lambda start: substring(text, start, _NGRAM_SIZE))
    return array_append(
        F.filter(ngrams, lambda ngram: length(ngram) == _NGRAM_SIZE), ""
    )


def _char_count_signature(text: str) -> Column:
    """Return a character histogram packed into four 64-bit words, followed by the text's length.

    Characters are mapped to 32 buckets, each with a unary counter that saturates at eight.
    """
    buckets = f"transform(split({text}, ''), c -> if(c = '', null, ascii(c) % 32))"
    increment_expr = "tally | ((tally << 1 | 1L << c % 8 * 8) & 255L << c % 8 * 8)"
    words = [
        f"aggregate({buckets}, 0L, (tally, c) -> if(c div 8 = {word}, {increment_expr}, tally))"
        for word in range(4)
    ]
    return array(*map(expr, words), length(text))


def _edit_distance_lower_bound(left: Column, right: Column) -> Column:
    """Compute a cheap lower bound on edit distance from two :func:`_char_count_signature` values.

    A single edit changes at most two counts, or one count and the length.
    """
    return (
        sum(bit_count(left[word].bitwiseXOR(right[word])) for word in range(4))
        + F.abs(left[4] - right[4])
    ) / 2
