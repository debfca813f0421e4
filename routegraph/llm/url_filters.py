"""Point-in-time filtering of web captures against the blocklists and allowlists in effect at fetch time.

Domain ownership changes, so applying current lists to an old crawl would drop pages fetched before a site
became harmful, and keep harmful pages from a site that has since been cleaned up.

URLs and patterns are normalized before matching: the host is lowercased, percent escapes are decoded, empty and dot
segments are resolved, and query parameters are sorted. Scheme, user info, port and fragment are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    element_at,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    timestamp_seconds,
    trim,
    unix_date,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType

from routegraph.core.scratch import StagedTable, stage
from routegraph.core.skew import join_aggregate, join_salted
from routegraph.functions.routes import utc_date
from routegraph.llm.columns import add_non_inlined_column, columns_except

# Lists with an estimated size up to this threshold are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = 1 << 25
# In ascending precedence, to break ties between entries with the same pattern, list and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches scheme, user info, host, port, path and query. Only the host is required.
_ADDRESS = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?+(?:[^/?#\s]*@)?(\[[^\]]*\]|[^/?#:\s]+)(?::\d*)?(/[^?#]*)?(?:\?([^#]*)|#|\s*$)"
_HOST, _PATH, _QUERY = 1, 2, 3
# Keep % & / = ? percent-encoded, since decoding them would change the URL's structure.
_KEPT_ESCAPES = ("25", "26", "2F", "3D", "3F")
_INTERVAL = ("list_name", "scope", "valid_from", "valid_to")
_ROW_BYTES = 64


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``list_name, pattern, action, listed_on`` entries into validity intervals for block and allow rules.

    A pattern is a domain, which also matches its subdomains, and an optional path, which also matches its subpaths.
    A pattern with a query matches only the exact path, and only if all its parameters are present. An entry is valid
    from its timestamp until the next entry for the same list and pattern with a different action; ``remove`` only
    closes an interval. Dates are treated as midnight UTC. Returns ``list_name, scope, action, valid_from, valid_to``,
    where ``valid_to`` is exclusive and null for open intervals. Consecutive identical actions are deduplicated
    within each day first, then across days.

    Entries with a null timestamp, unknown action or unparseable pattern are ignored. Null is a valid list name.
    """
    priority = array_position(lit(list(ACTIONS)), col("action")).cast("int")
    pattern = col("pattern")
    query = nullif(array_join(_extract_query_params(pattern), "&"), lit(""))
    scope = concat_ws(
        "?",
        concat_ws("/", _extract_host(pattern), _extract_path_segments(pattern)),
        query,
    )
    changes = (
        entries.filter(
            col("listed_on").isNotNull()
            & (priority > 0)
            & _extract_host(pattern).isNotNull()
        )
        .select("list_name", scope, _cast_to_timestamp(entries, "listed_on"), priority)
        .toDF("list_name", "scope", "valid_from", "strength")
        .groupBy("list_name", "scope", "valid_from")
        .agg(element_at(lit(list(ACTIONS)), F.max("strength")).alias("action"))
    )
    for extra_keys in ([utc_date("valid_from")], []):
        window = Window.partitionBy("list_name", "scope", *extra_keys).orderBy(
            "valid_from"
        )
        with_previous = changes.withColumn("before", lag("action").over(window))
        changes = with_previous.filter(~col("action").eqNullSafe(col("before")))
    intervals = changes.withColumn("valid_to", lead("valid_from").over(window)).filter(
        col("action") != "remove"
    )
    return intervals.select("list_name", "scope", "action", "valid_from", "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, ``verdict``, ``kept`` and the applied rule's interval to ``url, fetched_at`` rows.

    Matching rules active at fetch time are ranked by longest domain, then longest path, then most query parameters.
    Remaining ties prefer block over allow, then the list name that sorts last. The verdict is ``block``, ``allow``,
    ``unlisted``, or ``invalid`` if the URL is unparseable or the timestamp is null. ``kept`` is true for allowed and
    unlisted rows.

    Intervals are looked up once per distinct URL and day, using an equi-join on parent domains and path prefixes.
    All rows are returned, including duplicates. Other columns pass through unless an added column has the same name.
    If ``entries`` is empty, every valid capture is unlisted; if ``captures`` is empty, so is the result.
    """
    host_and_path = substring_index("scope", "?", 1)
    has_query = col("scope").contains("?")
    n_labels = size(split(substring_index(host_and_path, "/", 1), r"\."))
    intervals = stage(
        build_validity_intervals(entries),
        n_bytes=zeroifnull(
            F.sum(_ROW_BYTES + 3 * octet_length(concat_ws("", "list_name", "scope")))
        ),
        fewest_labels=F.min(n_labels),
        most_labels=F.max(n_labels),
        depth=zeroifnull(F.max(size(split(host_and_path, "/")) - 1)),
        n_queries=count_if(has_query),
    )
    url = col("url")
    fetched_at = _cast_to_timestamp(captures, "fetched_at")
    max_depth = intervals.metrics["depth"]
    rows, path = add_non_inlined_column(captures, _extract_path_segments(url))
    needs_query_params = (size(path) <= max_depth) & lit(
        intervals.metrics["n_queries"] > 0
    )
    rows, visit = add_non_inlined_column(
        rows,
        struct(
            _extract_host(url).alias("host"),
            F.slice(path, 1, max_depth).alias("path"),
            when(needs_query_params, _extract_query_params(url))
            .otherwise(array())
            .alias("parameters"),
            utc_date(fetched_at).alias("day"),
        ),
    )

    def is_active(interval: Column) -> Column:
        return (interval.valid_from <= col("moment")) & coalesce(
            col("moment") < interval.valid_to, lit(True)
        )

    is_valid = col("visit.host").isNotNull() & col("moment").isNotNull()
    verdict = when(is_valid, coalesce("ruling.action", lit("unlisted"))).otherwise(
        "invalid"
    )
    new_columns = {
        "host": col("visit.host"),
        "verdict": verdict,
        "kept": verdict.isin("allow", "unlisted"),
        **{name: col("ruling")[name] for name in _INTERVAL},
    }
    packed = rows.select(
        struct(*columns_except(captures, new_columns)), visit, fetched_at
    ).toDF("capture", "visit", "moment")
    joined = join_aggregate(
        packed,
        _find_covering_intervals(packed.select("visit").distinct(), intervals),
        ["visit"],
        "left",
    )
    with_rule = joined.withColumn("ruling", array_max(F.filter("intervals", is_active)))
    return with_rule.select(
        "capture.*", *[value.alias(name) for name, value in new_columns.items()]
    )


def _find_covering_intervals(visits: DataFrame, intervals: StagedTable) -> DataFrame:
    """Collect the ``intervals`` that match the URL of each ``visit`` and overlap its day.

    Interval structs sort by precedence, so the maximum is the highest-priority rule.
    """
    labels = split("visit.host", r"\.")
    path = col("visit.path")
    day = col("visit.day")
    min_labels, max_labels = (
        lit(intervals.metrics[name] or 1) for name in ("fewest_labels", "most_labels")
    )
    domain = array_join(F.slice(labels, -col("n_labels"), col("n_labels")), ".")
    # For a pattern with a query, the join key includes only its first parameter.
    parameters = when(col("depth") == size(path), col("visit.parameters")).otherwise(
        array()
    )
    url_prefixes = (
        visits.filter(size(labels) >= min_labels)
        .withColumn(
            "n_labels", explode(sequence(min_labels, least(size(labels), max_labels)))
        )
        .withColumn("depth", explode(sequence(lit(0), size(path))))
        .withColumn(
            "parameter", explode(array_append(parameters, lit(None).cast("string")))
        )
        .withColumn(
            "stem",
            concat_ws(
                "?", concat_ws("/", domain, F.slice(path, 1, col("depth"))), "parameter"
            ),
        )
    )
    rules = intervals.rows.withColumn(
        "stem", regexp_extract("scope", r"^[^?]*(?:\?[^&]*)?", 0)
    )
    if intervals.metrics["n_bytes"] <= BROADCAST_BYTES:
        candidates = url_prefixes.join(broadcast(rules), "stem")
    else:
        candidates = join_salted(url_prefixes, rules, ["stem"], "visit")
    required_params = array_remove(
        split(regexp_extract("scope", r"(?s)\?(.*)", 1), "&"), ""
    )
    overlaps_day = (utc_date("valid_from") <= day) & coalesce(
        day <= utc_date("valid_to"), lit(True)
    )
    interval = struct(
        "n_labels",
        "depth",
        size(required_params).alias("n_parameters"),
        "action",
        *_INTERVAL,
    )
    matches = candidates.filter(
        overlaps_day & (size(array_except(required_params, "visit.parameters")) == 0)
    )
    return matches.groupBy("visit").agg(collect_list(interval).alias("intervals"))


def _cast_to_timestamp(rows: DataFrame, name: str) -> Column:
    if isinstance(rows.select(name).schema[0].dataType, DateType):
        return timestamp_seconds(unix_date(name).cast("bigint") * 86_400)
    return col(name).cast("timestamp")


def _extract_host(url: Column) -> Column:
    """Return the lowercased host without trailing dots, or null if it is missing."""
    return nullif(rtrim(lower(_decode_url_part(url, _HOST)), lit(".")), lit(""))


def _extract_path_segments(url: Column) -> Column:
    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    segments = array_remove(
        array_remove(split(_decode_url_part(url, _PATH), "/"), ""), "."
    )
    return aggregate(segments, array().cast("array<string>"), resolve_segment)


def _extract_query_params(url: Column) -> Column:
    return sort_array(
        array_except(split(_decode_url_part(url, _QUERY), "&"), lit([""]))
    )


def _decode_url_part(url: Column, part: int) -> Column:
    """Extract and percent-decode a URL component. A ``%`` that does not start a valid escape is kept as a literal."""
    text = regexp_replace(
        trim(regexp_extract(url, _ADDRESS, part)), r"%(?!\p{XDigit}{2})", "%25"
    )
    for code in _KEPT_ESCAPES:
        text = regexp_replace(text, f"(?i)%{code}", f"%25{code}")
    # A plus sign decodes to a space only in the query string.
    return url_decode(text if part == _QUERY else replace(text, lit("+"), lit("%2B")))
