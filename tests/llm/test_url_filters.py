"""Test URL filter verdicts against a replay of the lists as of each capture's fetch time. All URLs are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from routegraph.core.reshaping import create_literal_table
from routegraph.llm import url_filters
from routegraph.llm.url_filters import (
    ACTIONS,
    filter_captures,
    build_validity_intervals,
)
from tests.support.tables import assert_rows

HOSTS = [
    "example.com",
    "a.example.com",
    "b.a.example.com",
    "notexample.com",
    "example.org",
]
PATHS = ["", "/en", "/en/news", "/english", "/de"]


def day(offset):
    return date(2024, 3, 1) + timedelta(days=offset)


def moment(hours):
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_entries_df(spark, rows, time_type="date"):
    return create_literal_table(
        spark,
        rows,
        f"list_name string, pattern string, action string, listed_on {time_type}",
    )


def make_captures_df(spark, rows):
    return create_literal_table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "id int, url string, fetched_at timestamp",
    )


def resolve_matching_rule(entries, host, path, fetched_at):
    latest_actions = {}
    for name, pattern, action, listed_on in sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
    ):
        if listed_on <= fetched_at:
            latest_actions[name, pattern] = action
    matching_rules = [(0, 0, "unlisted", None)]
    for (name, pattern), action in latest_actions.items():
        domain, slash, path_prefix = pattern.partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{slash}{path_prefix}/")
        ):
            matching_rules.append((len(domain), len(path_prefix), action, name))
    return max(matching_rules)[2:]


@pytest.mark.parametrize("broadcast_bytes", [url_filters.BROADCAST_BYTES, 0])
def test_verdicts_match_point_in_time_replay(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filters, "BROADCAST_BYTES", broadcast_bytes)
    choice = random.Random(1).choice
    patterns = [host + path for host in HOSTS[:3] for path in PATHS[:3]]
    entries = [
        (
            choice("xy"),
            choice(patterns),
            choice(ACTIONS),
            moment(choice(range(48, 288, 7))),
        )
        for _ in range(70)
    ]
    fetches = [
        (
            choice(HOSTS),
            choice(PATHS) + choice(["", "/1/2"]),
            moment(choice(range(14 * 24))),
        )
        for _ in range(1500)
    ]
    captures = make_captures_df(
        spark,
        [
            (f"https://{host}{path}?q=1", fetched_at)
            for host, path, fetched_at in fetches
        ],
    )
    actual = filter_captures(
        captures, make_entries_df(spark, entries, "timestamp")
    ).select("id", "verdict", "list_name")
    assert_rows(
        actual,
        [
            (n, *resolve_matching_rule(entries, *fetch))
            for n, fetch in enumerate(fetches)
        ],
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 0),
        ("block", 2),
        ("remove", 4),
        ("allow", 6),
        ("remove", 8),
        ("block", 8),
        ("block", 8),
    ]
    rows = [
        ("x", "HTTP://Example.com./en/", action, day(offset))
        for action, offset in history
    ]
    rows += [
        ("x", None, "block", day(0)),
        ("x", " ", "block", day(0)),
        ("x", "a.org", "ban", day(0)),
    ]
    rows += [
        ("x", "a.org", "block", None),
        ("x", "a.org", None, day(0)),
        (None, "b.org", "block", day(1)),
    ]
    midnights = [moment(24 * offset).replace(tzinfo=None) for offset in range(9)]
    intervals = [
        ("block", midnights[0], midnights[4]),
        ("allow", midnights[6], midnights[8]),
    ]
    intervals.append(("block", midnights[8], None))
    expected = [
        *[("x", "example.com/en", *interval) for interval in intervals],
        (None, "b.org", "block", midnights[1], None),
    ]
    assert_rows(build_validity_intervals(make_entries_df(spark, rows)), expected)


def test_handles_edge_case_urls_duplicates_column_collisions_and_empty_inputs(spark):
    verdicts = {
        "HTTPS://name:word@WWW.Example.COM.:8080//en//x#top": "block",
        " example.com/en ": "block",
        "http://[::1]:80/": "block",
        f"http://{'a.' * 3000}example.com/en{'/b' * 3000}": "block",
        "http://example.com@other.org/en": "unlisted",
        "http://other.org/?next=http://example.com/en": "unlisted",
        "http://example.com/EN": "unlisted",
        "not an address": "invalid",
        "http://": "invalid",
        "": "invalid",
        None: "invalid",
    }
    rows = [
        *[(url, moment(0)) for url in verdicts],
        ("example.com/en", None),
        ("example.com/en", moment(-0.001)),
    ]
    captures = make_captures_df(spark, rows).withColumns(
        {"verdict": lit(1), "visit": lit(2), "action": lit(3)}
    )
    entries = make_entries_df(
        spark,
        [("x", pattern, "block", day(0)) for pattern in ("example.com/en", "[::1]")],
    )
    expected = [*verdicts.values(), "invalid", "unlisted"]
    actual = filter_captures(captures.union(captures), entries).select(
        "id", "visit", "verdict", "kept"
    )
    assert_rows(
        actual,
        [(n, 2, verdict, verdict == "unlisted") for n, verdict in enumerate(expected)]
        * 2,
    )
    assert filter_captures(captures, entries.limit(0)).filter("kept").count() == 8
    assert filter_captures(captures.limit(0), entries).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [url_filters.BROADCAST_BYTES, 0])
def test_handles_query_string_rules_obfuscated_paths_and_intraday_timestamps(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(url_filters, "BROADCAST_BYTES", broadcast_bytes)
    blocked = [
        "video.example/?v=bad",
        "site.example/adult",
        "site.example/caf%C3%A9/./",
        "site.example/a%2fb?q=x+y",
    ]
    entries = [("x", pattern, "block", moment(18)) for pattern in blocked]
    entries.append(("x", "video.example/?v=bad&appeal=won", "allow", moment(18)))
    verdicts = {
        "video.example/?v=bad": "block",
        "m.video.example?t=1&v=%62ad#top": "block",
        "video.example/?appeal=won&t=1&v=bad": "allow",
        "video.example/?appeal=won": "unlisted",
        "video.example/": "unlisted",
        "video.example/?v=badminton": "unlisted",
        "video.example/news/today?v=bad": "unlisted",
        "site.example/%61dult/x": "block",
        "site.example/./adult/x": "block",
        "site.example/a/../adult/x": "block",
        "site.ex%61mple/../a/%2E%2e/adult?100%": "block",
        "site.example/café/%zz%": "block",
        "site.example/a%2Fb?q=x%20y": "block",
        "site.example/a%2Fb/c?q=x%20y": "unlisted",
        "site.example/adult/../kids": "unlisted",
        "site.example/%2561dult": "unlisted",
        "site.example/adult%2Fx/%FF": "unlisted",
    }
    captures = make_captures_df(
        spark,
        [(f"https://{url}", moment(hour)) for hour in (18, 9) for url in verdicts],
    )
    actual = (
        filter_captures(captures, make_entries_df(spark, entries, "timestamp"))
        .orderBy("id")
        .collect()
    )
    assert [row.verdict for row in actual] == [
        *verdicts.values(),
        *["unlisted"] * len(verdicts),
    ]
