"""Tests that searches with candidate pruning match brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from routegraph.core.reshaping import create_literal_table
from routegraph.operators import competition
from routegraph.operators.spelling import find_closest_matches, near_duplicate_names
from routegraph.queries import cleaning, network_sql
from routegraph.sources.tables import read_graph
from tests.support.brute_force import edit_distance
from tests.support.tables import (
    assert_rows,
    make_graph,
    read_rows,
    run_sql,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset: many small airlines sharing a few airport pairs, plus some larger airlines."""
    rng = random.Random(11)
    services = [
        (
            airline,
            *rng.choice([(1, 2), (2, 1), (1, 3), (3, 3), rng.sample(range(14), 2)]),
        )
        for airline in range(150)
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 40]))
    ]
    tables = {
        "airports": [(key, "Field") for key in range(13)],
        "airlines": [(key, f"Line {key % 40}") for key in range(1, 150)],
        "routes": [(key, *service) for key, service in enumerate(services)],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    ("leaders", "small_crowd"), [(1, 128), (6, 1), (6, 5), (64, 128)]
)
def test_top_competitors_are_independent_of_pruning_parameters(
    spark, crowded_dir, leaders, small_crowd
):
    actual = competition.competing_carriers(
        read_graph(spark, crowded_dir), 5, leaders, small_crowd
    )
    assert_rows(
        actual, run_sql(crowded_dir, network_sql.COMPETING_CARRIERS)[1], ordered=True
    )


@pytest.mark.parametrize("small_crowd", [1, 3, 60])
def test_closest_competitor_matches_reference_sql(spark, crowded_dir, small_crowd):
    actual = competition.closest_competitor(read_graph(spark, crowded_dir), small_crowd)
    assert_rows(actual, run_sql(crowded_dir, network_sql.CLOSEST_COMPETITOR)[1])


@pytest.mark.parametrize(
    ("threshold", "small_crowd"), [(0.2, 1), (0.5, 1), (0.5, 5), (0.5, 128), (1.0, 60)]
)
def test_similar_airlines_match_reference_sql(
    spark, crowded_dir, threshold, small_crowd
):
    _, expected = run_sql(
        crowded_dir, network_sql.SIMILAR_AIRLINES.replace("0.5", str(threshold))
    )
    assert expected
    assert_rows(
        competition.similar_airlines(
            read_graph(spark, crowded_dir), threshold, small_crowd
        ),
        expected,
    )


def test_many_airlines_on_hot_airport_pair_do_not_cause_join_explosion(spark):
    n = 40_000
    routes = [(key, key, 1, 2) for key in range(n)]
    airlines = [(key, "Line") for key in range(n)]
    graph = make_graph(spark, [(1, "A"), (2, "B")], routes, airlines)
    assert_rows(
        competition.closest_competitor(graph),
        [(key, int(key == 0), 1, 1, 1.0, n - 1) for key in range(n)],
    )


def test_many_cohorts_on_hot_airport_pair_do_not_cause_join_explosion(spark):
    n = 36_000
    services = [
        service for key in range(n) for service in ((key, 0, 1), (key, 0, 2 + key // 3))
    ]
    airports = [(key, "Field") for key in range(2 + n // 3)]
    airlines = [(key, "Line") for key in range(n)]
    graph = make_graph(
        spark,
        airports,
        [(key, *service) for key, service in enumerate(services)],
        airlines,
    )
    expected = [
        (key, key - key % 3 + (key % 3 == 0), 2, 2, 1.0, n - 1) for key in range(n)
    ]
    assert_rows(competition.closest_competitor(graph, small_crowd=2), expected)


def test_near_duplicates_are_all_pairs_within_one_edit(spark):
    rng = random.Random(12)
    names = sorted(
        {
            "".join(rng.choices("abAéÉİ\U0001f6eb", k=rng.randint(1, 4)))
            for _ in range(200)
        }
    )
    expected = [
        (left, right, distance, 1, 1)
        for left, right in combinations(names, 2)
        if (distance := edit_distance(left.lower(), right.lower())) <= 1
    ]
    records = table(spark, "route_records", [(0, None, None, name) for name in names])
    assert_rows(near_duplicate_names(records), expected)


@pytest.mark.parametrize("small_group", [0, 1000], ids=["indexed", "direct"])
def test_finds_closest_match_at_any_edit_distance(spark, small_group):
    rng = random.Random(13)

    def make_name():
        stem = "".join(
            rng.choices(
                ["ba", "ro", "tin", "é", "aaaaaaaaa", "q", "мир"], k=rng.randrange(6)
            )
        )
        return stem + rng.choice(["", " field", " international field"])

    entries = [
        (rng.choice("xxxy"), make_name(), key) for key in rng.sample(range(999), 160)
    ]
    queries = {
        (group, text[:3] + rng.choice(["", "z", "zz"]) + text[4:])
        for group, text, _ in entries[:40]
    }
    queries |= {(rng.choice("xy"), make_name()) for _ in range(30)} | {
        ("x", ""),
        ("x", "w" * 40),
    }
    expected = [
        (
            group,
            text,
            *min(
                (edit_distance(text, entry), key)
                for place, entry, key in entries
                if place == group
            )[::-1],
        )
        for group, text in queries
    ]
    actual = find_closest_matches(
        create_literal_table(
            spark, [*queries, ("z", "ba"), (None, "ba")], "place string, text string"
        ),
        create_literal_table(
            spark,
            [*entries, (None, "ba", 1000)],
            "place string, text string, entry_id bigint",
        ),
        ["place"],
        small_group,
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_fuzzy_registry_match_selects_closest_name_in_same_location(
    spark, data_dirs, tables
):
    registry = read_rows(data_dirs[tables], "airport_registry")
    expected = []
    for key, name, *location in read_rows(data_dirs[tables], "airports"):
        if all(entry[1] != name for entry in registry):
            same_location = [
                entry
                for entry in registry
                if list(entry[3:5]) == location and None not in location
            ]
            candidates = [
                (edit_distance(name.lower(), entry[1].lower()), *entry[:2])
                for entry in same_location
            ]
            distance, *entry = min(candidates, default=[None] * 3)
            expected.append((key, name, *entry, distance))
    assert_rows(cleaning.fuzzy_registry_match(spark, data_dirs[tables]), expected)
