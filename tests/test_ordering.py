"""Tests for row numbering, ranking and running totals across multiple partitions."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from routegraph.core.ordering import (
    number_rows,
    rank_descending,
    add_running_totals,
    top_k,
)
from routegraph.core.reshaping import create_literal_table
from tests.support.tables import assert_rows

_RANDOM = random.Random(5)
ROWS = [
    (key, _RANDOM.choice("hhhhaZé"), _RANDOM.randrange(9))
    for key in _RANDOM.sample(range(-999, 999), 600)
]


@pytest.fixture
def rows(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return create_literal_table(
        spark, ROWS, "key bigint, tag string, amount bigint"
    ).repartition(4)


def test_row_numbers_are_consecutive_in_sort_order(rows):
    ordered = sorted(ROWS, key=lambda row: (row[1], -row[0]))
    assert_rows(
        number_rows(rows, ["tag", desc("key")], "n"),
        [(n, *row) for n, row in enumerate(ordered, start=1)],
    )


def test_row_numbers_restart_for_groups_spanning_partitions(rows):
    group_counts, expected = Counter(), []
    for row in sorted(ROWS):
        group_counts[row[1]] += 1
        expected.append((group_counts[row[1]], *row))
    assert_rows(number_rows(rows, ["key"], "n", within=["tag"]), expected)


def test_running_totals(rows):
    totals = accumulate(row[2] for row in sorted(ROWS))
    expected = [(*row, total) for row, total in zip(sorted(ROWS), totals)]
    assert_rows(add_running_totals(rows, ["key"], {"total": col("amount")}), expected)


def test_equal_values_share_a_rank(rows):
    expected = [
        (key, 1 + sum(other[2] > amount for other in ROWS)) for key, _, amount in ROWS
    ]
    assert_rows(rank_descending(rows, "amount", "rank").select("key", "rank"), expected)


@pytest.mark.parametrize("k", [0, 5, None])
def test_top_k_breaks_ties(rows, k):
    assert_rows(
        top_k(rows, "amount", k, ["key"]),
        sorted(ROWS, key=lambda row: (-row[2], row[0]))[:k],
        ordered=True,
    )
