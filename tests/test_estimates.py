"""Test that sketch estimates stay within their stated error bounds."""

import pytest

from routegraph.queries import cleaning, network
from routegraph.queries.cleaning_sql import EXACT_DISTINCT_COUNTS
from tests.support.brute_force import Network
from tests.support.tables import collect_rows, run_sql


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_distinct_estimates(spark, data_dirs, tables):
    exact = {
        row[:2]: row[2:] for row in run_sql(data_dirs[tables], EXACT_DISTINCT_COUNTS)[1]
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(
            cleaning.raw_distinct_estimates(spark, data_dirs[tables])
        )
    }
    assert estimated.keys() == exact.keys()
    for group, (n_records, *counts) in exact.items():
        assert estimated[group][0] == n_records
        assert list(estimated[group][1:]) == pytest.approx(counts, rel=0.03)


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_degree_quantiles(spark, data_dirs, tables):
    graph = Network.read(data_dirs[tables])
    degrees = [graph.degrees[node] for node in graph.airports]
    quantiles = collect_rows(network.degree_quantiles(spark, data_dirs[tables]))
    assert [percentile for percentile, _ in quantiles] == (
        [25, 50, 75, 90, 95, 99] if degrees else []
    )
    for percentile, degree in quantiles:
        assert degree in degrees
        assert (
            100 * sum(value < degree for value in degrees) / len(degrees)
            <= percentile + 0.1
        )
        assert (
            100 * sum(value <= degree for value in degrees) / len(degrees)
            >= percentile - 0.1
        )
