"""Tests for pruning efficiency in nearest-neighbour search."""

import random

from routegraph.core.reshaping import create_literal_table
from routegraph.operators import nearest


def test_pruning_limits_bounding_boxes_per_query_point_at_each_level(
    spark, monkeypatch
):
    original_within_reach = nearest._within_reach
    candidate_counts = []

    def spy_within_reach(candidates, k):
        candidate_counts.append(original_within_reach(candidates, k).count())
        return original_within_reach(candidates, k)

    monkeypatch.setattr(nearest, "_within_reach", spy_within_reach)
    rng = random.Random(2)
    point_rows = [
        (rng.uniform(-80, 80), rng.uniform(-180, 180), point_id)
        for point_id in range(2000)
    ]
    points = create_literal_table(
        spark, point_rows, "latitude double, longitude double, point_id int"
    )
    assert nearest.find_nearest_points(points, points, k=4).count() == 4 * len(
        point_rows
    )
    assert max(candidate_counts) < 5 * len(point_rows)
