"""Exact k-nearest-neighbour search on the globe, with no distance limit and no cross join.

Points are sorted along a Z-order curve and packed into a hierarchy of bounding boxes (an R-tree). The search
descends from the top level, and at each level prunes the boxes that cannot contain a point nearer than the
candidates found so far (Roussopoulos, Kelley and Vincent, 1995). The search radius (``reach``) is initialised from
adjacent points on the curve, so it is small from the start and only a few boxes per level are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    collect_list,
    conv,
    cos,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    nth_value,
    radians,
    sin,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from routegraph.core.ordering import top_k_per_group, number_rows, add_running_totals
from routegraph.core.scratch import StagedTable, materialize, stage
from routegraph.core.skew import look_up

EARTH_RADIUS_KM = 6371
LOCATION = ("latitude", "longitude")
BOXES_PER_BOX = 16
# Broadcast threshold for a tree level, in boxes (about 100 bytes each).
BROADCAST_BOXES = 100_000

_AXES = "xyz"
_CORNERS = ("sample", "low", "high")
_SEARCH = (*LOCATION, "here", "reach")
_CURVE_BITS = 30
# Tolerance in earth radii (a few millimetres); exceeds the error from rounding a distance to six decimals.
_SLACK = 1e-9


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two structs of ``latitude, longitude`` in degrees."""
    lat_term, lon_term = (
        sin(radians(destination[name] - origin[name]) / 2) ** 2 for name in LOCATION
    )
    haversine = (
        lat_term
        + cos(radians(origin.latitude)) * cos(radians(destination.latitude)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def find_nearest_points(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest ``point_id`` rows of ``points`` per distinct ``latitude, longitude`` in ``queries``.

    Adds ``distance_km`` and ``position``. Distances are compared to six decimals, with ties broken by ``point_id``.
    """
    # Points with identical coordinates always tie, so only the first k by id can appear in the result.
    eligible_points = top_k_per_group(points, LOCATION, ["point_id"], k).select(
        "point_id", *LOCATION
    )
    numbered_points = number_rows(
        materialize(eligible_points.withColumn("key", _z_order_key())),
        ["key", "point_id"],
        "box",
    )
    corners = dict.fromkeys(_CORNERS, _unit_vector())
    leaves = stage(numbered_points.withColumns({"box": col("box") - 1, **corners}))
    levels = [leaves]
    while levels[-1].count > BOXES_PER_BOX:
        levels.append(stage(_build_parent_boxes(levels[-1].rows)))

    points_by_box = _contents(
        leaves, "sample", struct(*eligible_points.columns).alias("point")
    )
    frontier = stage(
        _compute_initial_radius(queries, leaves, points_by_box, k).withColumn(
            "box", lit(0).cast("bigint")
        )
    )
    for level in reversed(levels[1:]):
        candidates = _join_box_contents(
            frontier.rows, _contents(level, "box", *_CORNERS)
        ).select(*_SEARCH, inline("contents"))
        previous_frontier = frontier
        frontier = stage(_within_reach(candidates, k))
        previous_frontier.discard()
    candidates = (
        _join_box_contents(frontier.rows, points_by_box)
        .select(*_SEARCH, inline("contents"))
        .filter(_is_within_radius(_chord_distance(col("sample"))))
    )
    distance = great_circle_km(struct(*LOCATION), col("point")).alias("distance_km")
    with_distances = candidates.select(*LOCATION, "point.point_id", distance)
    return top_k_per_group(
        with_distances, LOCATION, [F.round("distance_km", 6), "point_id"], k
    )


def _contents(level: StagedTable, *columns: Column | str) -> StagedTable:
    """Group ``level`` by parent ``box``, collecting the children's ``columns`` into a ``contents`` array."""
    by_parent = level.rows.groupBy(floor(col("box") / BOXES_PER_BOX).alias("larger"))
    return stage(by_parent.agg(collect_list(struct(*columns))).toDF("box", "contents"))


def _join_box_contents(queries: DataFrame, contents: StagedTable) -> DataFrame:
    """Join each query location to the ``contents`` of its ``box`` and add its unit vector as ``here``."""
    if contents.count * BOXES_PER_BOX <= BROADCAST_BOXES:
        joined = queries.join(broadcast(contents.rows), "box", "left")
    else:
        joined = look_up(queries, {"box": contents.rows})
    return joined.withColumn("here", _unit_vector())


def _compute_initial_radius(
    queries: DataFrame, leaves: StagedTable, points_by_box: StagedTable, k: int
) -> DataFrame:
    """Return the initial search radius (``reach``) for each distinct query location.

    This is the chord distance to the ``k``-th nearest point in one box adjacent on the Z-order curve, or null if
    that box has fewer than ``k`` points.
    """
    query_keys = queries.select(*LOCATION).distinct().withColumn("key", _z_order_key())
    all_keys = query_keys.unionByName(
        leaves.rows.select("key", lit(1).alias("n_points")), allowMissingColumns=True
    )
    with_counts = add_running_totals(
        all_keys, ["key", "n_points"], {"n_before": zeroifnull("n_points")}
    )
    last_full_box = max(leaves.count // BOXES_PER_BOX - 1, 0)
    box = least(floor(col("n_before") / BOXES_PER_BOX), lit(last_full_box)).alias("box")
    neighbours = _join_box_contents(
        with_counts.filter(isnull("n_points")).select(*LOCATION, box), points_by_box
    )
    return neighbours.select(
        *LOCATION,
        get(sort_array(transform("contents.sample", _chord_distance)), k - 1).alias(
            "reach"
        ),
    )


def _within_reach(met: DataFrame, k: int) -> DataFrame:
    """Tighten the search radius and prune the candidate boxes in ``met`` that lie entirely outside it.

    Each box has a sample point, so the distance to the ``k``-th nearest sample is an upper bound on the radius.
    """
    query_vector, sample, low, high = map(col, ("here", *_CORNERS))
    gaps = [
        greatest(
            low[axis] - query_vector[axis], query_vector[axis] - high[axis], lit(0.0)
        )
        for axis in _AXES
    ]
    with_distances = met.withColumns(
        {
            "to_sample": _chord_distance(sample),
            "to_box": sqrt(sum(gap * gap for gap in gaps)),
        }
    )
    by_distance = Window.partitionBy(*LOCATION).orderBy("to_sample")
    unbounded_window = by_distance.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    radius = least("reach", nth_value("to_sample", k).over(unbounded_window))
    is_in_range = _is_within_radius(col("to_box"))
    return (
        with_distances.filter(is_in_range)
        .withColumn("reach", radius)
        .filter(is_in_range)
        .select(*LOCATION, "reach", "box")
    )


def _is_within_radius(chord: Column) -> Column:
    return isnull("reach") | (chord <= col("reach") + _SLACK)


def _chord_distance(sample: Column) -> Column:
    """Return the Euclidean distance from the query vector (``here``) to ``sample``, in earth radii."""
    return sqrt(sum((col("here")[axis] - sample[axis]) ** 2 for axis in _AXES))


def _build_parent_boxes(boxes: DataFrame) -> DataFrame:
    corners = [
        struct(*[agg_func(col(corner)[axis]).alias(axis) for axis in _AXES]).alias(
            corner
        )
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]
    by_parent = boxes.groupBy(floor(col("box") / BOXES_PER_BOX).alias("box"))
    return by_parent.agg(min_by("sample", "box").alias("sample"), *corners)


def _unit_vector() -> Column:
    """Convert ``latitude, longitude`` to a 3D unit vector.

    Chord distances between these vectors rank the same as great-circle distances, even across the poles and the
    antimeridian.
    """
    latitude, longitude = map(radians, LOCATION)
    values = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return struct(*[value.alias(axis) for axis, value in zip(_AXES, values)])


def _z_order_key() -> Column:
    """Interleave the bits of both coordinates into a Z-order (Morton) key.

    Parsing a binary string as base four inserts a zero between adjacent bits.
    """
    cells = [floor((col(name) + 180) / 360 * (1 << _CURVE_BITS)) for name in LOCATION]
    lat_bits, lon_bits = (conv(F.bin(cell), 4, 10).cast("bigint") for cell in cells)
    return 2 * lat_bits + lon_bits
