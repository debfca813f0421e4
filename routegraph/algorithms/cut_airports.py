"""Articulation points: airports whose closure alone would disconnect other airports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routegraph.algorithms.blocks import Blocks
from routegraph.graph import RouteGraph


def find_articulation_points(graph: RouteGraph) -> DataFrame:
    """Return airports whose removal splits a component into ``n_pieces``, ``n_cut_off`` nodes outside the largest."""
    return (
        Blocks.of(graph)
        .cuts()
        .select(col("node").alias("airport_id"), "n_pieces", "n_cut_off")
    )
