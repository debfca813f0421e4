"""Group conversation turns into rows of bounded size, so no task has to hold a very long conversation in memory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from routegraph.core.ordering import add_running_totals
from routegraph.core.scratch import materialize, stage
from routegraph.core.skew import join_aggregate

PART_BYTES = 1 << 20
# Per-turn overhead on top of the role and text, so that empty turns also count toward a part's size.
_TURN_BYTES = 64
_TURN_SORT_COLUMNS = ("turn", "role", "text")


class Dialogues(NamedTuple):
    """Turns split by conversation size: ``short`` conversations fit in one part, and ``long`` holds the rest, if any.

    Each ``long`` turn also has its zero-based ``position``, the conversation's ``n_turns``, and its ``part``: the
    index of the byte range in which it starts. ``part`` is always less than ``n_parts``.
    """

    short: DataFrame
    long: DataFrame | None
    n_parts: int


def split_by_size(
    turns: DataFrame, role: Column, text: Column, part_bytes: int
) -> Dialogues:
    """Split rows with ``conv_id, turn`` into short and long conversations, as ``conversation, turn, role, text`` rows.

    ``role`` and ``text`` must not be null. Only turns of long conversations get a position, via a distributed sort.
    """
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    turn_bytes = (
        octet_length("text").cast("bigint") + octet_length("role") + _TURN_BYTES
    )
    conversation_sizes = turns.groupBy("conversation").agg(
        F.sum(turn_bytes).alias("n_bytes")
    )
    oversized = stage(
        conversation_sizes.filter(col("n_bytes") > part_bytes), n_bytes=F.max("n_bytes")
    )
    if not oversized.count:
        return Dialogues(turns, None, 1)

    # The row id is a tiebreaker that lets the sort split identical turns across partitions.
    long_turns = turns.join(oversized.rows, "conversation", "left_semi").withColumn(
        "row", monotonically_increasing_id()
    )
    totals = {"number": lit(1), "through": turn_bytes}
    with_totals = materialize(
        add_running_totals(
            materialize(long_turns),
            ["conversation", *_TURN_SORT_COLUMNS, "row"],
            totals,
        )
    )
    start_offset = col("through") - turn_bytes
    conversation_offsets = with_totals.groupBy("conversation").agg(
        F.min("number").alias("first"),
        F.min(start_offset).alias("origin"),
        count("*").alias("n_turns"),
    )
    with_parts = join_aggregate(
        with_totals, conversation_offsets, ["conversation"]
    ).select(
        *turns.columns,
        (col("number") - col("first")).alias("position"),
        "n_turns",
        floor((start_offset - col("origin")) / part_bytes).alias("part"),
    )
    short_turns = turns.join(oversized.rows, "conversation", "left_anti")
    return Dialogues(
        short_turns,
        materialize(with_parts),
        -(-oversized.metrics["n_bytes"] // part_bytes),
    )


def collect_sorted_turns(*extra_fields: Column | str) -> Column:
    """Collect a part's turns into an array sorted by turn number (nulls first), role, text, then ``extra_fields``."""
    return sort_array(collect_list(struct(*_TURN_SORT_COLUMNS, *extra_fields))).alias(
        "turns"
    )
