"""Convert each dialogue into one training example per participant, with that participant as the assistant."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from routegraph.core.ordering import add_running_totals
from routegraph.core.scratch import materialize
from routegraph.core.skew import join_aggregate, every_shard, join_exploded
from routegraph.llm.columns import add_non_inlined_column
from routegraph.llm.dialogues import PART_BYTES, split_by_size, collect_sorted_turns

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as ``start``, a role line, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers with a zero-width space, so the text cannot inject another turn."""
        for marker in (self.start, self.end):
            text = replace(
                text, lit(marker), lit(marker[0] + _ZERO_WIDTH_SPACE + marker[1:])
            )
        return text

    def head(self, speaker: Column, is_assistant: Column) -> Column:
        """Build the turn header. The role is assistant if ``is_assistant``, otherwise system or a named user."""
        role = when(is_assistant, "assistant").when(speaker == SYSTEM, SYSTEM)
        return concat(
            lit(self.start),
            role.otherwise(concat(lit("user name="), speaker)),
            lit("\n"),
        )


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render ``conv_id, turn, text`` rows once for each participant in ``speaker_col``.

    That participant's turns get the assistant role, and the others become named users. ``system`` keeps its role
    and does not count as a participant. Returns ``conv_id, part, perspective``, the conversation's ``n_turns`` and
    ``n_participants``, ``offset``, ``text`` and ``loss_spans``: the zero-based ``start`` and ``end`` code point
    offsets of each assistant turn's text and end marker. Everything outside those spans is masked.

    Every perspective covers the full conversation. Conversations larger than ``part_bytes`` are split into rows of
    about that size, whose texts concatenate in ``part`` order. Each row's ``offset`` and spans are relative to the
    start of the full text. A turn is never split, regardless of its length.

    Null text is treated as empty, and a null or blank speaker as ``unknown``. Null turn numbers sort first, with ties
    broken by speaker, then text. Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Empty input and system-only conversations produce no rows.
    """
    speaker = nullif(
        trim(regexp_replace(col(speaker_col).cast("string"), r"\s+", " ")), lit("")
    )
    speaker, text = map(
        template.defused,
        (coalesce(speaker, lit(UNKNOWN_SPEAKER)), coalesce("text", lit(""))),
    )
    dialogues = split_by_size(turns, speaker, text, part_bytes)
    views = _build_single_part_views(dialogues.short)
    if dialogues.long is not None:
        views = views.unionByName(_build_multipart_views(dialogues.long, template))
    views, blocks = add_non_inlined_column(
        views, transform("turns", lambda turn: _render_turn(turn, template))
    )
    rendered = transform(
        blocks, lambda block: concat(block.head, block.body, lit("\n"))
    )
    return views.select(
        "conversation.conv_id",
        "part",
        "perspective",
        *[col(name).cast("bigint") for name in ("n_turns", "n_participants", "offset")],
        array_join(rendered, "").alias("text"),
        _loss_spans(blocks).alias("loss_spans"),
    )


def _build_single_part_views(turns: DataFrame) -> DataFrame:
    dialogues = turns.groupBy("conversation").agg(collect_sorted_turns())
    dialogues, participants = add_non_inlined_column(
        dialogues, array_remove(array_distinct("turns.role"), SYSTEM)
    )
    return dialogues.select(
        "conversation",
        "turns",
        explode(participants).alias("perspective"),
        size("turns").alias("n_turns"),
        size(participants).alias("n_participants"),
        *[lit(0).cast("bigint").alias(name) for name in ("part", "offset")],
    )


def _build_multipart_views(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build one row per part and participant. Offsets are running totals of lengths, computed before rendering."""
    part_keys = ["conversation", "part"]
    view_keys = ["conversation", "perspective"]
    assistant_header_len, other_header_len = (
        length(template.head(col("role"), lit(is_assistant)))
        for is_assistant in (True, False)
    )
    base_length = F.sum(
        other_header_len + length("text") + len(template.end) + 1
    ).alias("length")
    by_speaker = turns.groupBy(*part_keys, col("role").alias("perspective"))
    speaker_lengths = materialize(
        by_speaker.agg(
            base_length, F.sum(assistant_header_len - other_header_len).alias("change")
        )
    )

    n_participants = count_distinct(nullif("perspective", lit(SYSTEM))).alias(
        "n_participants"
    )
    conv_stats = speaker_lengths.groupBy("conversation").agg(
        n_participants, (F.max("part") + 1).alias("n_parts")
    )
    participants = join_aggregate(
        speaker_lengths.filter(col("perspective") != SYSTEM)
        .select(*view_keys)
        .distinct(),
        conv_stats,
        view_keys[:1],
    )
    view_parts = participants.withColumn("part", every_shard(col("n_parts"))).drop(
        "n_parts"
    )
    part_lengths = join_exploded(
        view_parts,
        speaker_lengths.groupBy(*part_keys).agg(F.sum("length").alias("length")),
        part_keys,
    )
    part_lengths = join_exploded(
        part_lengths,
        speaker_lengths.drop("length"),
        [*part_keys, "perspective"],
        "left",
    )

    rendered_length = col("length") + zeroifnull("change")
    running_totals = materialize(
        add_running_totals(
            part_lengths, [*view_keys, "part"], {"through": rendered_length}
        )
    )
    start = col("through") - rendered_length
    with_origin = join_aggregate(
        running_totals,
        running_totals.groupBy(*view_keys).agg(F.min(start).alias("origin")),
        view_keys,
    )
    offsets = with_origin.select(
        *view_keys, "part", "n_participants", (start - col("origin")).alias("offset")
    )
    return (
        turns.groupBy(*part_keys)
        .agg(collect_sorted_turns(), F.max("n_turns").alias("n_turns"))
        .join(offsets, part_keys)
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    is_assistant = turn.role == col("perspective")
    body = concat(turn.text, lit(template.end))
    return struct(
        template.head(turn.role, is_assistant).alias("head"),
        body.alias("body"),
        is_assistant.alias("own"),
    )


def _loss_spans(blocks: Column) -> Column:
    def accumulate_spans(acc: Column, block: Column) -> Column:
        start = acc.length + length(block.head)
        end = start + length(block.body)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + 1).alias("length"),
            when(block.own, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    return aggregate(
        blocks,
        struct(col("offset").alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans
