"""Repair malformed conversations with minimum-cost edits so chat templates accept them, and report the faults found.

A conversation is well formed if it is empty, or an optional system turn followed by user/assistant turn pairs.
Spark detects faults and rebuilds the turns. The parser, :mod:`routegraph.llm.kernels.cyk`, gets one terminal per turn.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    inline,
    left,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from routegraph.core.scratch import materialize
from routegraph.core.skew import join_aggregate
from routegraph.llm.columns import apply_arrow_udf, with_struct_fields
from routegraph.llm.dialogues import PART_BYTES, split_by_size, collect_sorted_turns
from routegraph.llm.kernels import cyk
from routegraph.llm.kernels.cyk import EditCosts

FAULTS = ("blank", "duplicate", "truncated")
# Maximum number of parsed spans of a long conversation to merge at once in a task.
SPANS_PER_JOIN = 1024

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_LEGAL_PAIRS = ("su", "ua", "au")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair the conversations in ``conv_id, turn, role, text`` rows. Roles are identified by their first letter.

    Returns ``conv_id, part, is_whole``, the repaired ``turns`` as ``role, text``, and these diagnostics:

    - ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns.
    - A turn is ``blank`` if it has only whitespace, else ``duplicate`` if its role and text appeared earlier, else
      ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted.
    - ``audit`` is the edit script, with one letter per edit: Keep, Rerole to user or assistant, Delete, or Insert an
      empty turn. Among scripts of minimum ``cost``, the lexicographically smallest is chosen.

    A conversation larger than ``part_bytes`` is still repaired as a whole, but is returned in several rows: sum their
    counts, and concatenate their audits and turns in ``part`` order. A single turn is never split.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by role, then text.
    A repeated row is a duplicate turn. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input gives empty output.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError(
            "Every edit must cost something, and a truncated turn cannot be cheaper than a whole one."
        )
    dialogues = split_by_size(
        turns, coalesce("role", lit("")), coalesce("text", lit("")), part_bytes
    )
    repaired = _repair_parts(_build_single_parts(dialogues.short), costs)
    if dialogues.long is None:
        return repaired
    parts = materialize(_build_split_parts(dialogues.long))
    outline = apply_arrow_udf(
        partial(cyk.outlines, costs), cyk.OUTLINE_SCHEMA, "terminals"
    ).alias("outline")
    goals = _assign_span_nonterminals(
        parts.select("conversation", "part", outline), dialogues.n_parts
    )
    previous_turns = parts.select(
        "conversation", col("end").alias("start"), col("last").alias("previous")
    )
    parts_with_goals = parts.join(goals, ["conversation", "part"]).join(
        previous_turns, ["conversation", "start"], "left"
    )
    return repaired.union(_repair_parts(parts_with_goals, costs))


def _build_single_parts(turns: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    flagged = turns.repartition("conversation").withColumn(
        "repeated", row_number().over(duplicate_window) > 1
    )
    grouped = flagged.groupBy("conversation").agg(
        collect_sorted_turns("repeated", _detect_turn_fault())
    )
    return grouped.select(
        "*",
        lit(0).cast("bigint").alias("part"),
        lit(True).alias("is_whole"),
        _terminals(lit(True)),
        lit(cyk.START_SYMBOL).alias("goal"),
        lit(None).cast("struct<turn: bigint, initial: string>").alias("previous"),
    )


def _build_split_parts(turns: DataFrame) -> DataFrame:
    turns = turns.withColumn("digest", sha2("text", 256))
    dedup_keys = ["conversation", "role", "digest"]
    with_first_position = join_aggregate(
        turns,
        turns.groupBy(*dedup_keys).agg(F.min("position").alias("first")),
        dedup_keys,
    )
    grouped = (
        with_first_position.withColumn("repeated", col("position") > col("first"))
        .groupBy("conversation", "part", "n_turns")
        .agg(
            collect_sorted_turns("repeated", _detect_turn_fault()),
            F.min("position").alias("start"),
        )
        .withColumn("end", col("start") + size("turns"))
    )
    return grouped.select(
        "*",
        (size("turns") == col("n_turns")).alias("is_whole"),
        _terminals(col("end") == col("n_turns")),
        _turn_header(element_at("turns", -1)).alias("last"),
    )


def _assign_span_nonterminals(spans: DataFrame, n_spans: int) -> DataFrame:
    """Return ``conversation, part, goal``, where ``goal`` is the span's nonterminal in the minimum-cost parse.

    Spans are merged bottom-up until one covers the conversation, then the chosen nonterminals propagate top-down.
    """
    if n_spans == 1:
        return spans.select("conversation", "part", lit(cyk.START_SYMBOL).alias("goal"))
    span = struct(
        "part", *[col("outline")[name].alias(name) for name in ("goal", "cost")]
    )
    sorted_spans = sort_array(collect_list(span)).alias("spans")
    span_groups = spans.groupBy(
        "conversation", floor(col("part") / SPANS_PER_JOIN).alias("part")
    ).agg(sorted_spans)
    outline = apply_arrow_udf(cyk.joined_outlines, cyk.OUTLINE_SCHEMA, "spans").alias(
        "outline"
    )
    parents = materialize(
        span_groups.select(
            "conversation", "part", col("spans.part").alias("members"), outline
        )
    )
    assigned = parents.join(
        _assign_span_nonterminals(parents, -(-n_spans // SPANS_PER_JOIN)),
        ["conversation", "part"],
    )
    subgoals = F.filter("outline", lambda entry: entry.goal == col("goal"))[0].subgoals
    return assigned.select(
        "conversation", inline(arrays_zip("members", subgoals)).alias("part", "goal")
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def rebuild_turn(step: Column) -> Column:
        source = get("turns", step.source)
        role = coalesce(step.role, source.role)
        text = coalesce(source.text, lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def check_transition(turn: Column, index: Column) -> Column:
        prev = when(index > 0, _turn_header(get("turns", index - 1))).otherwise(
            col("previous")
        )
        curr = _turn_header(turn)
        return struct(
            greatest(curr.turn - prev.turn - 1, lit(0)).alias("gaps"),
            zeroifnull(
                (~concat(prev.initial, curr.initial).isin(*_LEGAL_PAIRS)).cast("bigint")
            ).alias("illegal"),
        )

    def sum_pair_field(name: str) -> Column:
        return aggregate(
            "pairs", lit(0).cast("bigint"), lambda acc, pair: acc + pair[name]
        ).alias(name)

    def count_faults(name: str) -> Column:
        return (
            size(F.filter("turns.fault", lambda fault: fault == name))
            .cast("bigint")
            .alias(name)
        )

    parsed = with_struct_fields(
        parts,
        apply_arrow_udf(
            partial(cyk.repairs, costs), cyk.REPAIR_SCHEMA, "terminals", "goal"
        ),
    )
    return parsed.withColumn("pairs", transform("turns", check_transition)).select(
        "conversation.conv_id",
        "part",
        "is_whole",
        sum_pair_field("gaps"),
        *map(count_faults, FAULTS),
        sum_pair_field("illegal"),
        "cost",
        "audit",
        transform("steps", rebuild_turn).alias("turns"),
    )


def _detect_turn_fault() -> Column:
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    blank, duplicate, truncated = FAULTS
    unusable = when(last_char == "", blank).when(col("repeated"), duplicate)
    return unusable.when(~last_char.isin(*_SENTENCE_ENDS), truncated).alias("fault")


def _turn_header(turn: Column) -> Column:
    return struct(
        turn.turn.cast("bigint").alias("turn"), left(turn.role, lit(1)).alias("initial")
    )


def _terminals(is_last: Column) -> Column:
    def to_terminal(turn: Column) -> Column:
        initial = left(turn.role, lit(1))
        symbol = when(initial.isin("s", *cyk.ROLES), initial).otherwise(cyk.OTHER_ROLE)
        usable = when(turn.fault.isNull(), symbol).when(
            turn.fault == "truncated", upper(symbol)
        )
        return usable.otherwise(cyk.UNUSABLE)

    return concat_ws("", transform("turns", to_terminal), when(is_last, cyk.END)).alias(
        "terminals"
    )
