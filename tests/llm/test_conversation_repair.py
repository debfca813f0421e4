"""Test that repairs have minimum edit cost for conversations of any length. All turns are synthetic."""

import itertools
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, translate

from routegraph.llm import conversation_repair, queries
from routegraph.llm.conversation_repair import EditCosts, repair_conversations
from routegraph.llm.kernels import cyk
from tests.llm import plain_repair
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, make_turns_df


def collect_conversations(repaired_df):
    """Reassemble the output parts and yield one tuple per conversation."""
    parts_by_conv = defaultdict(list)
    for row in repaired_df.orderBy("part").collect():
        parts_by_conv[row.conv_id].append(row[3:])
    for conv_id, parts in parts_by_conv.items():
        *counts, audits, turns = zip(*parts)
        yield conv_id, *map(sum, counts), "".join(audits), tuple(
            tuple(turn) for part_turns in turns for turn in part_turns
        )


def assert_repaired(repaired_df, rows):
    assert set(collect_conversations(repaired_df)) == set(
        plain_repair.build_repair_reports(rows)
    )


def random_turns(seed, conv_ids, n_rows):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "agent", "User", "", None]
    endings = [".", "!", "? \n"] * 3 + ["", " "]
    texts = [f"line {i}{rng.choice(endings)}" for i in range(n_rows)] + EDGE_CASE_TEXTS
    return [
        (rng.choice(conv_ids), rng.randrange(n_rows), *map(rng.choice, (roles, texts)))
        for _ in range(n_rows)
    ]


def test_parser_finds_minimum_cost_repair():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    for terminals in map(
        "".join,
        itertools.chain(*(itertools.product("sSuaAox", repeat=n) for n in range(3))),
    ):
        texts = [
            f"{n}{'.' * terminal.islower()}" * (terminal != "x")
            for n, terminal in enumerate(terminals)
        ]
        turns = list(zip(map(roles.get, terminals.lower()), texts))
        expected = plain_repair.repair_brute_force(turns)
        assert expected == plain_repair.repair_dynamic_programming(turns)
        assert (
            expected[:2]
            == cyk.Parser(EditCosts()).parse(terminals + cyk.END)[cyk.START_SYMBOL]
        )


@settings(deadline=None)
@given(
    st.text("sSuuUaaAoOx", max_size=24), st.builds(EditCosts, *[st.integers(1, 5)] * 4)
)
def test_single_split_per_long_span_matches_full_chart_parse(terminals, costs):
    full_chart, medium_chart, minimal_chart = (
        cyk.Parser(costs, chart_turns).parse(terminals + cyk.END)
        for chart_turns in (25, 8, 1)
    )
    assert full_chart == medium_chart == minimal_chart


def test_each_edit_type_matches_hand_computed_result(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 1, "user", "Hi?"),
        (1, 4, "user", "Hello"),
    ]
    rows += [
        (2, 0, "assistant", "Yes."),
        (3, 0, "system", "Alone."),
        (4, 0, "user", " "),
    ]
    assert sorted(
        collect_conversations(repair_conversations(make_turns_df(spark, rows)))
    ) == [
        (
            1,
            2,
            0,
            1,
            1,
            2,
            6,
            "KKDR",
            (("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello")),
        ),
        (2, 0, 0, 0, 0, 0, 2, "IK", (("user", ""), ("assistant", "Yes."))),
        (3, 0, 0, 0, 0, 0, 3, "D", ()),
        (4, 0, 1, 0, 0, 0, 3, "D", ()),
    ]
    high_delete_cost_df = repair_conversations(
        make_turns_df(spark, rows), EditCosts(delete=9)
    )
    assert high_delete_cost_df.filter("conv_id = 3").first().audit == min(
        "KII", "RI", "IR"
    )


def test_repairs_corpus_conversations_with_one_shuffle(spark, data_dirs):
    turns_df = queries.read_corpus(spark, data_dirs["medium"], "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    repaired_df = repair_conversations(turns_df)
    assert get_physical_plan(repaired_df).count("Exchange") == 1
    assert_repaired(repaired_df, turns_df.collect())


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_skewed_conversation_is_repaired_optimally_across_parts(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(conversation_repair, "SPANS_PER_JOIN", 7)
    rows = random_turns(1, [0] * 100 + list(range(200)), 2400)
    repaired_df = repair_conversations(
        make_turns_df(spark, rows), part_bytes=part_bytes
    )
    assert_repaired(repaired_df, rows)
    assert (
        repaired_df.agg(F.max(length(translate("audit", "I", "")))).first()[0]
        <= part_bytes // 64 + 1
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 1])
def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(
    spark, part_bytes
):
    rows = [
        (None, None, None, None),
        (None, None, "user", "a."),
        (None, 3, None, "b."),
        (None, -2, "user", "a."),
    ]
    rows += [
        (1, None, "assistant", "b."),
        (1, None, "user", "a."),
        *[(2, 5, "user", "same.")] * 40,
    ]
    rows += [
        (3, 0, "user", "long " * 400_000 + "?"),
        (3, 1, "assistant", "." + " " * 100_000),
    ]
    turns_df = make_turns_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("part", "cost", "turns", "row")}
    )
    assert_repaired(repair_conversations(turns_df, part_bytes=part_bytes), rows)


def test_handles_empty_input_and_rejects_zero_edit_cost(spark):
    assert repair_conversations(make_turns_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="must cost something"):
        repair_conversations(make_turns_df(spark, []), EditCosts(insert=0))
