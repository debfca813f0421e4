"""Weighted CYK parsing of a conversation's roles with an error-correcting grammar (Aho and Peterson, 1972).

The grammar is in Chomsky normal form. A nonterminal represents the turns that take a dialogue from one state to
another. Its binary rules split at an intermediate state, and its terminal rules keep, rerole or delete one turn.
A chart cell maps each nonterminal to the minimum ``(cost, edit_script)`` that derives a span, with one letter per
edit. The insertion closure allows turns to be inserted before any terminal, including the final end marker.

No edit script of a span is a prefix of another from the same state, so the minimal script of a longer span is a
concatenation of minimal scripts. Derivations are also associative, so the full chart is only built for a few turns
and each longer span needs just one split. This makes parsing linear, and lets separate tasks parse the parts of
one conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa

# A turn's terminal is the first letter of its role (uppercase if its text is truncated), or one of these symbols.
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"
ROLES = {"u": "user", "a": "assistant"}

_START, _INSTRUCTED, _ASKED, _ANSWERED, _ENDED = _STAGES = range(5)
# A well-formed dialogue is empty, or an optional system turn followed by user/assistant turn pairs.
_TRANSITIONS = {
    (_START, "s"): _INSTRUCTED,
    (_START, "u"): _ASKED,
    (_INSTRUCTED, "u"): _ASKED,
    (_ASKED, "a"): _ANSWERED,
    (_ANSWERED, "u"): _ASKED,
    (_START, END): _ENDED,
    (_ANSWERED, END): _ENDED,
}
_NONTERMINALS = [
    *((src, dst) for src in _STAGES[:-1] for dst in _STAGES[src:]),
    (_ANSWERED, _ASKED),
]
_NONTERMINAL_IDS = {states: index for index, states in enumerate(_NONTERMINALS)}
_BINARY_RULES = [
    (
        _NONTERMINAL_IDS[left[0], right[1]],
        _NONTERMINAL_IDS[left],
        _NONTERMINAL_IDS[right],
    )
    for left, right in product(_NONTERMINALS, repeat=2)
    if left[1] == right[0]
]
START_SYMBOL = _NONTERMINAL_IDS[_START, _ENDED]

OUTLINE_SCHEMA = "array<struct<goal: int, cost: bigint, subgoals: array<int>>>"
REPAIR_SCHEMA = (
    "cost bigint, audit string, steps array<struct<source: int, role: string>>"
)
_OUTLINE_ARROW_TYPE = pa.list_(
    pa.struct(
        {"goal": pa.int32(), "cost": pa.int64(), "subgoals": pa.list_(pa.int32())}
    )
)
_STEP_ARROW_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_REPAIR_ARROW_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_ARROW_TYPE)}
)
_CELL_CACHE_SIZE = 20_000

ChartCell = dict[int, tuple[int, str]]


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for each truncated turn that is not deleted. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Parser:
    """Memoizing CYK parser. A cell depends only on its span's terminals, so a task's conversations share one chart."""

    def __init__(self, costs: EditCosts, chart_turns: int = 8) -> None:
        self._costs = costs
        self._chart_turns = chart_turns
        self._chart: dict[str, ChartCell] = {}
        insertions = {
            _NONTERMINAL_IDS[src, dst]: (costs.insert, "I")
            for (src, role), dst in _TRANSITIONS.items()
            if role in ROLES
        }
        while (
            expanded := _apply_binary_rules([(insertions, insertions)], insertions)
        ) != insertions:
            insertions = expanded
        self._inserted = insertions

    def parse(self, terminals: str) -> ChartCell:
        """Return the chart cell covering all of ``terminals``."""
        starts = range(0, len(terminals), self._chart_turns)
        return _merge_cells(
            [
                self._fill_chart(terminals[start : start + self._chart_turns])
                for start in starts
            ]
        )

    def _fill_chart(self, terminals: str) -> ChartCell:
        chart = self._chart
        if terminals in chart:
            return chart[terminals]
        if len(chart) > _CELL_CACHE_SIZE:
            chart.clear()
        for length in range(1, len(terminals) + 1):
            for start in range(len(terminals) - length + 1):
                if (span := terminals[start : start + length]) not in chart:
                    splits = [
                        (chart[span[:split]], chart[span[split:]])
                        for split in range(1, length)
                    ]
                    chart[span] = (
                        _apply_binary_rules(splits, {})
                        if splits
                        else self._terminal_cell(span)
                    )
        return chart[terminals]

    def _terminal_cell(self, terminal: str) -> ChartCell:
        penalty = self._costs.truncated * terminal.isupper()
        cell = {
            _NONTERMINAL_IDS[state, state]: (self._costs.delete, "D")
            for state in _STAGES[:-1]
            if terminal != END
        }
        for (src, role), dst in _TRANSITIONS.items():
            if role == terminal.lower():
                cell[_NONTERMINAL_IDS[src, dst]] = (
                    penalty,
                    "" if terminal == END else "K",
                )
            elif role in ROLES and terminal not in (UNUSABLE, END):
                cell[_NONTERMINAL_IDS[src, dst]] = (penalty + self._costs.rerole, "R")
        return _apply_binary_rules([(self._inserted, cell)], cell)


def repairs(
    costs: EditCosts, batches: Iterator[tuple[pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    """Yield the minimum-cost derivation of each span from its goal nonterminal, with one step per output turn.

    Each step has the ``source`` turn index (null if inserted) and the new ``role`` (null if kept).
    """
    parser = Parser(costs)
    for spans, goals in batches:
        results = []
        for terminals, goal in zip(spans.to_pylist(), goals.to_pylist()):
            cost, edit_script = parser.parse(terminals)[goal]
            results.append(
                (
                    cost,
                    edit_script,
                    list(
                        _decode_edit_script(
                            terminals, edit_script, _NONTERMINALS[goal][0]
                        )
                    ),
                )
            )
        yield pa.array(results, _REPAIR_ARROW_TYPE)


def outlines(costs: EditCosts, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each span's outline, the cell summary needed for merging: its goals and costs, sorted by edit script."""
    parser = Parser(costs)
    for spans in batches:
        cells = map(parser.parse, spans.to_pylist())
        yield pa.array(
            [
                [(goal, cost, None) for _, goal, cost in _sort_by_edit_script(cell)]
                for cell in cells
            ],
            _OUTLINE_ARROW_TYPE,
        )


def joined_outlines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Merge the outlines of each group of adjacent spans, recording the ``subgoals`` each goal assigns to those spans."""
    for span_groups in batches:
        yield pa.array(
            [list(_merge_outlines(group.as_py())) for group in span_groups],
            _OUTLINE_ARROW_TYPE,
        )


def _merge_outlines(spans: list[dict]) -> Iterator[tuple[int, int, list[int]]]:
    # Represent each edit script by a single character that encodes its rank.
    ranked = (enumerate(zip(span["goal"], span["cost"])) for span in spans)
    cells = [
        {goal: (cost, chr(rank)) for rank, (goal, cost) in entries}
        for entries in ranked
    ]
    for ranks, goal, cost in _sort_by_edit_script(_merge_cells(cells)):
        yield goal, cost, [span["goal"][ord(rank)] for span, rank in zip(spans, ranks)]


def _sort_by_edit_script(cell: ChartCell) -> list[tuple[str, int, int]]:
    return sorted(
        (edit_script, goal, cost) for goal, (cost, edit_script) in cell.items()
    )


def _apply_binary_rules(
    splits: Iterable[tuple[ChartCell, ChartCell]], initial_cell: ChartCell
) -> ChartCell:
    """Apply every binary rule at every split, keeping each nonterminal's minimum entry, starting from ``initial_cell``."""
    cell = dict(initial_cell)
    for left, right in splits:
        for parent, left_symbol, right_symbol in _BINARY_RULES:
            if left_symbol in left and right_symbol in right:
                entry = (
                    left[left_symbol][0] + right[right_symbol][0],
                    left[left_symbol][1] + right[right_symbol][1],
                )
                if parent not in cell or entry < cell[parent]:
                    cell[parent] = entry
    return cell


def _merge_cells(cells: list[ChartCell]) -> ChartCell:
    """Merge the cells of adjacent spans into one by pairwise tree reduction."""
    while len(cells) > 1:
        unpaired = cells[len(cells) // 2 * 2 :]
        cells = [
            _apply_binary_rules([pair], {}) for pair in zip(cells[::2], cells[1::2])
        ] + unpaired
    return cells[0]


def _decode_edit_script(
    terminals: str, edit_script: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    sources = iter(range(len(terminals)))
    for edit in edit_script:
        source = None if edit == "I" else next(sources)
        if edit != "D":
            expected_role = "a" if state == _ASKED else "u"
            state = _TRANSITIONS[
                state, terminals[source].lower() if edit == "K" else expected_role
            ]
            yield source, None if edit == "K" else ROLES[expected_role]
