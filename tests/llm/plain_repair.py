"""Pure-Python reference for conversation repair, using brute force or dynamic programming instead of a grammar."""

import itertools
import re

WELL_FORMED = re.compile("(s?(ua)+)?")
ROLES = ("user", "assistant")
# Maps a sequence of role initials to the shortest sequence that reaches the same dialogue state.
_CANONICAL_STATES = {"": "", "s": "s", "u": "u", "su": "u", "ua": "ua", "uau": "u"}
_INSERTIONS = [(), *[(role,) for role in ROLES], *itertools.permutations(ROLES)]


def find_violations(turns):
    """Yield the first violation for each ``(role, text)`` turn, or None if it has none."""
    seen = set()
    for turn in turns:
        last_char = turn[1].rstrip(" \t\n\x0b\x0c\r")[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if turn in seen
                else None if last_char in ".!?" else "truncated"
            )
        )
        seen.add(turn)


def candidate_edits(turn, violation):
    """Yield ``(cost, audit, turns)`` for each allowed edit of a turn."""
    yield 3, "D", ()
    if violation in (None, "truncated"):
        yield int(bool(violation)), "K", (turn,)
        yield from ((2 + bool(violation), "R", ((role, turn[1]),)) for role in ROLES)


def choices(turns):
    """Return the candidate edits at each position: before, at and after every turn."""
    insertions = [
        (2 * len(roles), "I" * len(roles), tuple((role, "") for role in roles))
        for roles in _INSERTIONS
    ]
    turn_edits = [
        list(candidate_edits(*pair)) for pair in zip(turns, find_violations(turns))
    ]
    return [
        insertions,
        *(options for edits in turn_edits for options in (edits, insertions)),
    ]


def repair_brute_force(turns):
    plans = (zip(*plan) for plan in itertools.product(*choices(turns)))
    repairs = (
        (sum(costs), "".join(audits), sum(edited_turns, ()))
        for costs, audits, edited_turns in plans
    )
    return min(
        repair
        for repair in repairs
        if WELL_FORMED.fullmatch("".join(role[:1] or "?" for role, _ in repair[2]))
    )


def repair_dynamic_programming(turns):
    """Return the minimum-cost repair by solving successively longer suffixes from each dialogue state."""
    best = {"": (0, "", ()), "ua": (0, "", ())}
    for options in reversed(choices(turns)):
        suffix_best, best = best, {}
        for state, (cost, audit, edited_turns) in itertools.product(
            set(_CANONICAL_STATES.values()), options
        ):
            next_state = state
            for role, _ in edited_turns:
                next_state = _CANONICAL_STATES.get(f"{next_state}{role[:1] or '?'}")
            if next_state in suffix_best:
                candidate = (
                    cost + suffix_best[next_state][0],
                    audit + suffix_best[next_state][1],
                    edited_turns + suffix_best[next_state][2],
                )
                best[state] = min(best.get(state, candidate), candidate)
    return best[""]


def build_repair_reports(rows):
    """Yield one repair report per conversation from ``conv_id, turn, role, text`` rows.

    Each report is ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns)``.
    """
    for conv_id in {row[0] for row in rows}:
        conv_rows = sorted(
            (n is not None, n, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        turn_numbers, turns = {row[1] for row in conv_rows if row[0]}, [
            row[2:] for row in conv_rows
        ]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            list(find_violations(turns)).count, ("blank", "duplicate", "truncated")
        )
        illegal_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in itertools.pairwise(turns)
        )
        yield conv_id, gaps, *violation_counts, illegal_transitions, *repair_dynamic_programming(
            turns
        )
