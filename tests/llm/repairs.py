"""Pure-Python reference for conversation repair: dynamic programming that keeps the minimum-cost path per last role."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant")
INSERTIONS = [(), *((role,) for role in ROLES), ROLES, ROLES[::-1]]


def classify_fault(turn, prior_turns):
    text = turn[1].strip(" \t\n\v\f\r")
    return (
        "blank"
        if not text
        else (
            "duplicate"
            if turn in prior_turns
            else None if text[-1] in ".!?" else "truncated"
        )
    )


def role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def find_min_cost_repair(turns, faults):
    """Return the cost, audit string and repaired turns of the minimum-cost repair."""
    paths = [(0, "", [])]
    for turn, fault in [*zip(turns, faults), (None, None)]:
        edits, penalty = [(2, "D", [])] if turn else [(0, "", [])], 5 * (
            fault == "truncated"
        )
        if turn and fault in (None, "truncated"):
            edits += [
                (penalty, "K", [turn]),
                *((penalty + 1, "R", [(role, turn[1])]) for role in ROLES),
            ]
        candidates = (
            (
                cost + 5 * len(inserted) + edit_cost,
                audit + "I" * len(inserted) + op,
                prefix + [(role, "") for role in inserted] + emitted,
            )
            for cost, audit, prefix in paths
            for inserted in INSERTIONS
            for edit_cost, op, emitted in edits
        )
        viable = (
            path
            for path in sorted(candidates, reverse=True)
            if re.fullmatch("s?(ua)*u?", role_initials(path[2]))
        )
        paths = list({role_initials(path[2][-1:]): path for path in viable}.values())
    return min(
        path for path in paths if re.fullmatch("(s?(ua)+)?", role_initials(path[2]))
    )


def reference_summary(rows):
    """Return the fault counts, repair cost, audit string and digest for one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {row[1] for row in rows if row[0]}
    turns = [row[2:] for row in rows]
    faults = [classify_fault(turn, turns[:index]) for index, turn in enumerate(turns)]
    cost, audit, repaired = find_min_cost_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(role_initials(pair) not in ("su", "ua", "au") for pair in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def reference_summaries(rows):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return {
        conv_id: reference_summary(conv_rows)
        for conv_id, conv_rows in conversations.items()
    }
