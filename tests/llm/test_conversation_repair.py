"""Conversation repair against trying every audit, and against a plain version. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from sparecast.llm.conversation_repair import repair_conversations, summarise_repairs
from sparecast.llm.edit_lattice import END, START, EditCosts, Lattice
from tests.llm.corpus import LONG_TEXT, table, with_clashing_columns
from tests.llm.repairs import TURNS_SCHEMA, reference_summaries
from tests.tables import collect_by_key


def collect_repair_summaries(spark, rows, **options):
    repairs_df = repair_conversations(
        with_clashing_columns(table(spark, rows, TURNS_SCHEMA)), **options
    )
    return {
        conv_id: tuple(row[1:])
        for conv_id, row in collect_by_key(
            summarise_repairs(repairs_df), "conv_id"
        ).items()
    }


def make_noisy_conversations(seed, lengths):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]

    def make_row(conv_id, length):
        text = (
            f"{rng.randrange(length)}{rng.choice(['.', '.', '.', '?', '! ', '', ','])}"
        )
        turn = rng.choice([None, *range(-1, 2 * length)])
        return conv_id, turn, rng.choice(roles), rng.choice([text] * 12 + [None, " \n"])

    return [
        make_row(conv_id, length)
        for conv_id, length in lengths.items()
        for _ in range(length)
    ]


def enumerate_repairs(pattern, costs, budget, roles=""):
    """Yield (cost, audit) for every edit sequence within ``budget`` that makes ``pattern`` match the role grammar."""
    if budget < 0 or not re.fullmatch("s?(ua)*u?", roles):
        return
    if not pattern and re.fullmatch("(s?(ua)+)?", roles):
        yield 0, ""
    edits = [(costs.insert, "I", role) for role in "ua"] + [
        (costs.delete, "D", "")
    ] * bool(pattern)
    if pattern[:1] not in ("", "x"):
        penalty = costs.truncated * pattern[0].isupper()
        edits += [
            (penalty, "K", pattern[0].lower()),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
    for edit_cost, op, role in edits:
        for cost, audit in enumerate_repairs(
            pattern[op != "I" :], costs, budget - edit_cost, roles + role
        ):
            yield edit_cost + cost, op + audit


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(0, 0, 1, 1), EditCosts(2, 3, 1, 1)],
)
def test_lattice_search_finds_lexicographically_smallest_min_cost_audit(costs):
    rng = random.Random(0)
    short_patterns = [
        "".join(kinds)
        for length in range(4)
        for kinds in product("suaoUx", repeat=length)
    ]
    for pattern in short_patterns + [
        "".join(rng.choices("suauaoSUAx", k=5)) for _ in range(25)
    ]:
        cost, audit = Lattice.of_pattern(f"{pattern}$", costs).cheapest(START, END)
        assert (cost, audit[:-1]) == min(
            enumerate_repairs(pattern, costs, budget=cost)
        ), pattern


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be kind."),
        *(("user", text) for text in ("Hi!", "Hi!", "Hello.", " ")),
        ("tool", "cut of"),
    ]
    turns_df = table(
        spark,
        [(1, 2 * index, *turn) for index, turn in enumerate(messages)],
        TURNS_SCHEMA,
    )
    repair = repair_conversations(turns_df).first()
    assert repair.turns == [
        ("system", "Be kind."),
        ("user", "Hi!"),
        ("assistant", "Hello."),
    ]
    assert repair[4:] == (5, 1, 1, 1, 4, 7, "KKDRDD")

    insertion_repair = repair_conversations(
        turns_df.where("turn = 2"), EditCosts(delete=9)
    ).first()
    assert (insertion_repair.audit, insertion_repair.turns) == (
        "KI",
        [("user", "Hi!"), ("assistant", "")],
    )


def test_noisy_conversations_match_reference(spark):
    rows = make_noisy_conversations(
        0, {conv_id: 1 + conv_id % 12 for conv_id in range(400)}
    )
    assert collect_repair_summaries(spark, rows) == reference_summaries(rows)


@pytest.mark.parametrize("segment_turns", [1, 5])
def test_segmented_repair_matches_unsegmented_reference(
    spark, like_a_cluster, segment_turns
):
    rows = make_noisy_conversations(
        segment_turns, {None: 20 * segment_turns, **{n: n for n in range(1, 25)}}
    )
    rows += [(90, 0, "user", "Same.")] * 17 + [
        (91, turn, "user", f"{turn}.") for turn in range(21)
    ]
    assert collect_repair_summaries(
        spark, rows, segment_turns=segment_turns
    ) == reference_summaries(rows)


def test_segmentation_preserves_insertion_positions(spark):
    turns_df = table(
        spark, make_noisy_conversations(2, dict.fromkeys(range(30), 9)), TURNS_SCHEMA
    )
    costs = EditCosts(3, 3, 1, 1)
    unsegmented, segmented = (
        collect_by_key(
            summarise_repairs(repair_conversations(turns_df, costs, size)), "conv_id"
        )
        for size in (9, 3)
    )
    assert unsegmented == segmented and any(
        "I" in row.audit for row in unsegmented.values()
    )


def test_handles_edge_case_inputs_and_rejects_zero_insert_cost(spark):
    rows = [
        (None, None, None, None),
        (1, 0, "user", f"{LONG_TEXT}."),
        (1, 0, "assistant", "Ü 😀?\r\n"),
        (2, 7, "", ""),
    ]
    assert collect_repair_summaries(spark, rows * 2) == reference_summaries(rows * 2)
    assert collect_repair_summaries(spark, []) == {}
    with pytest.raises(ValueError, match="must not be free"):
        EditCosts(insert=0)
