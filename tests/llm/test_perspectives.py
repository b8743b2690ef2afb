"""Rendering dialogues from every side. All turns are made up for the tests."""

from __future__ import annotations

from sparecast.llm.perspectives import ChatTemplate, rotate_perspectives
from tests.llm.corpus import LONG_TEXT, table, with_clashing_columns
from tests.plans import physical_plan
from tests.tables import collect_by_key

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[", "]")


def collect_perspectives(spark, rows, **options):
    turns_df = with_clashing_columns(table(spark, rows, TURNS_SCHEMA))
    return collect_by_key(
        rotate_perspectives(turns_df, template=BRACKET_TEMPLATE, **options),
        "conv_id",
        "segment",
        "perspective",
    )


def get_loss_span_texts(row):
    return [
        row.text[span.start - row.offset : span.end - row.offset]
        for span in row.loss_spans
    ]


def test_each_speaker_is_rendered_as_assistant_once(spark):
    turns = [
        ("system", "Be brief."),
        ("Ana Li", "Hi 😀"),
        ("bo", "Yo]\n[x"),
        ("cy", "Hm"),
        ("Ana Li", "Bye"),
    ]
    rendered = collect_perspectives(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    )
    assert set(rendered) == {(1, 0, "Ana Li"), (1, 0, "bo"), (1, 0, "cy")}
    assert rendered[1, 0, "cy"].text == (
        "[system\nBe brief.]\n[user name=Ana_Li\nHi 😀]\n[user name=bo\nYo]\n[x]\n"
        "[assistant\nHm]\n[user name=Ana_Li\nBye]\n"
    )
    ana_row = rendered[1, 0, "Ana Li"]
    assert (ana_row.turn_mask, get_loss_span_texts(ana_row), ana_row.n_loss_chars) == (
        [False, True, False, False, True],
        ["Hi 😀]", "Bye]"],
        9,
    )
    assert get_loss_span_texts(rendered[1, 0, "bo"]) == ["Yo]\n[x]"]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 1, "a", "y"),
        (None, 1, "a", "y"),
        (None, 1, "a", None),
    ]
    rendered = collect_perspectives(
        spark,
        [
            *rows,
            (None, 0, None, "?"),
            (2, 0, "system", "alone"),
            (3, 0, "a", LONG_TEXT),
        ],
    )
    assert set(rendered) == {(None, 0, "a"), (3, 0, "a")}
    assert rendered[None, 0, "a"].text.startswith("[user\n?]\n")
    assert get_loss_span_texts(rendered[None, 0, "a"]) == ["]", "y]", "y]", "last]"]
    assert get_loss_span_texts(rendered[3, 0, "a"]) == [f"{LONG_TEXT}]"]
    assert collect_perspectives(spark, []) == {}


def test_long_conversations_are_segmented_without_dropping_turns(spark, like_a_cluster):
    rows = (
        [(None, 3 * n, "ab"[n % 2], str(n)) for n in range(95)]
        + [(1, 0, "a", "same")] * 25
        + [(2, 0, "a", "short")]
    )
    rendered = collect_perspectives(spark, rows, segment_turns=10)
    assert [
        text for n in range(10) for text in get_loss_span_texts(rendered[None, n, "b"])
    ] == [f"{n}]" for n in range(1, 95, 2)]
    assert [rendered[1, n, "a"].n_turns for n in range(3)] == [10, 10, 5]
    assert len(rendered) == 20 + 3 + 1


def reference_render(turns, perspective):
    text, spans = "", []
    for speaker, content in turns:
        header = {perspective: "assistant", "system": "system"}.get(
            speaker, f"user name={speaker}"
        )
        text += f"[{header}\n"
        spans += [(len(text), len(text) + len(content) + 1)] * (speaker == perspective)
        text += f"{content}]\n"
    return list(text), [speaker == perspective for speaker, _ in turns], spans


def test_long_dialogues_are_fully_rendered_for_every_speaker(spark, like_a_cluster):
    def make_dialogue(n_turns):
        middle_turns = [(("ana", "bo😀")[n % 2], f"é{n}") for n in range(n_turns - 3)]
        return [
            ("system", "Rules."),
            ("early", "Bye."),
            *middle_turns,
            ("late", "Hello?"),
        ]

    rendered = collect_perspectives(
        spark,
        [
            (n_turns, n, *turn)
            for n_turns in (513, 5000)
            for n, turn in enumerate(make_dialogue(n_turns))
        ],
    )
    assert len(rendered) == 4 * (2 + 10)
    for n_turns, _, perspective in (key for key in rendered if key[1] == 0):
        rows = [
            rendered[n_turns, segment, perspective]
            for segment in range(-(-n_turns // 512))
        ]
        concatenated = tuple(
            [item for row in rows for item in row[name]]
            for name in ("text", "turn_mask", "loss_spans")
        )
        assert concatenated == reference_render(make_dialogue(n_turns), perspective)


def test_plan_has_no_python_udfs_and_one_shuffle(spark):
    plan = physical_plan(
        rotate_perspectives(table(spark, [(1, 0, "a", "x")], TURNS_SCHEMA))
    )
    assert (
        not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
        and plan.count("Exchange") == 1
    )
