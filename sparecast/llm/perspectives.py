"""Convert multi-party conversations into chat training examples, one per participant.

Uses only built-in Spark functions (no UDFs).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.dialogues import SEGMENT_KEY, segment_conversations
from sparecast.operators.ordering import with_exclusive_cumsum
from sparecast.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``opening``, role header, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    segment_turns: int = 512,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    ``turns_df`` must have ``conv_id``, ``turn``, ``text`` and ``speaker_col``; other columns are ignored. The output
    has ``conv_id``, ``segment``, ``perspective`` (the participant), ``offset``, ``n_turns``, ``text``, ``turn_mask``
    (true for the participant's turns), ``loss_spans`` (code point ranges of those turns' text plus the closing marker,
    end exclusive) and ``n_loss_chars``. Spans are computed from lengths, so markers inside the text cannot shift them.

    Each participant gets the full conversation, split into one row per ``segment_turns`` turns to bound task memory.
    Concatenate texts, masks and spans in ``segment`` order to reassemble it. Spans are relative to the start of the
    conversation, and ``offset`` is the position where the row's text begins. A turn is never split or truncated.

    System turns keep their role and a null speaker is rendered as an unnamed user; neither gets a perspective. Null
    text is treated as empty. Turns are ordered by ``turn`` (nulls last), then speaker, then text; duplicates are kept.
    Turns with a null ``conv_id`` form a single conversation. Empty input produces empty output.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    unsplit_df, segments_df = segment_conversations(turns_df, turn, segment_turns)
    perspectives_df = unsplit_df.select(
        "*", _explode_participants(template), F.lit(0).cast("long").alias("offset")
    )
    if segments_df is not None:
        perspectives_df = perspectives_df.unionByName(
            segments_df.join(
                _compute_segment_offsets(segments_df, template), SEGMENT_KEY
            )
        )
    return _render_segments(perspectives_df, template)


def _explode_participants(template: ChatTemplate) -> Column:
    speakers = F.array_compact(F.array_distinct("turns.speaker"))
    return F.explode(F.array_remove(speakers, template.system_speaker)).alias(
        "perspective"
    )


def _compute_segment_offsets(
    segments_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute each segment's start offset per participant, including those with no turns in that segment."""
    partition_cols = ["conversation", "perspective"]
    participants_df = segments_df.select(
        "conversation", _explode_participants(template)
    ).distinct()
    length = F.length(F.array_join(_render_turns(template), "")).alias("length")
    lengths_df = materialize(
        segments_df.join(materialize(participants_df), "conversation").select(
            *partition_cols, "segment", length
        )
    )
    return with_exclusive_cumsum(
        lengths_df, partition_cols, "segment", "length", "offset"
    ).drop("length")


def _is_assistant_turn(turn: Column) -> Column:
    return turn["speaker"].eqNullSafe(F.col("perspective"))


def _render_turns(template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        user_header = F.concat(
            F.lit("user name="), F.regexp_replace(turn["speaker"], r"[ \t-\r]", "_")
        )
        header = F.when(_is_assistant_turn(turn), "assistant").when(
            turn["speaker"] == template.system_speaker, "system"
        )
        header = F.coalesce(header, user_header, F.lit("user"))
        return F.concat(
            F.lit(template.opening),
            header,
            F.lit("\n"),
            turn["text"],
            F.lit(template.closing + "\n"),
        )

    return F.transform("turns", render_turn)


def _render_segments(perspectives_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def append_end_offset(acc: Column, rendered_turn: Column) -> Column:
        return F.array_append(
            acc,
            F.coalesce(F.try_element_at(acc, F.lit(-1)), "offset")
            + F.length(rendered_turn),
        )

    def build_loss_span(turn: Column, end: Column) -> Column:
        start = end - 1 - len(template.closing) - F.length(turn["text"])
        return F.when(
            _is_assistant_turn(turn),
            F.struct(start.alias("start"), (end - 1).alias("end")),
        )

    end_offsets = F.aggregate(
        "pieces", F.array().cast("array<long>"), append_end_offset
    )
    rendered_df = perspectives_df.withColumn("pieces", _render_turns(template))
    with_spans_df = rendered_df.withColumn(
        "loss_spans", F.array_compact(F.zip_with("turns", end_offsets, build_loss_span))
    )
    n_loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return with_spans_df.select(
        *("conversation.conv_id", "segment", "perspective", "offset"),
        F.size("turns").alias("n_turns"),
        F.array_join("pieces", "").alias("text"),
        F.transform("turns", _is_assistant_turn).alias("turn_mask"),
        "loss_spans",
        n_loss_chars.alias("n_loss_chars"),
    )
