"""Repair conversation structure: an optional system turn followed by alternating user and assistant turns.

Spark detects the faults and applies the edits. The edit search receives one character per turn, never the text.

Long conversations are repaired in segments, with the same result as repairing them whole. First, the shortest path
through each segment is computed for every pair of grammar states. These transitions form the edges of a coarser
lattice, whose shortest path, found with the same algorithm, gives each segment's start and end state.
"""

from __future__ import annotations

import hashlib
import io
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm import edit_lattice
from sparecast.llm.dialogues import SEGMENT_KEY, segment_conversations
from sparecast.llm.edit_lattice import CLOSING, INSERT, KEEP, REROLE, EditCosts, Lattice
from sparecast.llm.tasks import Batches, Columns, map_batches, map_values
from sparecast.operators.frames import alias_columns
from sparecast.session import shuffle_partitions
from sparecast.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
ROLE_NAMES = {edit_lattice.USER: "user", edit_lattice.ASSISTANT: "assistant"}

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ["gaps", *FAULTS, "illegal", "cost"]

EDIT_SCRIPT_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<place: int, role: string>>>"
)
TRANSITION_MATRIX_SCHEMA = "array<array<long>>"
ENDPOINTS_SCHEMA = "array<struct<source: int, target: int>>"
SUMMARY_BATCH_SIZE = 4096


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 512
) -> DataFrame:
    """Apply the minimum-cost edits that make every conversation match ``(system? (user assistant)+)?``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, and roles are identified
    by their first letter. Each turn is assigned the first fault that applies: blank, duplicate (same role and text as
    an earlier turn), or truncated (not ending in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted.
    Other turns are kept, reassigned to the user or assistant role, or deleted, and empty turns may be inserted.

    Returns one row per ``segment_turns`` turns of a conversation: ``conv_id``, ``segment`` (0-based), ``n_segments``,
    the repaired ``turns`` (role and text), and ``audit``, the one-letter edit codes in order. Cost ties are broken by
    the lexicographically smallest audit. ``gaps`` (missing turn numbers), the three fault counts, ``illegal`` (invalid
    role transitions) and ``cost`` are additive across segments.

    Turns are ordered by number (nulls first), then role, then text. A null role or text is treated as empty, and texts
    are never truncated. Repeated rows count as duplicates. Turns with a null ``conv_id`` form one conversation. Empty
    input returns an empty result.
    """
    filled_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    short_df, long_df = segment_conversations(
        turns_df,
        F.struct(F.col("turn").cast("long").alias("turn"), *filled_cols),
        segment_turns,
    )
    segments_df = short_df.withColumns(
        {
            "faults": _detect_faults(),
            **_count_sequence_errors(_turn_outline()),
            **_default_endpoints(),
        }
    )
    if long_df is not None:
        segments_df = segments_df.unionByName(
            long_df.join(
                _build_segment_contexts(long_df, costs, segment_turns), SEGMENT_KEY
            )
        )
    build_script = partial(_build_edit_script, costs=costs)
    script = map_values(
        turns_df.sparkSession,
        build_script,
        EDIT_SCRIPT_SCHEMA,
        _encode_lattice_pattern(_turn_outline()),
        "source",
        "target",
    )

    def apply_edit(edit: Column) -> Column:
        original = F.get("turns", edit["place"])
        role = F.coalesce(edit["role"], original["role"])
        text = F.coalesce(original["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return segments_df.withColumn("script", script).select(
        *("conversation.conv_id", "segment", "n_segments"),
        F.transform("script.turns", apply_edit).alias("turns"),
        "gaps",
        *(
            _array_sum(F.col("faults"), F.lit(fault).eqNullSafe).alias(fault)
            for fault in FAULTS
        ),
        *("illegal", "script.cost", "script.audit"),
    )


def summarise_repairs(repairs_df: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output to one row per conversation: counts, cost, audit and ``repaired_sha256``.

    The digest covers the repaired turns formatted as ``role:text`` lines. Partial SHA-256 digests cannot be merged, so
    the segments of a long conversation are hashed sequentially. Single-segment conversations' texts are not shuffled.
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    is_single_segment = F.col("n_segments") == 1
    content_cols = {
        "digest": F.when(is_single_segment, F.sha2(lines, 256)),
        "lines": F.when(~is_single_segment, lines.cast("binary")),
    }
    segments_df = repairs_df.select(
        "conv_id", "segment", *COUNT_COLUMNS, "audit", *alias_columns(content_cols)
    )
    count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    id_type = repairs_df.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {count_fields}, audit string, repaired_sha256 string"
    return map_batches(
        segments_df.repartition("conv_id").sortWithinPartitions("conv_id", "segment"),
        _summarise_batches,
        schema,
    )


def _default_endpoints() -> dict[str, Column]:
    return {"source": F.lit(edit_lattice.START), "target": F.lit(edit_lattice.END)}


def _detect_faults() -> Column:
    """Return each turn's fault, or null if it has none. Duplicates are detected within the segment only."""

    def classify_turn(turn: Column, index: Column) -> Column:
        last_char = F.right(F.rtrim(turn["text"], F.lit(WHITE_SPACE)), F.lit(1))
        is_duplicate = F.exists(
            F.slice("turns", 1, index),
            lambda other: (other["text"] == turn["text"])
            & (other["role"] == turn["role"]),
        )
        return (
            F.when(last_char == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
        )

    return F.transform("turns", classify_turn)


def _turn_outline() -> Column:
    """Return the turn number and role initial of each turn in a segment."""
    initials = F.transform("turns", lambda turn: F.substring(turn["role"], 1, 1))
    return F.arrays_zip(F.col("turns.turn").alias("turn"), initials.alias("initial"))


def _array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        values, zero, lambda acc, x: acc + F.coalesce(func(x).cast("long"), zero)
    )


def _count_sequence_errors(outline: Column) -> dict[str, Column]:
    """Count missing turn numbers and invalid role transitions between adjacent turns of an outline."""
    pairs = F.arrays_zip(
        outline.alias("one"), F.slice(outline, 2, F.size(outline)).alias("next")
    )

    def is_invalid_transition(pair: Column) -> Column:
        return ~F.concat(pair["one"]["initial"], pair["next"]["initial"]).isin(
            *VALID_ROLE_TRANSITIONS
        )

    gaps = _array_sum(
        pairs,
        lambda pair: F.greatest(
            pair["next"]["turn"] - pair["one"]["turn"] - 1, F.lit(0)
        ),
    )
    return {"gaps": gaps, "illegal": _array_sum(pairs, is_invalid_transition)}


def _encode_lattice_pattern(outline: Column) -> Column:
    """Encode a segment as an ``edit_lattice`` pattern string."""

    def encode_turn(turn: Column, fault: Column) -> Column:
        role = F.when(
            turn["initial"].isin(*edit_lattice.ROLE_STATES), turn["initial"]
        ).otherwise(edit_lattice.OTHER_ROLE)
        return (
            F.when(fault.isNull(), role)
            .when(fault == TRUNCATED, F.upper(role))
            .otherwise(edit_lattice.DOOMED)
        )

    end_marker = F.when(F.col("segment") == F.col("n_segments") - 1, CLOSING)
    return F.concat_ws("", F.zip_with(outline, "faults", encode_turn), end_marker)


def _build_segment_contexts(
    segments_df: DataFrame, costs: EditCosts, segment_turns: int
) -> DataFrame:
    """Compute each segment's faults, error counts and endpoint states in the context of its full conversation."""
    outlines_df = materialize(
        segments_df.select(
            *SEGMENT_KEY,
            "n_segments",
            _turn_outline().alias("outline"),
            _detect_faults().alias("faults"),
        )
    )
    previous_turn_df = outlines_df.selectExpr(
        "conversation", "segment + 1 AS segment", "slice(outline, -1, 1) AS last"
    )

    def mark_duplicate(fault: Column, index: Column) -> Column:
        return F.when(
            F.array_contains("repeats", index) & ~fault.eqNullSafe(BLANK), DUPLICATE
        ).otherwise(fault)

    joined_df = outlines_df.join(previous_turn_df, SEGMENT_KEY, "left").join(
        _find_cross_segment_duplicates(segments_df), SEGMENT_KEY, "left"
    )
    error_counts = _count_sequence_errors(
        F.coalesce(F.concat("last", "outline"), "outline")
    )
    annotated_df = materialize(
        joined_df.withColumns(
            {"faults": F.transform("faults", mark_duplicate), **error_counts}
        )
    )

    def compute_transitions(pattern: str) -> list[tuple[int, int, int]]:
        return Lattice.of_pattern(pattern, costs).crossings()

    transitions = map_values(
        segments_df.sparkSession,
        compute_transitions,
        TRANSITION_MATRIX_SCHEMA,
        _encode_lattice_pattern(F.col("outline")),
    )
    # These rows are small but expensive to search, so repartition to keep them from being coalesced into a few tasks.
    repartitioned_df = annotated_df.repartition(
        shuffle_partitions(segments_df.sparkSession), *SEGMENT_KEY
    )
    endpoints_df = _resolve_segment_endpoints(
        repartitioned_df.select(*SEGMENT_KEY, transitions.alias("crossings")),
        max(2, segment_turns),
    )
    return annotated_df.select(*SEGMENT_KEY, "faults", *error_counts).join(
        endpoints_df, SEGMENT_KEY
    )


def _find_cross_segment_duplicates(segments_df: DataFrame) -> DataFrame:
    """Return, per segment, the indices of turns whose role and text appear in an earlier segment.

    Texts are hashed first, so only their digests are shuffled.
    """
    exploded_df = segments_df.select(
        *SEGMENT_KEY, F.posexplode("turns").alias("place", "turn")
    )
    hashed_df = materialize(
        exploded_df.select(
            *SEGMENT_KEY, "place", "turn.role", F.sha2("turn.text", 256).alias("digest")
        )
    )
    dedup_key = ["conversation", "role", "digest"]
    first_seen_df = materialize(
        hashed_df.groupBy(*dedup_key).agg(F.min("segment").alias("first"))
    )
    duplicates_df = hashed_df.join(first_seen_df, dedup_key).where(
        F.col("segment") > F.col("first")
    )
    return duplicates_df.groupBy(*SEGMENT_KEY).agg(
        F.collect_list("place").alias("repeats")
    )


def _resolve_segment_endpoints(segments_df: DataFrame, width: int) -> DataFrame:
    """Find each segment's ``source`` and ``target`` state on its conversation's shortest path.

    Segments are searched recursively, in blocks of ``width``.
    """

    def compute_transitions(columns: list) -> list[tuple[int, int, int]]:
        return Lattice.of_crossings(columns).crossings()

    def find_endpoints(
        columns: list, source: int, target: int
    ) -> list[tuple[int, int]]:
        lattice = Lattice.of_crossings(columns)
        return list(
            pairwise(
                state
                for _, state in lattice.follow(
                    source, lattice.cheapest(source, target).audit
                )
            )
        )

    spark = segments_df.sparkSession
    columns = F.sort_array(F.collect_list(F.struct("segment", "crossings")))[
        "crossings"
    ]
    grouped = segments_df.groupBy(
        "conversation", F.expr(f"segment div {width}").alias("block")
    )
    blocks_df = materialize(
        grouped.agg(columns.alias("columns")).withColumnRenamed("block", "segment")
    )
    if blocks_df.where(F.col("segment") > 0).isEmpty():
        blocks_df = blocks_df.withColumns(_default_endpoints())
    else:
        block_transitions_df = blocks_df.select(
            *SEGMENT_KEY,
            map_values(
                spark, compute_transitions, TRANSITION_MATRIX_SCHEMA, "columns"
            ).alias("crossings"),
        )
        blocks_df = blocks_df.join(
            _resolve_segment_endpoints(block_transitions_df, width), SEGMENT_KEY
        )
    endpoints_df = blocks_df.select(
        *SEGMENT_KEY,
        F.posexplode(
            map_values(
                spark, find_endpoints, ENDPOINTS_SCHEMA, "columns", "source", "target"
            )
        ),
    )
    return endpoints_df.select(
        "conversation",
        (F.col("segment") * width + F.col("pos")).alias("segment"),
        "col.*",
    )


@lru_cache(maxsize=1024)
def _build_edit_script(
    pattern: str, source: int, target: int, costs: EditCosts
) -> tuple:
    """Return the cost, audit and repaired turns for a pattern.

    Each turn is a pair of its original index (None if inserted) and its new role (None if unchanged).
    """
    lattice = Lattice.of_pattern(pattern, costs)
    cost, audit = lattice.cheapest(source, target)
    turns = [
        (
            None if edit == INSERT else column - 1,
            None if edit == KEEP else ROLE_NAMES[state],
        )
        for edit, (column, state) in zip(audit, lattice.follow(source, audit)[1:])
        if edit in (KEEP, REROLE, INSERT)
    ]
    return cost, audit.removesuffix(CLOSING), turns


def _summarise_batches(batches: Batches) -> Iterator[Columns]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    summaries = (
        _summarise_conversation(*conversation)
        for conversation in groupby(segments, itemgetter("conv_id"))
    )
    while chunk := list(islice(summaries, SUMMARY_BATCH_SIZE)):
        yield {name: [summary[name] for summary in chunk] for name in chunk[0]}


def _summarise_conversation(conv_id: object, segments: Iterator[dict]) -> dict:
    counts = Counter()
    audit = io.StringIO()
    hasher = hashlib.sha256()
    separator = b""
    for segment in segments:
        counts.update({name: segment[name] for name in COUNT_COLUMNS})
        audit.write(segment["audit"])
        if segment["lines"]:
            hasher.update(separator + segment["lines"])
            separator = b"\n"
    digest = segment["digest"] or hasher.hexdigest()
    return {
        "conv_id": conv_id,
        **counts,
        "audit": audit.getvalue(),
        "repaired_sha256": digest,
    }
