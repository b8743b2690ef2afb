"""Span utilities shared by the PII and secret scanners. Offsets are in code points, and the end is exclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import to_strings


class Span(Protocol):
    kind: str
    start: int
    end: int


def find_matching_texts(texts: pa.Array, pattern: str) -> dict[int, str]:
    """Return the texts that contain a match for ``pattern``, keyed by row index.

    Arrow's regex matcher runs in linear time and filters out the other texts before they reach Python.
    """
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    )
    return dict(zip(row_indices.tolist(), to_strings(texts.take(row_indices))))


def build_coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    """Return a per-character mask that is 1 wherever a span covers the text."""
    mask = bytearray(len(text))
    for span in spans:
        mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return mask


def redact_spans(
    texts: pa.Array, findings: Sequence[Sequence[Span]]
) -> list[str | None]:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag."""
    results = []
    for text, is_null, spans in zip(
        to_strings(texts), texts.is_null().to_pylist(), findings
    ):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        results.append(None if is_null else "".join([*parts, text[cursor:]]))
    return results


def summarise_spans(
    findings: DataFrame, kinds: Sequence[str], base_kinds: Sequence[str]
) -> DataFrame:
    """Flatten a ``spans`` column into a report for comparing scans, without exposing the matched text.

    The report has the base span count per kind, the SHA-256 of the serialized base spans, and all spans serialized as
    comma-separated ``kind:start:end`` entries, sorted by start and then in the order of ``kinds``.
    """

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            rank = F.array_position(F.lit(list(kinds)), span["kind"])
            label = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(span["start"], rank, span["end"], label.alias("label"))

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return findings.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        F.sha2(serialize_spans(F.col("base")), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
