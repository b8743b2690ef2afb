"""Quality filtering with two hard rules followed by boosted trees over per-document statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    segment_sums,
    to_binary,
)
from sparecast.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from sparecast.llm.tasks import (
    Columns,
    compute_text_columns,
    filter_texts,
    select_id_and_text,
)
from sparecast.llm.words import Words, hash_values
from sparecast.operators.sketches import sample_groups
from sparecast.sources.scratch import materialize

# Maps each character count statistic to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
    "n_stops": b".?",
}
STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *(
        "n_lines",
        "n_distinct_words",
        "n_short_words",
        "n_capitals",
        "n_digits",
        "n_exclamations",
        "n_stops",
    ),
)
SHORT_WORD_BYTES = 3

# Model features other than length, as (numerator, denominator, monotonic constraint). 0 means unconstrained.
RATIO_FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_short_words", "n_words", 0),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_stops", "n_words", 0),
)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_pct: int = 50
    min_score: float = 0.5


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit boosted trees on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Null labels and ids are dropped, rows are deduplicated,
    and conflicting labels resolve to the minimum. With no training examples, every document scores 0.5.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int")
    ).dropna()
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    min_quality = F.min("quality").alias("quality")
    sampled_labels = sample_groups(
        matched_labels,
        ["doc_id"],
        lambda df: df.groupBy("doc_id").agg(min_quality),
        max_examples,
        seed=0,
    )
    broadcast_labels = F.broadcast(materialize(sampled_labels))
    stats = compute_document_statistics(
        select_id_and_text(documents).join(broadcast_labels, "doc_id", "left_semi")
    )
    deduplicated_stats = (
        stats.groupBy("doc_id")
        .agg(F.min(F.struct(*STATISTICS)).alias("row"))
        .select("doc_id", "row.*")
    )
    examples = (
        deduplicated_stats.join(broadcast_labels, "doc_id").toArrow().sort_by("doc_id")
    )
    features = extract_quality_features(
        {name: examples[name].to_numpy() for name in STATISTICS}
    )
    monotonic_constraints = [0, *(constraint for *_, constraint in RATIO_FEATURES)]
    return fit_trees(
        features, examples["quality"].to_numpy() > 0, monotonic_constraints, settings
    )


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` of the full text for each input row.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once.
    """
    return compute_text_columns(
        documents, _compute_text_statistics, _statistics_schema()
    )


def assess_quality(
    documents: DataFrame, model: BoostedTrees, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed`` (a hard rule failed), ``kept`` and ``score`` for each row.

    A null or empty text has no words and fails the length rule. Texts are never truncated. Thresholds are
    inclusive, so a value equal to one passes. Duplicate rows and null ids are assessed normally, extra columns
    are ignored, and empty input gives empty output. No shuffle is required.
    """
    schema = f"{_statistics_schema()}, base_failed boolean, kept boolean, score double"
    return compute_text_columns(
        documents, partial(_assess_texts, model=model, rules=rules), schema
    )


def filter_quality(
    documents: DataFrame, model: BoostedTrees, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, preserving all columns."""
    return filter_texts(
        documents, lambda texts: _assess_texts(texts, model, rules)["kept"]
    )


def extract_quality_features(statistics: Columns) -> np.ndarray:
    """Build the feature matrix: the log word count followed by the ``RATIO_FEATURES``."""
    ratios = (
        statistics[numerator] / np.maximum(statistics[denominator], 1)
        for numerator, denominator, _ in RATIO_FEATURES
    )
    return np.column_stack([np.log1p(statistics["n_words"]), *ratios])


def _statistics_schema() -> str:
    return ", ".join(f"{name} long" for name in STATISTICS)


def _assess_texts(texts: pa.Array, model: BoostedTrees, rules: QualityRules) -> Columns:
    stats = _compute_text_statistics(texts)
    is_repetitive = (
        100 * stats["n_repeat_words"] > rules.max_repeat_pct * stats["n_words"]
    )
    failed = (stats["n_words"] < rules.min_words) | is_repetitive
    score = model.probability(extract_quality_features(stats))
    return {
        **stats,
        "base_failed": failed,
        "kept": ~failed & (score >= rules.min_score),
        "score": score,
    }


def _compute_text_statistics(texts: pa.Array) -> Columns:
    words = Words(texts)
    lengths = words.ends - words.starts
    char_counts = _count_bytes(
        words, {**CHARACTER_CLASSES, "continuations": bytes(range(0x80, 0xC0))}
    )
    word_chars = segment_sums(lengths, words.bounds) - char_counts.pop("continuations")
    line_bounds = sizes_to_offsets(words.line_counts)
    has_word = np.diff(words.line_word_bounds) > 0
    is_duplicate_line = _flag_duplicates(
        hash_values(to_binary(words.data, words.line_byte_bounds)),
        words.line_counts,
        "first",
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_dup_lines": segment_sums(is_duplicate_line & has_word, line_bounds),
        "n_repeat_words": _count_repeated_ngram_words(words, 3),
        "n_lines": segment_sums(has_word, line_bounds),
        "n_distinct_words": segment_sums(
            ~_flag_duplicates(words.hashes, words.counts, "first"), words.bounds
        ),
        "n_short_words": segment_sums(lengths <= SHORT_WORD_BYTES, words.bounds),
        **char_counts,
    }


def _count_bytes(words: Words, byte_classes: dict[str, bytes]) -> dict[str, np.ndarray]:
    """Count the bytes of each class in each text. The classes must be disjoint."""
    lookup_table = bytearray(256)
    for class_id, class_bytes in enumerate(byte_classes.values(), 1):
        for byte in class_bytes:
            lookup_table[byte] = class_id
    class_ids = np.frombuffer(words.data.tobytes().translate(lookup_table), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    class_ids = class_ids[positions]
    return {
        name: np.diff(
            np.searchsorted(positions[class_ids == class_id], words.byte_bounds)
        )
        for class_id, name in enumerate(byte_classes, 1)
    }


def _flag_duplicates(
    hashes: np.ndarray, counts: np.ndarray, keep: str | bool
) -> np.ndarray:
    """Flag hashes that are duplicated within the same text. ``keep="first"`` leaves first occurrences unflagged."""
    keys = hashes ^ mix64(np.arange(len(counts)))[sizes_to_segment_ids(counts)]
    return pd.Index(keys).duplicated(keep)


def _count_repeated_ngram_words(words: Words, width: int) -> np.ndarray:
    ngram_starts, counts = words.windows(width)
    repeated_starts = ngram_starts[
        _flag_duplicates(words.phrase_hashes(ngram_starts, width), counts, keep=False)
    ]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(width):
        covered[repeated_starts + offset] = True
    return segment_sums(covered, words.bounds)
