"""Detect and redact PII: generate candidate spans, score them with boosted trees, and apply per-kind thresholds.

Email addresses, IPv4 addresses, card numbers and international phone numbers that match the strict patterns are
always reported, as base spans. The model adds obfuscated and accented email addresses, IPv6 addresses, national
phone numbers, other card formats, social security numbers and IBANs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import from_binary, to_binary
from sparecast.llm.boosting import BoostedTrees, BoostingSettings, fit_trees, sigmoid
from sparecast.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Page,
    find_base_spans,
    generate_candidates,
)
from sparecast.llm.pii_examples import Example, generate_examples
from sparecast.llm.pii_features import N_FEATURES, extract_candidate_features
from sparecast.llm.spans import build_coverage_mask, redact_spans, find_matching_texts
from sparecast.llm.tasks import (
    compute_text_columns,
    transform_texts,
    select_id_and_text,
)
from sparecast.operators.sketches import sample_groups

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>"
BOOSTING_SETTINGS = BoostingSettings(trees=50, depth=6, learning_rate=0.35, bins=32)
PASSAGE_CHARACTERS = 160
# Sorted by distance from 0.5, so that ties in cost resolve to the threshold closest to 0.5.
CANDIDATE_THRESHOLDS = sorted(
    np.arange(1, 20) / 20, key=lambda threshold: abs(threshold - 0.5)
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool
    probability: float


@dataclass(frozen=True)
class PiiModel:
    """Boosted tree classifier with Platt scaling parameters and a decision threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities. Duplicate feature rows, common in numeric tables, are scored only once."""
        encoded_rows = to_binary(
            features.ravel(), np.arange(len(features) + 1) * N_FEATURES
        ).dictionary_encode()
        unique_rows = from_binary(encoded_rows.dictionary, features.dtype)[0].reshape(
            -1, N_FEATURES
        )
        return sigmoid(self.slope * self.trees.log_odds(unique_rows) + self.intercept)[
            encoded_rows.indices.to_numpy()
        ]


def train_pii_model(
    documents_df: DataFrame, n_examples: int = 6000, seed: int = 0
) -> PiiModel:
    """Train a model on ``n_examples`` synthetic examples, using short passages from up to that many documents."""
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - PASSAGE_CHARACTERS, F.lit(1)),
        )
        + 1
    )
    passage = F.min(
        F.make_valid_utf8(F.substring("text", start.cast("int"), PASSAGE_CHARACTERS))
    ).alias("passage")
    texts_df = select_id_and_text(documents_df)
    sample_df = sample_groups(
        texts_df,
        ["doc_id"],
        lambda df: df.groupBy("doc_id").agg(passage),
        n_examples,
        seed,
    )
    return fit_pii_model(
        generate_examples(
            [row.passage or "" for row in sample_df.collect()], n_examples, seed
        )
    )


def fit_pii_model(
    examples: Sequence[Example], false_negative_cost: float = 2.0
) -> PiiModel:
    """Fit the trees on 75% of the examples and calibrate them on the held-out 25%.

    Each kind gets the threshold that minimizes held-out cost, where a false positive costs 1 and a false negative
    costs ``false_negative_cost``.
    """
    features, labels, _ = _build_training_data(
        [example for i, example in enumerate(examples) if i % 4]
    )
    trees = fit_trees(features, labels, settings=BOOSTING_SETTINGS)
    features, labels, kinds = _build_training_data(examples[::4])
    log_odds = trees.log_odds(features)
    slope, intercept = _fit_platt_scaling(log_odds, labels)
    predictions = (
        sigmoid(slope * log_odds + intercept) >= np.array(CANDIDATE_THRESHOLDS)[:, None]
    )
    costs = (predictions & ~labels) + false_negative_cost * (~predictions & labels)
    thresholds = {
        kind: float(CANDIDATE_THRESHOLDS[costs[:, kinds == kind].sum(axis=1).argmin()])
        for kind in KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def find_personal_data(documents_df: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and the sorted PII ``spans`` (kind, start, end, base, probability) for each input row.

    Overlapping candidates are resolved by highest probability, then longest span, then earliest start; base spans are
    always kept. Null or empty text has no spans, and long text is never truncated. Duplicate rows and null IDs are
    scanned normally, other columns are ignored, and empty input produces empty output. Requires no shuffle.
    """
    return compute_text_columns(
        documents_df, lambda texts: {"spans": scan_texts(texts, model)}, SPANS_SCHEMA
    )


def redact_personal_data(documents_df: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in the text with a tag such as ``[PHONE]``, preserving all rows and columns.

    Null and empty texts are unchanged. See ``find_personal_data`` for long texts, ties, duplicate rows and empty input.
    """
    return transform_texts(
        documents_df, lambda texts: redact_spans(texts, scan_texts(texts, model))
    )


def scan_texts(texts: pa.Array, model: PiiModel) -> list[list[Finding]]:
    """Return the findings for each text. Candidates are scored in batches because a numeric table can have millions."""
    prefiltered_texts = find_matching_texts(texts, PREFILTER_PATTERN)
    page = Page(list(prefiltered_texts.values()))
    row_indices = list(prefiltered_texts)
    findings_by_row: dict[int, list[Finding]] = {row: [] for row in row_indices}
    for batch in generate_candidates(page):
        scores = model.probability(extract_candidate_features(page, batch))
        meets_threshold = scores >= model.thresholds[batch.kind]
        for (text_index, candidate), score in zip(
            page.locate(batch.where(meets_threshold)), scores[meets_threshold].tolist()
        ):
            findings_by_row[row_indices[text_index]].append(
                Finding(*candidate, False, score)
            )
    return [
        (
            _select_findings(prefiltered_texts[row], findings_by_row[row])
            if row in prefiltered_texts
            else []
        )
        for row in range(len(texts))
    ]


def _select_findings(text: str, model_findings: list[Finding]) -> list[Finding]:
    """Return the base spans plus greedily selected, non-overlapping model findings that they do not fully cover."""
    selected = [Finding(*span, True, 1.0) for span in find_base_spans(text)]
    base_mask = build_coverage_mask(text, selected)
    model_mask = bytearray(len(text))
    for finding in sorted(
        model_findings,
        key=lambda finding: (
            -finding.probability,
            finding.start - finding.end,
            finding.start,
        ),
    ):
        if (
            0 in base_mask[finding.start : finding.end]
            and 1 not in model_mask[finding.start : finding.end]
        ):
            model_mask[finding.start : finding.end] = b"\1" * (
                finding.end - finding.start
            )
            selected.append(finding)
    return sorted(
        selected,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _build_training_data(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, labels and kinds of the candidates that overlap each example's annotated range."""
    page = Page([example.text for example in examples])
    labeled_rows = [
        (row, candidate in examples[text_index].spans, candidate.kind)
        for batch in generate_candidates(page)
        for row, (text_index, candidate) in zip(
            extract_candidate_features(page, batch), page.locate(batch)
        )
        if candidate.start < examples[text_index].end
        and candidate.end > examples[text_index].start
    ]
    rows, labels, kinds = zip(*labeled_rows) if labeled_rows else ((), (), ())
    return (
        np.array(rows, np.float32).reshape(-1, N_FEATURES),
        np.array(labels, bool),
        np.array(kinds, str),
    )


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the log-odds with damped Newton steps. Label smoothing keeps the weights finite."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design_matrix = np.column_stack([log_odds, np.ones(len(labels))])
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(design_matrix @ weights)
        damped_hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + np.eye(2)
        weights -= np.linalg.solve(
            damped_hessian, design_matrix.T @ (probabilities - targets)
        )
    return float(weights[0]), float(weights[1])
