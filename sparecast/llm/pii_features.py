"""Feature extraction for the PII candidate classifier.

A numeric table can have more candidates than characters, so extraction is vectorized over each batch.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from sparecast.llm.arrays import sizes_to_offsets, concat_ranges, to_binary
from sparecast.llm.pii_candidates import (
    CONTEXT_CHARACTERS,
    KINDS,
    CandidateBatch,
    Page,
    char_mask,
    is_valid_match,
)

# Context keywords that indicate each PII kind, and keywords that indicate non-PII numbers.
CUES = {
    "email": r"mail|contact|write|courriel|correo",
    "ip": r"\bip(v6)?\b|host|server|addr|client",
    "card": r"card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|fax|mobil|m[oó]vil|cell",
    "ssn": r"\bssn\b|social security|taxpayer",
    "iban": r"iban|account|konto|compte|cuenta",
}
OTHER_CUES = (
    r"order|invoice|isbn|serial|version|build|ticket|\bref|total|p/n|tracking|\bdate|\btime"
    r"|\b(id|part|item|model|sku|batch|lot|stock|drawing)\b"
)
CUE_PATTERN = re.compile(
    "|".join(
        f"(?P<{name}>{cue})" for name, cue in {**CUES, "other": OTHER_CUES}.items()
    )
)
# A context window can contain a cue only if its bytes match this; "?" matches because it may be a non-ASCII letter.
CUE_PREFILTER_PATTERN = "|".join([*CUES.values(), OTHER_CUES, r"\?"]).replace(r"\b", "")
COUNTED_PUNCTUATION = " -./(:@+["
N_SEPARATORS = 4
# Each digit's contribution to the Luhn sum when it is in a doubled position.
LUHN_DOUBLED_DIGITS = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9], np.uint8)
N_FEATURES = len(KINDS) + len(COUNTED_PUNCTUATION) + 23


def extract_candidate_features(page: Page, spans: CandidateBatch) -> np.ndarray:
    """Return one row per candidate: the one-hot encoded kind, then format features, then context features."""
    columns = [
        *(spans.kind == kind for kind in KINDS),
        *_extract_format_features(page, spans),
        *_extract_context_features(page, spans),
    ]
    return np.array(np.broadcast_arrays(*columns), np.float32).T.copy()


def _extract_format_features(page: Page, spans: CandidateBatch) -> list[np.ndarray]:
    _, starts, ends = spans
    punctuation_counts = _count_punctuation(page, spans)
    first_groups = np.searchsorted(page.group_ends, starts, "right")
    n_groups = np.searchsorted(page.group_starts, ends) - first_groups
    n_digits, _, _, last_group_size, *_ = group_stats = _compute_digit_group_stats(
        page, spans, first_groups, n_groups
    )
    first_chars = page.characters[starts]
    trimmed_ends = ends - last_group_size * char_mask(
        page.characters[ends - 1], string.digits
    )
    return [
        *punctuation_counts,
        ends - starts,
        *group_stats,
        _validate_candidates(page, spans, page.group_bounds[first_groups], n_digits),
        char_mask(page.characters[starts + char_mask(first_chars, "(")], "0"),
        char_mask(first_chars, "3456"),
        np.count_nonzero(punctuation_counts[:N_SEPARATORS], axis=0),
        (trimmed_ends > starts) & char_mask(page.characters[trimmed_ends - 1], " "),
    ]


def _count_punctuation(page: Page, spans: CandidateBatch) -> np.ndarray:
    """Count the occurrences of each ``COUNTED_PUNCTUATION`` character in each span."""
    lengths = spans.ends - spans.starts
    span_chars = page.characters[concat_ranges(spans.starts, lengths)]
    span_offsets = sizes_to_offsets(lengths)[:-1]
    counts = np.zeros((len(COUNTED_PUNCTUATION), len(lengths)), np.int32)
    for i, char in enumerate(COUNTED_PUNCTUATION):
        if (is_match := span_chars == ord(char)).any():
            counts[i] = np.add.reduceat(is_match, span_offsets, dtype=np.int32)
    return counts


def _compute_digit_group_stats(
    page: Page, spans: CandidateBatch, first_groups: np.ndarray, n_groups: np.ndarray
) -> np.ndarray:
    """Return the sum, count, first, last, max and min of each span's digit group sizes.

    A span with no digits is treated as having one empty group.
    """
    stats = np.zeros((6, len(first_groups)), np.int64)
    has_digits = n_groups > 0
    group_indices = concat_ranges(first_groups, n_groups)
    offsets = sizes_to_offsets(n_groups[has_digits])
    starts = np.maximum(
        page.group_starts[group_indices], np.repeat(spans.starts, n_groups)
    )
    sizes = (
        np.minimum(page.group_ends[group_indices], np.repeat(spans.ends, n_groups))
        - starts
    )
    total_size, max_size, min_size = (
        ufunc.reduceat(sizes, offsets[:-1])
        for ufunc in (np.add, np.maximum, np.minimum)
    )
    stats[1] = 1
    stats[:, has_digits] = (
        total_size,
        n_groups[has_digits],
        sizes[offsets[:-1]],
        sizes[offsets[1:] - 1],
        max_size,
        min_size,
    )
    return stats


def _validate_candidates(
    page: Page, spans: CandidateBatch, digit_offsets: np.ndarray, n_digits: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates that pass the range, length or checksum validation for their kind."""
    kind, starts, ends = spans
    if kind == "phone":
        return (n_digits >= 9) & (n_digits <= 15)
    if kind == "card":
        positions_from_right = np.arange(n_digits.max())
        digits = page.digits.take(
            (digit_offsets + n_digits - 1)[:, None] - positions_from_right, mode="clip"
        )
        digits *= positions_from_right < n_digits[:, None]
        return (
            digits[:, ::2].sum(axis=1)
            + LUHN_DOUBLED_DIGITS[digits[:, 1::2]].sum(axis=1)
        ) % 10 == 0
    if kind == "ssn":
        ssn = page.digits[digit_offsets[:, None] + np.arange(9)] @ 10 ** np.arange(
            8, -1, -1
        )
        area = ssn // 10**6
        group = ssn // 10**4 % 100
        serial = ssn % 10**4
        separator = page.characters[starts + 3]
        has_valid_separators = (
            (ends - starts == 11)
            & char_mask(separator, " -")
            & (separator == page.characters[starts + 6])
        )
        in_valid_range = (
            (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
        )
        return in_valid_range & (has_valid_separators | (ends - starts == 9))
    return np.array(
        [
            is_valid_match(kind, page.text[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )


def _extract_context_features(page: Page, spans: CandidateBatch) -> list[np.ndarray]:
    """Compute context features once per distinct start and end position, since overlapping candidates share them."""
    windows = sliding_window_view(page.characters, CONTEXT_CHARACTERS)
    starts, start_inverse = np.unique(spans.starts, return_inverse=True)
    ends, end_inverse = np.unique(spans.ends, return_inverse=True)
    left_context = windows[starts - CONTEXT_CHARACTERS]
    right_context = windows[ends]
    cue_ids = _find_last_cues(page, starts, left_context)[start_inverse]
    is_same_kind_cue, is_negative_cue = (
        cue_ids == CUE_PATTERN.groupindex[name] for name in (spans.kind, "other")
    )
    return [
        _is_alphanumeric(page, starts - 1)[start_inverse],
        _is_alphanumeric(page, ends)[end_inverse],
        char_mask(left_context[:, -3:], string.digits).any(axis=1)[start_inverse],
        char_mask(right_context[:, :2], string.digits).any(axis=1)[end_inverse],
        *(
            feature[start_inverse]
            for feature in _extract_adjacent_number_features(left_context[:, ::-1])
        ),
        *(
            feature[end_inverse]
            for feature in _extract_adjacent_number_features(right_context)
        ),
        is_same_kind_cue,
        is_negative_cue,
        (cue_ids > 0) & ~is_same_kind_cue & ~is_negative_cue,
    ]


def _is_alphanumeric(page: Page, positions: np.ndarray) -> np.ndarray:
    is_alnum = char_mask(
        page.characters[positions], string.ascii_letters + string.digits
    )
    maybe_non_ascii = char_mask(page.characters[positions], "?")
    is_alnum[maybe_non_ascii] = [
        page.text[position].isalnum()
        for position in positions[maybe_non_ascii].tolist()
    ]
    return is_alnum


def _find_last_cues(
    page: Page, starts: np.ndarray, left_context: np.ndarray
) -> np.ndarray:
    """Return the ``CUE_PATTERN`` group index of the last match in the context before each start, or 0 if none."""
    contexts = to_binary(
        left_context.ravel(), np.arange(len(starts) + 1) * CONTEXT_CHARACTERS
    )
    cue_ids = np.zeros(len(starts), np.int8)
    for row in np.flatnonzero(
        pc.match_substring_regex(contexts, CUE_PREFILTER_PATTERN, ignore_case=True)
    ):
        for match in CUE_PATTERN.finditer(
            page.text[starts[row] - CONTEXT_CHARACTERS : starts[row]].lower()
        ):
            cue_ids[row] = match.lastindex
    return cue_ids


def _extract_adjacent_number_features(
    context: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether a number adjoins each candidate with no space, and the length of any number within one separator.

    Each row of ``context`` must start with the character nearest the candidate, so left context is passed reversed.
    """
    rows = np.arange(len(context))
    separator_lengths = char_mask(context[:, 0], " ./-").astype(np.int64)
    has_number = char_mask(
        context[
            rows, separator_lengths + char_mask(context[rows, separator_lengths], "(+)")
        ],
        string.digits,
    )
    is_number_char = np.pad(
        char_mask(context[:, 1:], string.digits + "()+./:-"), ((0, 0), (0, 1))
    )
    return has_number & ~char_mask(context[:, 0], " "), has_number * (
        is_number_char.argmin(axis=1) + 1 - separator_lengths
    )
