"""Tests for PII candidates and their features against scalar reference implementations. All values are synthetic."""

from __future__ import annotations

import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.llm import pii_candidates
from sparecast.llm.pii_candidates import (
    DIGIT_COUNTS,
    KINDS,
    Page,
    is_valid_match,
    generate_candidates,
)
from sparecast.llm.pii_features import (
    COUNTED_PUNCTUATION,
    CUE_PATTERN,
    extract_candidate_features,
)

FRAGMENTS = [
    *" -./()+:@?\né😀a0",
    *(
        "12",
        "345",
        "666",
        "4242 4242",
        "219-09-9999",
        "219 00 9999",
        "900112222",
        "(030)",
        "+49",
        "1" * 40,
    ),
    *(
        "Tél ",
        "hotel",
        "ip",
        "IPv6 ",
        "ORDER ",
        "card",
        " [at] ",
        " dot ",
        "b.org",
        "2001:db8::1",
        "DE89 3704 0044",
    ),
]
SSN = r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}"


def reference_digit_runs(text):
    groups = list(re.finditer(r"\([0-9]+\)|\+?[0-9]+", text))
    for first in range(len(groups)):
        for last in range(first, min(first + 6, len(groups))):
            if last > first and text[
                groups[last - 1].end() : groups[last].start()
            ] not in ("", *" -./"):
                break
            start, end = groups[first].start(), groups[last].end()
            n_digits = len(re.findall("[0-9]", text[start:end]))
            yield from (
                (kind, start, end)
                for kind, counts in DIGIT_COUNTS.items()
                if n_digits in counts
            )


def reference_features(text, kind, start, end):
    value = text[start:end]
    before = text[max(0, start - 32) : start]
    after = text[end : end + 32]
    group_sizes = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    *_, cue = None, *(match.lastgroup for match in CUE_PATTERN.finditer(before.lower()))

    def get_adjacent_number_features(context):
        match = re.match(r"([ ./-]?)([(+)]?[0-9][0-9()+./:-]*)", context)
        return (match[1] != " ", len(match[2])) if match else (False, 0)

    return [
        *(kind == other_kind for other_kind in KINDS),
        *map(value.count, COUNTED_PUNCTUATION),
        *(
            len(value),
            sum(group_sizes),
            len(group_sizes),
            group_sizes[0],
            group_sizes[-1],
            max(group_sizes),
            min(group_sizes),
        ),
        (
            bool(re.fullmatch(SSN, value))
            if kind == "ssn"
            else is_valid_match(kind, value)
        ),
        *(
            value.lstrip("(").startswith("0"),
            value[0] in "3456",
            sum(separator in value for separator in " -./"),
        ),
        value.rstrip(string.digits).endswith(" "),
        *(before[-1:].isalnum(), after[:1].isalnum()),
        *(bool(re.search("[0-9]", context)) for context in (before[-3:], after[:2])),
        *get_adjacent_number_features(before[::-1]),
        *get_adjacent_number_features(after),
        *(cue == kind, cue == "other", cue not in (None, kind, "other")),
    ]


def assert_matches_reference(texts):
    page, runs = Page(texts), []
    for block in generate_candidates(page):
        for (text_index, candidate), features in zip(
            page.locate(block), extract_candidate_features(page, block), strict=True
        ):
            assert features.tolist() == reference_features(
                texts[text_index], *candidate
            )
            runs += [(text_index, *candidate)] * (candidate.kind in DIGIT_COUNTS)
    assert sorted(runs) == sorted(
        (text_index, *run)
        for text_index, text in enumerate(texts)
        for run in reference_digit_runs(text)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join),
        max_size=3,
    )
)
def test_vectorised_candidates_and_features_match_reference(texts):
    assert_matches_reference(texts)


@pytest.mark.parametrize(
    "texts",
    [[], [""], ["a@b", "", "::"], ["Phone: 123", "4567", "1234567"], ["9" * 100_000]],
)
def test_handles_edge_cases_and_text_boundaries(texts):
    assert_matches_reference(texts)


def test_no_candidates_are_dropped_at_block_boundaries(monkeypatch):
    monkeypatch.setattr(pii_candidates, "PROPOSED_AT_ONCE", 7)
    rng = random.Random(0)
    assert_matches_reference(
        [" ".join(str(rng.randrange(10**4)) for _ in range(300)), "a@b.org, " * 30]
    )
