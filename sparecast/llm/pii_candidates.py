"""Generate candidate PII spans from strict patterns, loose patterns and runs of digit groups."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

from sparecast.llm.arrays import sizes_to_offsets, concat_ranges

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")

# Texts that do not match this pattern produce no candidates and can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(](at|AT)[\])]| (dot|DOT) |[a-fA-F:]:[a-fA-F:]"

# Strict patterns. Matches that pass validation are always redacted, regardless of the model's score.
MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
BASE_FORMATS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Loose patterns, which also produce many false positives.
AT_SIGN = re.compile(
    r"@|[\[(](?:at|AT)[\])]| (?:at|AT) (?=[\w.-]{1,63} [\[(]?(?:dot|DOT))"
)
LOOSE_MAILBOX = re.compile(r"(?<![\w.%+'-])[\w.%+'-]++ ?\Z")
LOOSE_DOMAIN = re.compile(
    r" ?[\w-]{1,63}(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )[\w-]{1,63}){0,5}"
)
LOOSE_FORMATS = {
    "ip": re.compile(r"(?<![\w:])[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])"),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
}
TWO_COLONS = re.compile(r":[0-9a-fA-F]{0,4}:")
DIGITS = re.compile(r"[0-9]+")
GROUP_SEPARATORS = " -./"
MAX_DIGIT_GROUPS = 6
MAX_MAILBOX_LENGTH = 64
# Total digit counts that make a run of digit groups a candidate for each kind.
DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}

CONTEXT_CHARACTERS = 32
PROPOSED_AT_ONCE = 1 << 14


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int


class CandidateBatch(NamedTuple):
    """Candidate spans of a single kind, as offsets into a ``Page``."""

    kind: str
    starts: np.ndarray
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> CandidateBatch:
        return CandidateBatch(self.kind, self.starts[mask], self.ends[mask])


class Page:
    """Texts concatenated with newline padding, so that a candidate's context window never overlaps another text.

    ``characters`` holds one byte per code point, with ``?`` for non-ASCII characters. A digit group is a maximal
    sequence of digits; ``group_bounds`` holds each group's offsets into ``digits``, the array of all digit values.
    """

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self.text = ("\n" * CONTEXT_CHARACTERS).join(["", *texts, ""])
        self.offsets = (
            sizes_to_offsets([len(text) + CONTEXT_CHARACTERS for text in texts])[:-1]
            + CONTEXT_CHARACTERS
        )
        self.characters = np.frombuffer(self.text.encode("ascii", "replace"), np.uint8)
        values = self.characters - np.uint8(ord("0"))
        edges = np.flatnonzero(np.diff(values < 10)) + 1
        self.group_starts, self.group_ends = edges.reshape(-1, 2).T.copy()
        self.digits, self.group_bounds = values[values < 10], sizes_to_offsets(
            self.group_ends - self.group_starts
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def locate(self, spans: CandidateBatch) -> Iterator[tuple[int, Candidate]]:
        """Yield ``(text_index, candidate)`` for each span, with offsets relative to that text."""
        text_indices = self.owners(spans.starts)
        starts = spans.starts - self.offsets[text_indices]
        ends = spans.ends - self.offsets[text_indices]
        for text_index, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            yield text_index, Candidate(spans.kind, start, end)


def find_base_spans(text: str) -> list[Candidate]:
    """Return the leftmost, non-overlapping matches of each strict pattern, excluding those that fail validation."""
    spans, last_match_end, last_at_pos = [], 0, 0
    # Scan backwards from each domain to keep the search linear on long runs of letters with no @.
    for domain in MAIL_DOMAIN.finditer(text):
        min_start = max(last_match_end, last_at_pos)
        last_at_pos = domain.start()
        start = min_start + len(text[min_start:last_at_pos].rstrip(MAILBOX_CHARACTERS))
        if start < last_at_pos:
            spans.append(Candidate("email", start, last_match_end := domain.end()))
    for kind, pattern in BASE_FORMATS.items():
        spans += [
            Candidate(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid_match(kind, match[0])
        ]
    return spans


def generate_candidates(page: Page) -> Iterator[CandidateBatch]:
    """Yield all PII candidates in non-empty batches of bounded size.

    Candidates may overlap, and the same span may be a candidate for several kinds.
    """
    for kind in ("email", *LOOSE_FORMATS):
        offset_text_pairs = zip(page.offsets.tolist(), page.texts)
        spans = (
            (offset + start, offset + end)
            for offset, text in offset_text_pairs
            for start, end in _find_loose_spans(kind, text)
        )
        while batch := list(islice(spans, PROPOSED_AT_ONCE)):
            yield CandidateBatch(kind, *np.array(batch).T)
    yield from _find_digit_runs(page)


def char_mask(characters: np.ndarray, choices: str) -> np.ndarray:
    """Return a boolean mask of the ``characters`` that appear in ``choices``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(choices.encode())] = True
    return lookup_table.take(characters)


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of 10 for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def is_valid_match(kind: str, value: str) -> bool:
    """Return whether a strict or loose match passes the range, length or checksum validation for its kind."""
    groups = DIGITS.findall(value)
    digits = "".join(groups)
    match kind:
        case "email":
            return bool(re.search(r"(\.|dot\W{1,2})[a-z]{2,12}\Z", value[-20:].lower()))
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                len(octet := group.lstrip("0")) <= 3 and int(octet or 0) <= 255
                for group in groups
            )
        case "card":
            return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
    return iban_remainder(value.replace(" ", "")) == 1


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >> 125 > 0
    except ValueError:
        return False


def _find_loose_spans(kind: str, text: str) -> Iterator[tuple[int, int]]:
    if kind == "email":
        for at_sign in AT_SIGN.finditer(text):
            local_part = LOOSE_MAILBOX.search(
                text, max(0, at_sign.start() - MAX_MAILBOX_LENGTH), at_sign.start()
            )
            if local_part and (domain := LOOSE_DOMAIN.match(text, at_sign.end())):
                yield local_part.start(), domain.end()
    elif kind != "ip" or TWO_COLONS.search(text):
        yield from (match.span() for match in LOOSE_FORMATS[kind].finditer(text))


def _find_digit_runs(page: Page) -> Iterator[CandidateBatch]:
    """Yield each run of adjacent digit groups as a candidate for every kind that allows its digit count.

    A group's span includes its enclosing parentheses or a leading plus sign.
    """
    prev_chars = page.characters[page.group_starts - 1]
    is_parenthesized = char_mask(prev_chars, "(") & char_mask(
        page.characters[page.group_ends], ")"
    )
    starts = page.group_starts - (is_parenthesized | char_mask(prev_chars, "+"))
    ends = page.group_ends + is_parenthesized
    allowed_gaps = char_mask(page.characters[ends[:-1]], GROUP_SEPARATORS)
    chain_ids = sizes_to_offsets(starts[1:] - ends[:-1] > allowed_gaps)
    for batch_start in range(0, len(starts), PROPOSED_AT_ONCE):
        group_indices = np.arange(
            batch_start, min(batch_start + PROPOSED_AT_ONCE, len(starts))
        )
        n_runs = np.minimum(
            group_indices + 1 - np.searchsorted(chain_ids, chain_ids[group_indices]),
            MAX_DIGIT_GROUPS,
        )
        first_groups = concat_ranges(group_indices + 1 - n_runs, n_runs)
        last_groups = np.repeat(group_indices, n_runs)
        n_digits = page.group_bounds[last_groups + 1] - page.group_bounds[first_groups]
        for kind, allowed_counts in DIGIT_COUNTS.items():
            in_range = (n_digits >= allowed_counts.start) & (
                n_digits < allowed_counts.stop
            )
            if in_range.any():
                yield CandidateBatch(
                    kind, starts[first_groups[in_range]], ends[last_groups[in_range]]
                )
