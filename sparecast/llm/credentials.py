"""Detect and redact secrets by linking the parts of a credential.

A user name, short password or host name is weak evidence on its own. It is reported only if a complementary part
occurs nearby in the same scope: a secret for an identifier or endpoint, and either of those for a secret.
A scope ends at a blank line, a ``[section]`` heading or a ``---`` rule. Base spans are reported even when unlinked,
as are self-identifying secrets: private keys and tokens with a known issuer prefix.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparecast.llm.components import union_find
from sparecast.llm.spans import build_coverage_mask, redact_spans, find_matching_texts
from sparecast.llm.tasks import compute_text_columns, transform_texts

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, base: boolean, role: string, credential: long>>"
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = (
    (IDENTIFIER, SECRET),
    (ENDPOINT, SECRET),
    (SECRET, IDENTIFIER),
    (SECRET, ENDPOINT),
)
MAX_LINK_DISTANCE = 200

SCOPE_BREAK = re.compile(r"\n[ \t\r]*+(?:\[[^\[\]\n]{1,80}\]|-{3,}+)?[ \t\r]*+(?=\n)")
PLACEHOLDER = re.compile(
    r"[$<{%*].*|x+|\.+|true|false|null|none|nil|required|optional", re.IGNORECASE
)
PLAIN_WORD = re.compile(r"[A-Za-z][a-z-]++[.!?)]*+")
MIN_ENTROPY_BITS = 3.7


class Part(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool
    role: str
    credential: int | None = None


class SecretDetector(NamedTuple):
    """A regex detector for one kind of part. Base spans cover the whole match; other parts cover the ``value`` group."""

    kind: str
    role: str
    base: bool
    pattern: str
    accepts: Callable[[str], bool] = bool


def _is_not_placeholder(value: str) -> bool:
    return not PLACEHOLDER.fullmatch(value)


def _has_high_entropy(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_mixed_chars = all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return (
        has_mixed_chars
        and -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY_BITS
    )


ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
KEY_START_PATTERN = r"(?:\b|_)"
BASE64_RUN = re.compile(r"[A-Za-z0-9+/=]{16,}")
# Match an ASCII-armoured key through its END line or, if the text was truncated, through its last base64 line.
PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:[^-]*(?:-[^-]+)*-----END [A-Z ]{{1,40}}-----|(?:\s+{BASE64_RUN.pattern})+)"
)
# Documented access token prefixes for GitHub, GitLab, Slack, Stripe and Google.
TOKEN_PREFIXES = r"gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza"
JWT_PATTERN = r"eyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{16,}"

# Detectors in priority order: when non-base parts overlap, the earlier detector takes precedence.
DETECTORS = (
    SecretDetector(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    SecretDetector("access", IDENTIFIER, True, r"(?P<value>AKIA[A-Z0-9]{16,})"),
    SecretDetector("hex", SECRET, True, r"(?P<value>[0-9a-f]{24,})"),
    SecretDetector(
        "private_key",
        SECRET,
        False,
        rf"(?P<value>{PRIVATE_KEY_PATTERN})",
        lambda value: bool(BASE64_RUN.search(value)),
    ),
    SecretDetector(
        "token",
        SECRET,
        False,
        rf"\b(?P<value>(?:{TOKEN_PREFIXES})[\w-]{{20,}}|{JWT_PATTERN})",
        lambda value: len(set(value[-16:])) > 4,
    ),
    SecretDetector(
        "identifier",
        IDENTIFIER,
        False,
        r"://(?P<value>[^\s:/@]{1,128}):[^\s/@]{1,256}@",
    ),
    SecretDetector(
        "password",
        SECRET,
        False,
        r"://[^\s:/@]{0,128}:(?P<value>[^\s/@]{1,256})@",
        _is_not_placeholder,
    ),
    SecretDetector(
        "endpoint",
        ENDPOINT,
        False,
        r"://(?:[^\s/@]{1,385}@)?(?P<value>[\w.-]*\w(?::[0-9]+)?(?:/[\w./~%+-]*)?)",
    ),
    SecretDetector(
        "endpoint",
        ENDPOINT,
        False,
        rf"{KEY_START_PATTERN}(?i:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}(?P<value>[\w.-]*\w(?::[0-9]+)?)",
        _is_not_placeholder,
    ),
    SecretDetector("identifier", IDENTIFIER, False, r"\b(?P<value>ASIA[A-Z0-9]{16})\b"),
    SecretDetector(
        "identifier",
        IDENTIFIER,
        False,
        rf"{KEY_START_PATTERN}(?i:user(?:[ _]?name)?|login|uid|account_?(?:name|sid)|(?:user|client|app|key|account)[ _]?id)"
        rf"{ASSIGNMENT_PATTERN}(?P<value>[\w.@-]*\w)",
        _is_not_placeholder,
    ),
    SecretDetector(
        "password",
        SECRET,
        False,
        rf"{KEY_START_PATTERN}(?i:pass(?:word|wd|phrase|code)?|pwd?|pin|(?:access|account|private)?key|secret|token)"
        rf"""{ASSIGNMENT_PATTERN}(?P<value>[^\s"',;]{{3,}})""",
        _is_not_placeholder,
    ),
    SecretDetector(
        "key",
        SECRET,
        False,
        r"(?P<value>[A-Za-z0-9+/_-]{20,}={0,2})",
        _has_high_entropy,
    ),
)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)
STRONG_KINDS = (*BASE_KINDS, "private_key", "token")


def find_secrets(documents_df: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id`` and sorted ``spans`` (kind, start, end, base, role, credential) for each input row.

    Each part links to the nearest part of each complementary role within ``reach`` characters, preferring the earlier
    one on ties. Linked parts share a ``credential`` id: the start offset of the first part. Null and empty texts have
    no spans, and texts of any length are scanned in full. Duplicate rows and null ids are scanned normally, other
    columns are ignored, and empty input returns an empty result. Scopes never cross documents, so no shuffle is needed.
    """
    return compute_text_columns(
        documents_df, lambda texts: {"spans": scan_texts(texts, reach)}, SPANS_SCHEMA
    )


def redact_secrets(
    documents_df: DataFrame, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each detected span with a tag such as ``[PASSWORD]``, preserving all rows and columns.

    Null and empty texts are unchanged. Long texts, ties, duplicate rows and empty input behave as in ``find_secrets``.
    """
    return transform_texts(
        documents_df, lambda texts: redact_spans(texts, scan_texts(texts, reach))
    )


def scan_texts(texts: pa.Array, reach: int = MAX_LINK_DISTANCE) -> list[list[Part]]:
    """Return the credential parts to report for each text in a batch."""
    candidate_texts: dict[int, str] = {}
    parts_by_row: dict[int, list[Part]] = defaultdict(list)
    for kind, role, is_base, pattern, is_valid in DETECTORS:
        for row, text in find_matching_texts(texts, pattern).items():
            candidate_texts[row] = text
            for match in re.finditer(pattern, text, re.ASCII):
                if is_valid(match["value"]):
                    parts_by_row[row].append(
                        Part(
                            kind, *match.span(0 if is_base else "value"), is_base, role
                        )
                    )
    return [
        (
            _link_credential_parts(candidate_texts[row], parts_by_row[row], reach)
            if row in parts_by_row
            else []
        )
        for row in range(len(texts))
    ]


def _link_credential_parts(
    text: str, candidates: Sequence[Part], reach: int
) -> list[Part]:
    parts = sorted(
        _resolve_overlaps(text, candidates),
        key=lambda part: (part.start, KINDS.index(part.kind)),
    )
    scope_boundaries = [match.end() for match in SCOPE_BREAK.finditer(text)]
    scopes: dict[int, dict[str, list[int]]] = defaultdict(lambda: defaultdict(list))
    for index, part in enumerate(parts):
        scopes[bisect_right(scope_boundaries, part.start)][part.role].append(index)
    links = [
        link
        for indices_by_role in scopes.values()
        for role, complement in COMPLEMENTARY_ROLES
        for link in _nearest_interval_join(
            parts, indices_by_role[role], indices_by_role[complement], reach
        )
        if not all(_is_prose(text, parts[index]) for index in link)
    ]
    component_roots = dict(zip(*union_find(*np.array(links).T))) if links else {}
    return [
        (
            part._replace(credential=parts[component_roots[index]].start)
            if index in component_roots
            else part
        )
        for index, part in enumerate(parts)
        if part.kind in STRONG_KINDS or index in component_roots
    ]


def _is_prose(text: str, part: Part) -> bool:
    """Check whether a part is just a web link or a plain word after a colon. Two such parts are never linked."""
    if part.kind == "password":
        return text.endswith(": ", 0, part.start) and bool(
            PLAIN_WORD.fullmatch(text, part.start, part.end)
        )
    return part.role == ENDPOINT and text.endswith(
        ("http://", "https://"), 0, part.start
    )


def _resolve_overlaps(text: str, parts: Sequence[Part]) -> Iterator[Part]:
    """Yield all base spans, plus each non-base part that they do not fully cover and that overlaps no earlier such part."""
    base_mask = build_coverage_mask(text, (part for part in parts if part.base))
    accepted_mask = bytearray(len(text))
    for part in parts:
        if part.base:
            yield part
        elif (
            0 in base_mask[part.start : part.end]
            and 1 not in accepted_mask[part.start : part.end]
        ):
            accepted_mask[part.start : part.end] = b"\1" * (part.end - part.start)
            yield part


def _nearest_interval_join(
    parts: Sequence[Part], left: list[int], right: list[int], reach: int
) -> Iterator[tuple[int, int]]:
    """Join each left part to its nearest right part within ``reach``. Both index lists must be sorted by start offset.

    The nearest match is either the part with the largest end offset among those starting before the left part ends, or
    the first part starting after that. Keeping one match per left part keeps the link count linear, even in a scope
    with thousands of parts, such as a leaked account list.
    """
    starts = [parts[index].start for index in right]
    max_end_indices = list(
        accumulate(
            right,
            lambda best, index: index if parts[index].end > parts[best].end else best,
        )
    )
    for index in left if right else ():
        part = parts[index]
        position = bisect_left(starts, part.end)
        candidates = [
            *max_end_indices[max(position - 1, 0) : position],
            *right[position : position + 1],
        ]
        gap, nearest = min(
            (max(parts[other].start - part.end, part.start - parts[other].end), other)
            for other in candidates
        )
        if gap <= reach:
            yield index, nearest
