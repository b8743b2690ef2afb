"""Finding secrets. Every credential here is made up for the tests and opens nothing."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.llm.credentials import (
    Part,
    _nearest_interval_join,
    find_secrets,
    redact_secrets,
    scan_texts,
)
from sparecast.llm.queries import leaked_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    make_numbered_documents,
    read_stored_texts,
)

# Base patterns by kind: (regex, group whose length is checked, minimum length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "Token",
    "toKen",
    "api_key",
    "=",
    ": ",
    "'",
    " ",
    "é",
    "\n",
    "abc",
    "AKIA",
    "EXAMPLE0",
    "0123456789ab",
]
ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
SECRET_KEY = "madeUp0nlyForTests/Zq8Wx3Kv7Jb5Hn2Gc9Rf4"


def reference_spans(text):
    matches = (
        (kind, rule, match)
        for kind, rule in PATTERNS.items()
        for match in re.finditer(rule[0], text)
    )
    spans = [
        (kind, *match.span())
        for kind, (_, group, min_length), match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_findings(text, **options):
    return [
        f"{part.kind} {text[part.start : part.end]}"
        for part in scan_texts(pa.array([text]), **options)[0]
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        part[:3] for part in scan_texts(pa.array([text]))[0] if part.base
    ] == reference_spans(text)


def test_query_reports_base_spans_without_flagging_clean_documents(spark, medium_data):
    texts = read_stored_texts(medium_data)
    rows = leaked_secrets(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pwd=k9!x", []),
        ("user=ana host=db.example", []),
        (f"just {SECRET_KEY}", []),
        ("user=ana password=${FROM_VAULT}", []),
        (f"see https://docs.example/d/{SECRET_KEY}", []),
        ("See https://example.com/docs for more. The key: practice every day.", []),
        (
            "See https://example.com/docs. The key: pr4ctice",
            ["endpoint example.com/docs.", "password pr4ctice"],
        ),
        ("host: db.example\npwd: letmein", ["endpoint db.example", "password letmein"]),
        (
            "DB_USER=ana\nDB_PWD=k9!x\nDB_HOST=db.test:54",
            ["identifier ana", "password k9!x", "endpoint db.test:54"],
        ),
        (
            "postgres://ana:k9!x@db.example/shop",
            ["identifier ana", "password k9!x", "endpoint db.example/shop"],
        ),
        (f"{ACCESS_ID}, {SECRET_KEY}", [f"access {ACCESS_ID}", f"key {SECRET_KEY}"]),
        ("login: ana token=abcdef", ["identifier ana", "assign token=abcdef"]),
        ("user=ana\r\n \r\npwd=k9!x", []),
        ("[one]\nuser=ana\n[two]\npwd=k9!x", []),
        (f"{ACCESS_ID}\n---\n{SECRET_KEY}", [f"access {ACCESS_ID}"]),
    ],
)
def test_low_confidence_parts_require_complementary_part_in_same_scope(text, expected):
    assert scan_findings(text) == expected


# Built from the fake key above to mimic real secret formats.
PEM_TEMPLATE = "-----BEGIN {0} KEY-----\n{1}\n-----END {0} KEY-----"
KEY_BLOCK = PEM_TEMPLATE.format(
    "RSA PRIVATE", f"Proc-Type: 4,ENCRYPTED\n\n{SECRET_KEY}\nQQ=="
)
TRUNCATED_KEY_BLOCK = PEM_TEMPLATE.format("PRIVATE", SECRET_KEY).rsplit("\n", 1)[0]
TOKEN_BODY = SECRET_KEY.replace("/", "")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"see\n{KEY_BLOCK}\nthanks", [f"private_key {KEY_BLOCK}"]),
        (
            f"{TRUNCATED_KEY_BLOCK}\nand so on\n{KEY_BLOCK}",
            [f"private_key {TRUNCATED_KEY_BLOCK}", f"private_key {KEY_BLOCK}"],
        ),
        (PEM_TEMPLATE.format("PUBLIC", SECRET_KEY), []),
        (PEM_TEMPLATE.format("PRIVATE", "(your key here)"), []),
        (f"use ghp_{TOKEN_BODY}.", [f"token ghp_{TOKEN_BODY}"]),
        (
            f"Bearer eyJmadeUp00.eyJmadeUp11.{TOKEN_BODY}",
            [f"token eyJmadeUp00.eyJmadeUp11.{TOKEN_BODY}"],
        ),
        (f"user=ana ghp_{TOKEN_BODY}", ["identifier ana", f"token ghp_{TOKEN_BODY}"]),
        ("ghp_" + "x" * 36, []),
    ],
)
def test_known_secret_formats_are_detected_standalone(text, expected):
    assert scan_findings(text) == expected


def test_parts_link_only_within_max_distance():
    assert scan_findings("user=ana pwd=k9!x", reach=5) == [
        "identifier ana",
        "password k9!x",
    ]
    assert scan_findings("user=ana pwd=k9!x", reach=4) == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(1, 3), st.booleans()), max_size=12
    ),
    st.integers(0, 6),
)
def test_interval_join_picks_nearest_part_and_prefers_earlier_on_tie(
    layout, max_distance
):
    ends = accumulate(gap + length for gap, length, _ in layout)
    parts = [
        Part("", end - length, end, False, "")
        for (_, length, _), end in zip(layout, ends)
    ]
    left, right = (
        [index for index, (*_, side) in enumerate(layout) if side is is_left]
        for is_left in (True, False)
    )
    gaps = [
        (max(parts[b].start - parts[a].end, parts[a].start - parts[b].end), a, b)
        for a in left
        for b in right
    ]
    nearest = {a: b for gap, a, b in sorted(gaps, reverse=True) if gap <= max_distance}
    assert dict(_nearest_interval_join(parts, left, right, max_distance)) == nearest


def test_query_adds_linked_parts_to_base_spans(spark, tmp_path):
    make_numbered_documents(spark, ["login: ana token=abcdef"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        leaked_secrets(spark, str(tmp_path)).first().spans
        == "identifier:7:10,assign:11:23"
    )


def test_long_account_list_yields_one_credential_per_account():
    (parts,) = scan_texts(
        pa.array(["\n".join(f"username=u{n} pwd=p!{n}" for n in range(5000))])
    )
    assert len(parts) == 10_000
    assert all(
        user.start == user.credential == password.credential
        for user, password in zip(parts[::2], parts[1::2])
    )


def test_redaction_uses_code_point_offsets_and_scans_full_text(spark):
    texts = ["😀 user=ana password=abcdef!rest", f"{LONG_TEXT} token={'ab' * 12}."]
    redacted = [
        row.text
        for row in redact_secrets(make_numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert redacted == ["😀 user=[IDENTIFIER] [ASSIGN]", f"{LONG_TEXT} [ASSIGN]"]


def test_edge_case_rows_have_no_spans(odd_documents, no_documents):
    rows = find_secrets(odd_documents).collect()
    assert Counter((row.doc_id, len(row.spans)) for row in rows) == Counter(
        (row[0], 0) for row in EDGE_CASE_ROWS
    )
    assert Counter(
        row[:3] for row in redact_secrets(odd_documents).collect()
    ) == Counter(EDGE_CASE_ROWS)
    assert_keeps_clashing_columns(redact_secrets(odd_documents), odd_documents)
    assert find_secrets(no_documents).collect() == []
