"""Finding personal data. Every address and number here is made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.llm import pii
from sparecast.llm.pii import (
    find_personal_data,
    fit_pii_model,
    redact_personal_data,
    scan_texts,
    train_pii_model,
)
from sparecast.llm.pii_candidates import Page, find_base_spans, generate_candidates
from sparecast.llm.pii_examples import generate_examples
from sparecast.llm.queries import personal_data
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    make_numbered_documents,
    generate_text,
    read_stored_texts,
)
from tests.llm.pii_sentences import NON_PII_SENTENCES, PII_SENTENCES

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "é",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1.2",
    "255.",
    "256",
    "0000",
    "4242 4242",
    "+49 30",
]


def reference_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in reversed(re.findall("[0-9]", match[0]))]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            invalid_by_kind = {
                "ip": kind == "ip" and max(map(int, match[0].split("."))) > 255,
                "card": not 12 <= len(digits) <= 19 or luhn_sum % 10,
                "phone": not 9 <= len(digits) <= 15,
            }
            spans += [] if invalid_by_kind.get(kind) else [(kind, *match.span())]
    return spans


@pytest.fixture(scope="module")
def model():
    return fit_pii_model(
        generate_examples([generate_text(n, 25) for n in range(200)], 6000)
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert find_base_spans(text) == reference_spans(text)


def test_query_reports_base_spans_and_does_not_flag_clean_documents(spark, medium_data):
    texts = read_stored_texts(medium_data)
    rows = personal_data(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[1])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)


def test_precision_recall_and_calibration_on_held_out_examples(model):
    examples = generate_examples(
        [generate_text(-n, 25) for n in range(1, 200)], 2000, seed=1
    )
    scan_results = list(
        zip(
            examples,
            scan_texts(pa.array([example.text for example in examples]), model),
        )
    )
    predictions = [
        (f[:3] in example.spans, f.probability)
        for example, findings in scan_results
        for f in findings
        if not f.base
    ]
    detected = [
        span in {f[:3] for f in findings}
        for example, findings in scan_results
        for span in example.spans
    ]
    precision, confidence = (
        sum(values) / len(predictions) for values in zip(*predictions)
    )
    assert sum(detected) / len(detected) > 0.97 and precision > 0.97
    assert confidence == pytest.approx(precision, abs=0.03)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "mail jo.ann [at] example [dot] org today",
            ["email jo.ann [at] example [dot] org"],
        ),
        ("reach us on (212) 555-0147, thanks", ["phone (212) 555-0147"]),
        (
            "seen +1 (212) 555-0147 203.0.113.77 today",
            ["phone +1 (212) 555-0147", "ip 203.0.113.77"],
        ),
        (
            "row 2024-03-15 212-555-0147 219-09-9999 ok",
            ["phone 212-555-0147", "ssn 219-09-9999"],
        ),
        ("Phone: 2125550147", ["phone 2125550147"]),
        ("Order 2125550147", []),
        ("Part 331-200-1234", []),
        (
            "pay to DE89 3704 0044 0532 0130 00 soon",
            ["iban DE89 3704 0044 0532 0130 00"],
        ),
        ("filed as 219-09-9999 last year", ["ssn 219-09-9999"]),
        ("seen at 2001:db8::8a2e:370:7334 twice", ["ip 2001:db8::8a2e:370:7334"]),
        ("on 2024-03-15 at 12:30:45, 1 250 000 units of version 10.0.19041.388", []),
    ],
)
def test_classifies_by_format_and_context(model, text, expected):
    (findings,) = scan_texts(pa.array([text]), model)
    assert [
        f"{finding.kind} {text[finding.start : finding.end]}" for finding in findings
    ] == expected


def test_model_generalises_beyond_generated_examples(model):
    texts = pa.array([re.sub("[«»]", "", sentence) for sentence in PII_SENTENCES])
    detected = [
        any(
            finding.start <= sentence.index("«")
            and finding.end >= sentence.index("»") - 1
            for finding in findings
        )
        for sentence, findings in zip(PII_SENTENCES, scan_texts(texts, model))
    ]
    false_positives = list(map(bool, scan_texts(pa.array(NON_PII_SENTENCES), model)))
    assert sum(detected) >= 0.85 * len(PII_SENTENCES) and sum(
        false_positives
    ) <= 0.15 * len(NON_PII_SENTENCES)


def test_generates_overlapping_candidates():
    page = Page(["219-09-9999 1234"])
    candidates = {
        candidate
        for block in generate_candidates(page)
        for _, candidate in page.locate(block)
    }
    assert {
        ("phone", 0, 11),
        ("ssn", 0, 11),
        ("phone", 4, 16),
        ("card", 0, 16),
    } <= candidates


def test_redaction_uses_code_point_offsets_and_scans_entire_text(spark, model):
    texts = [
        "😀 zoé.a@example.com, 10.0.0.1 or 10.0.0.256",
        f"{LONG_TEXT} +1 (212) 555-0147",
    ]
    actual = [
        row.text
        for row in redact_personal_data(make_numbered_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == ["😀 [EMAIL], [IP] or 10.0.0.256", f"{LONG_TEXT} [PHONE]"]


def test_edge_case_rows_have_no_spans(odd_documents, no_documents):
    model = train_pii_model(odd_documents, n_examples=300)
    rows = find_personal_data(odd_documents, model).collect()
    assert Counter((row.doc_id, len(row.spans)) for row in rows) == Counter(
        (row[0], 0) for row in EDGE_CASE_ROWS
    )
    redacted_df = redact_personal_data(odd_documents, model)
    assert Counter(row[:3] for row in redacted_df.collect()) == Counter(EDGE_CASE_ROWS)
    assert_keeps_clashing_columns(redacted_df, odd_documents)
    assert (
        find_personal_data(
            no_documents, train_pii_model(no_documents, n_examples=20)
        ).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 12), st.integers(1, 4), st.sampled_from([0.6, 0.9])),
        max_size=10,
    )
)
def test_overlaps_are_resolved_by_probability_then_length_then_position(spans):
    remaining, expected = set(spans), []
    while remaining:
        start, length, _ = max(remaining, key=lambda span: (span[2], span[1], -span[0]))
        expected.append((start, start + length))
        remaining = {
            span
            for span in remaining
            if span[0] >= start + length or span[0] + span[1] <= start
        }
    findings = [
        pii.Finding("phone", start, start + length, False, probability)
        for start, length, probability in spans
    ]
    assert [
        finding[1:3] for finding in pii._select_findings("x" * 16, findings)
    ] == sorted(expected)


def test_query_adds_model_spans_to_base_spans(spark, tmp_path):
    make_numbered_documents(
        spark, ["Please call (202) 555-0147 today.", generate_text(0, 60)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    row = personal_data(spark, str(tmp_path)).where("doc_id = 0").first()
    assert (row.n_phone, row.spans) == (0, "phone:12:26")
