"""Tests for template-based line removal, using a reference implementation and worked examples."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from sparecast.llm.line_templates import (
    TemplateSettings,
    drop_recurring_lines,
    find_recurring_templates,
)
from sparecast.llm.queries import boilerplate_removal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    documents,
    make_numbered_documents,
    generate_text,
    read_stored_texts,
    split_words,
)


def reference_parse(line):
    """Return a line's tokens and fields, each tagged with leaf key and position, and the required fixed-token count."""
    words = split_words(line)
    masked = [None if re.search("[0-9@]|://", word) else word for word in words]
    n_fixed = min(len(words), max(4, -(-7 * len(words) // 10)))
    if 2 * masked.count(None) > len(words):
        masked, n_fixed = words, len(words)
    leaf_key = (len(words), *masked[:2])
    suffix = masked[2:]
    n_fields = len(words) - n_fixed + 1
    fields = [
        (
            leaf_key,
            n,
            *suffix[len(suffix) * n // n_fields : len(suffix) * (n + 1) // n_fields],
        )
        for n in range(n_fields)
    ]
    return [(leaf_key, *token) for token in enumerate(masked)], fields, n_fixed


def reference_clean(texts):
    """Return the lines that remain after boilerplate removal, keyed by document ID."""
    lines = [
        (n, line, *reference_parse(line))
        for n, text in texts.items()
        for line in text.split("\n")
        if split_words(line)
    ]
    field_counts = Counter(field for *_, fields, _ in lines for field in fields)
    candidates = [line for line in lines if max(map(field_counts.get, line[3])) >= 5]
    token_counts = Counter(token for line in candidates for token in line[2])
    templates = {}
    doc_ids_by_template = defaultdict(set)
    for doc_id, line, tokens, _, n_fixed in candidates:
        min_count = sorted(map(token_counts.get, tokens))[-n_fixed]
        templates[line] = tuple(
            token for token in tokens if token_counts[token] >= min_count
        )
        doc_ids_by_template[templates[line]].add(doc_id)
    first_doc_ids = {
        line: min(doc_ids_by_template[template])
        for line, template in templates.items()
        if len(doc_ids_by_template[template]) >= 5
    }
    return {
        n: [line for line in text.split("\n") if first_doc_ids.get(line, n) == n]
        for n, text in texts.items()
    }


def collect_cleaned_texts(df):
    return [row.text for row in df.orderBy("doc_id").collect()]


def test_query_matches_reference_implementation(spark, medium_data):
    expected = reference_clean(texts := read_stored_texts(medium_data))
    rows = boilerplate_removal(spark, medium_data).collect()
    assert len(rows) == len(texts) and sum(row.n_dropped_lines for row in rows) > 100
    for row in rows:
        lines = texts[row.doc_id].split("\n")
        expected_lines = expected[row.doc_id]
        assert (row.text, row.n_chars, row.n_dropped_lines) == (
            "\n".join(expected_lines),
            len(row.text),
            len(lines) - len(expected_lines),
        )


def test_generalises_numbers_names_and_urls_but_preserves_prose_and_numeric_lines(
    spark, like_a_cluster
):
    def make_boilerplate(n):
        name, topic = generate_text(("name", n), 2).split()
        return [
            f"Page {n} of 12",
            f"Posted by {name} and filed under {topic} today",
            f"{n} views at http://{name}",
        ]

    bodies = [
        f"{generate_text(n, 30)}\n\n{n} {n + 1}.5 {n * 7}\nOf the {generate_text(n, 1)}"
        for n in range(6)
    ]
    texts = ["\n".join([body, *make_boilerplate(n)]) for n, body in enumerate(bodies)]
    assert collect_cleaned_texts(
        drop_recurring_lines(make_numbered_documents(spark, texts))
    ) == [texts[0], *bodies[1:]]
    assert (
        collect_cleaned_texts(
            drop_recurring_lines(
                make_numbered_documents(spark, texts),
                TemplateSettings(keep_first=False),
            )
        )
        == bodies
    )
    template_counts = dict(
        find_recurring_templates(make_numbered_documents(spark, texts)).collect()
    )
    assert template_counts == {
        "Page <*> of 12": 6,
        "Posted by <*> and filed under <*> today": 6,
        "<*> views at <*>": 6,
    }


def test_templates_allow_wildcards_at_any_position_if_most_tokens_are_fixed(spark):
    def make_notice(seed, n):
        words = ["Dear", "reader", *generate_text(seed, 20).split()]
        words[3::5] = [
            generate_text(("name", n), 1),
            ("north", "south")[n % 2],
            *generate_text(("place", n), 2).split(),
        ]
        return " ".join(words)

    bodies = [
        f"{generate_text('shared', 620)} {generate_text(n, 380)}" for n in range(12)
    ]
    texts = [
        f"{make_notice('one', n)}\n{body}\n{make_notice('other', n)} again"
        for n, body in enumerate(bodies)
    ]
    expected = [texts[0], *bodies[1:]]
    assert (
        collect_cleaned_texts(
            drop_recurring_lines(make_numbered_documents(spark, texts))
        )
        == expected
    )
    assert [
        "\n".join(lines) for lines in reference_clean(dict(enumerate(texts))).values()
    ] == expected


def test_template_frequency_counts_distinct_documents(spark):
    rows = [(n, "in four\nin four\nin five") for n in (1, 2, 3, 4, 4)] + [
        (None, "in five\n" * 30_000 + "end")
    ]
    actual = Counter(
        drop_recurring_lines(documents(spark, rows))
        .select("doc_id", "text", "n_dropped_lines")
        .collect()
    )
    cleaned_rows = [(n, "in four\nin four", 1) for n in (2, 3, 4, 4)]
    assert actual == Counter([(1, rows[0][1], 0), *cleaned_rows, (None, "end", 30_000)])


def test_text_is_empty_when_all_lines_are_dropped(spark):
    assert collect_cleaned_texts(
        drop_recurring_lines(make_numbered_documents(spark, ["same old line"] * 5))
    ) == ["same old line", "", "", "", ""]


def test_edge_case_rows_pass_through_unchanged(odd_documents, no_documents):
    result_df = drop_recurring_lines(
        odd_documents.selectExpr("*", "'stale' AS n_dropped_lines")
    )
    assert Counter((*row[:3], row[-1]) for row in result_df.collect()) == Counter(
        (*row, 0) for row in EDGE_CASE_ROWS
    )
    assert_keeps_clashing_columns(result_df, odd_documents)
    assert (
        drop_recurring_lines(no_documents).collect()
        == find_recurring_templates(odd_documents).collect()
        == []
    )
