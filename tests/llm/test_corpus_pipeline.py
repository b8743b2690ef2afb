"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparecast.llm.queries import TOKENIZER_FILENAME
from sparecast.sources.scratch import materialize
from sparecast.sources.warehouse import Layer, Warehouse
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.stopping import SimulatedCrash, stopped_before_publishing

FOOTER = "\nAll rights reserved since {}"


def write_data_folder(spark, path, rows, labels=()):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, tmp_path):
    bodies = {n: generate_text(n, 200) for n in range(30)}
    # Synthetic text, deliberately corrupted.
    low_quality = {n: generate_text(n, 200).replace(" ", "### ") for n in range(30, 45)}
    edge_cases = {50: bodies[3], 51: f"{bodies[4]} appended", 52: "too short", 53: None}
    texts = {
        n: body + FOOTER.format(1990 + n) for n, body in (bodies | low_quality).items()
    } | edge_cases
    labels = [(n, int(n < 30)) for n in range(20, 40)]
    data_dir = write_data_folder(
        spark, tmp_path, [(n, text, "abc"[n % 3]) for n, text in texts.items()], labels
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == [
            ("doc_id", "bigint"),
            ("text", "string"),
            ("source", "string"),
            ("n_chars", "bigint"),
        ]
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    filtered, line_deduped, near_deduped, mixed, packed = results

    assert (
        {row.doc_id for row in filtered}
        == {row.doc_id for row in line_deduped}
        == {*bodies, 50, 51}
    )
    assert {row.doc_id: row.text for row in near_deduped} == bodies | {0: texts[0]}
    assert Counter(row.source for row in mixed for _ in split_words(row.text)) == {
        "a": 4010,
        "b": 1666,
        "c": 3332,
    }
    assert all(row.n_chars == len(row.text) for row in (*line_deduped, *mixed))
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert sorted(
        row[:5] for row in corpus_pipeline.run(spark, data_dir).collect()
    ) == sorted(row[:5] for row in packed)


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("quality_rules", {1, 2, 3, -7, 9}),
        ("line_dedup", set()),
        ("near_dedup", set()),
        ("source_mixing", {1, 2, 3}),
        ("best_fit_packing", set()),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, odd_documents, name, gone):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, odd_documents, write_data_folder(spark, tmp_path, [])
    )
    assert {row.doc_id for row in result_df.collect()} == {
        row[0] for row in EDGE_CASE_ROWS
    } - gone
    if name != "best_fit_packing":
        assert_keeps_clashing_columns(result_df, odd_documents)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )


def test_build_reruns_only_incomplete_or_stale_stages(
    spark, tmp_path, output, monkeypatch
):
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [(n, generate_text(n % 5, 20 if n == 6 else 200), "a") for n in range(7)],
    )
    with stopped_before_publishing("source_mixing/v00001"), pytest.raises(
        SimulatedCrash
    ):
        corpus_pipeline.build_training_set(spark, data_dir, output)
    sequences_df = corpus_pipeline.build_training_set(spark, data_dir, output)
    assert {doc_id for row in sequences_df.collect() for doc_id in row.doc_ids} == set(
        range(5)
    )
    assert (
        corpus_pipeline.build_training_set(spark, data_dir, output).inputFiles()
        == sequences_df.inputFiles()
    )

    (tmp_path / TOKENIZER_FILENAME).symlink_to(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    repacked_df = corpus_pipeline.build_training_set(spark, data_dir, output)
    assert {row.token_ids for row in repacked_df.collect()} != {
        row.token_ids for row in sequences_df.collect()
    }

    warehouse = Warehouse(spark, output)
    for name, rows_in, rows_out in (
        ("quality_rules", 7, 6),
        ("line_dedup", 6, 6),
        ("near_dedup", 6, 5),
    ):
        assert (
            warehouse.versions(Layer.PROCESSED, name).current().folder.name == "v00001"
        )
        assert warehouse.read_document(Layer.REPORTS, name) == {
            "rows_in": rows_in,
            "rows_out": rows_out,
        }
