"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All but the last stage preserve the columns of ``docs``. See each stage and the operator it calls for how
nulls, empty and long texts, ties and duplicate rows are handled. Empty input produces empty output.

``spark-submit corpus_pipeline.py DATA OUTPUT`` builds the training set or resumes an interrupted run.
"""

from __future__ import annotations

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.llm.line_templates import drop_recurring_lines
from sparecast.llm.mixing import build_mixed_documents
from sparecast.llm.near_duplicates import drop_near_duplicates
from sparecast.llm.packing import assemble_sequences
from sparecast.llm.quality import filter_quality, train_quality_model
from sparecast.llm.queries import (
    pack_with_checksums,
    read_corpus_table,
    text_length,
    get_tokenizer_path,
    plan_weighted_mixture,
)
from sparecast.session import build_session
from sparecast.sources.scratch import RollingCheckpoint
from sparecast.sources.tables import input_fingerprint
from sparecast.sources.warehouse import Layer, Warehouse

SEQUENCES_TABLE = "training_sequences"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the hard rules or by a model trained on ``labels``, such as null or empty texts."""
    return filter_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents that become blank as a result."""
    # Pack the other columns into a struct so their names cannot collide with the operator's columns.
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    cleaned_df = drop_recurring_lines(docs.select("doc_id", "text", passthrough))
    valid_df = cleaned_df.where(
        (F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"[^ \t-\r]")
    )
    return _refresh_char_count(
        valid_df.select(
            F.col("others").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's smallest id. Blank texts are all kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's target share of words. Blank texts are dropped."""
    return _refresh_char_count(build_mixed_documents(docs, plan_weighted_mixture(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return each chunk's ids and position in a 1024-token sequence."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory.

    Each checkpoint is deleted once the next one is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs


def build_training_set(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write each stage's output and row counts to ``output_dir``, then write and return the assembled sequences.

    Stages already completed for the same ``documents`` and ``labels`` are skipped, so an interrupted run resumes.
    If the tokenizer has changed, only packing is rerun.
    """
    input_hash = input_fingerprint(spark, data_dir, "documents", "labels")
    tokenizer_hash = hashlib.sha256(Path(get_tokenizer_path()).read_bytes()).hexdigest()
    docs = read_corpus_table(spark, data_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        warehouse = Warehouse(
            spark,
            output_dir,
            f"{input_hash} {tokenizer_hash}" if stage is pack_sequences else input_hash,
        )
        resuming = resuming and warehouse.is_finished(Layer.PROCESSED, name)
        if not resuming:
            with warehouse.draft(
                Layer.PROCESSED, name, stage(spark, docs, data_dir)
            ) as result_df:
                warehouse.report(name, rows_in=docs.count(), rows_out=result_df.count())
        docs = warehouse.read(Layer.PROCESSED, name)
    if resuming and warehouse.is_finished(Layer.FINAL, SEQUENCES_TABLE):
        return warehouse.read(Layer.FINAL, SEQUENCES_TABLE)
    return warehouse.write(Layer.FINAL, SEQUENCES_TABLE, assemble_sequences(docs))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    build_training_set(build_session(), args.data_dir, args.output_dir)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", text_length()) if "n_chars" in docs.columns else docs
    )


if __name__ == "__main__":
    main()
