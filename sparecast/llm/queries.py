"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.llm import credentials, pii_candidates
from sparecast.llm.lexical_search import rank_documents
from sparecast.llm.line_templates import drop_recurring_lines
from sparecast.llm.mixing import MixturePlan, assign_cyclic_weights, plan_mixture
from sparecast.llm.near_duplicates import NearDuplicateSettings, group_near_duplicates
from sparecast.llm.packing import pack_documents
from sparecast.llm.perspectives import rotate_perspectives
from sparecast.llm.pii import find_personal_data, train_pii_model
from sparecast.llm.pseudo_likelihood import score_against_corpus
from sparecast.llm.quality import assess_quality, train_quality_model
from sparecast.llm.simhash import group_by_simhash
from sparecast.llm.spans import summarise_spans
from sparecast.llm.threshold_search import quantize, top_inner_products

TOKENIZER_FILENAME = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation into one chat example per participant's perspective, with a loss mask."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document without exposing their content."""
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = find_personal_data(documents, train_pii_model(documents))
    return summarise_spans(findings, pii_candidates.KINDS, pii_candidates.BASE_KINDS)


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    return score_against_corpus(read_corpus_table(spark, data_dir, "documents"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents, and count the lines removed from each document."""
    return drop_recurring_lines(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumn("n_chars", text_length())


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 1024-token sequences, with a checksum instead of token ids."""
    return pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the exact top ``k`` inner products for each embedding whose id is a multiple of ``query_step``.

    Embeddings are quantized in steps of 1/64.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", 64)
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % query_step == 0), vectors, k
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, similarity_pct: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document that each group retains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(
        documents, NearDuplicateSettings(similarity_pct=similarity_pct)
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets and related credential fields in each document without exposing their content."""
    findings = credentials.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return summarise_spans(findings, credentials.KINDS, credentials.BASE_KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the weighted source mixture takes from each document."""
    return plan_weighted_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).usage()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the hard rules and the model trained on ``labels``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return assess_quality(
        documents,
        train_quality_model(documents, read_corpus_table(spark, data_dir, "labels")),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = group_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_rankings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` documents by BM25 for each benchmark item, as candidates for test set contamination."""
    items = read_corpus_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    ranked = rank_documents(items, read_corpus_table(spark, data_dir, "documents"), k)
    return ranked.withColumnRenamed("query_id", "item_id")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_length() -> Column:
    """Return the expression that recomputes ``n_chars`` after the text is modified."""
    return F.length("text").cast("long")


def plan_weighted_mixture(documents: DataFrame) -> MixturePlan:
    """Plan a mixture 1.5 times the corpus size, cycling through ``SOURCE_WEIGHTS`` and using no source more than twice."""
    return plan_mixture(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to ``TOKENIZER_FILENAME``. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences and add a CRC-32 checksum of each piece's token ids."""
    pieces = pack_documents(documents, get_tokenizer_path(tokenizer_dir))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )
