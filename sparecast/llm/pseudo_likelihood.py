"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a network trained on the corpus.

Each word is masked in turn and predicted from its left and right context; a document's score is the sum of those
log-probabilities. The network first predicts a token: either a frequent word or the shape (hash bucket) of an
out-of-vocabulary word. For a shape, it also predicts four hash digits of the word. These adjust the word's relative
frequency within its shape, which comes from its exact count in the lexicon, a word count table that covers the whole
corpus and grows with it. Every word of every document is a training target. Training uses parameter averaging: each
task updates the weights on its own shard, and Spark averages the updates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    sizes_to_segment_ids,
    to_binary,
)
from sparecast.llm.tasks import (
    Batches,
    Columns,
    compute_text_columns,
    select_id_and_text,
    map_batches,
    map_groups,
    iter_text_chunks,
)
from sparecast.llm.window_network import (
    BASE,
    N_DIGITS,
    TOKEN_BITS,
    WindowNetwork,
    compute_frequency_classes,
    extract_token_ids,
)
from sparecast.llm.words import Words
from sparecast.sources.scratch import materialize

# Out-of-vocabulary words are hashed into this many shape tokens by their first byte and last two bytes.
N_WORD_SHAPES = 1024
TOKEN_DTYPE = np.dtype("<u4")
TOKEN_CHUNK_BYTES = 1 << 20
# Weight updates are quantized to integer multiples of this, so summation order cannot affect the model.
WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model size and training hyperparameters.

    An epoch covers every word of every document in ``averagings`` parameter averaging steps. Each step uses one shard
    per ``shard_words`` words, so the model depends on the data and the seed but not on the cluster.

    A word is common if its relative frequency exceeds ``1 / common_words``, so there are fewer than ``common_words``
    of them. Their counts are sent to every task, which keeps hot keys out of the join. This does not affect scores.
    """

    vocabulary_size: int = 4096
    n_classes: int = 48
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    epochs: int = 1
    averagings: int = 3
    batch_size: int = 8192
    learning_rate: float = 0.1
    shard_words: int = 4_000_000
    common_words: int = 2_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.vocabulary_size + N_WORD_SHAPES >= 2**TOKEN_BITS:
            raise ValueError(
                f"vocabulary_size must be below {2**TOKEN_BITS - N_WORD_SHAPES}"
            )


@dataclass(frozen=True)
class Vocabulary:
    """The subset of the lexicon that is sent to every task.

    Tokens are sorted by descending count. Each key identifies a frequent word or a shape shared by ``n_members`` words.
    ``common`` maps the key of each common word to its count.
    """

    keys: np.ndarray
    counts: np.ndarray
    n_members: np.ndarray
    common: pd.Series

    def encode(self, texts: pa.Array) -> Columns:
        """Encode each text as packed tokens and digits, summed log-counts of common words, and keys of rare words."""
        words = Words(texts)
        keys = _compute_word_keys(words)
        codes = words.codes
        word_ids = self._tokens.get_indexer(keys)
        shape_ids = self._tokens.get_indexer(np.arange(N_WORD_SHAPES))
        counts = self.common.reindex(keys, fill_value=0).to_numpy()
        is_rare = (counts == 0)[codes]
        log_counts = _log_counts(counts)[codes]
        tokens = np.where(
            word_ids >= 0,
            word_ids,
            shape_ids[keys % N_WORD_SHAPES] | keys // N_WORD_SHAPES << TOKEN_BITS,
        )
        return {
            "tokens": to_binary(tokens.astype(TOKEN_DTYPE)[codes], words.bounds),
            "common_log_counts": np.bincount(
                sizes_to_segment_ids(words.counts), log_counts, len(texts)
            ),
            "rare_keys": pa.ListArray.from_arrays(
                sizes_to_offsets(is_rare)[words.bounds], keys[codes[is_rare]]
            ),
        }

    @cached_property
    def _tokens(self) -> pd.Index:
        return pd.Index(self.keys)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network, its weights, and the corpus ``lexicon``, which remains a distributed DataFrame."""

    lexicon: DataFrame
    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray


def train_language_model(
    documents: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> MaskedLanguageModel:
    """Train a model on all documents, e.g. a trusted corpus. If there are no words, all shapes are equally likely."""
    lexicon = count_words(documents)
    vocabulary = build_vocabulary(lexicon, settings)
    return _train_on_encoded(
        _encode_documents(documents, vocabulary), lexicon, vocabulary, settings
    )


def score_documents(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` (natural log) and ``pseudo_perplexity`` for each row.

    Texts are never truncated, and words missing from the lexicon get a count of 1. A null or empty text has a
    log-likelihood of 0 and a null perplexity. Identical texts get the same score up to rounding. Duplicate rows and
    null ids are scored normally, extra columns are ignored, and empty input gives empty output. No text is shuffled.
    """
    return _score_encoded(_encode_documents(documents, model.vocabulary), model)


def score_against_corpus(
    documents: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> DataFrame:
    """Train on the documents and score them as in ``score_documents``, encoding the texts only once."""
    lexicon = count_words(documents)
    vocabulary = build_vocabulary(lexicon, settings)
    encoded = _encode_documents(documents, vocabulary)
    return _score_encoded(
        encoded, _train_on_encoded(encoded, lexicon, vocabulary, settings)
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Build the corpus lexicon: a 64-bit ``key`` and a count ``n`` for each distinct word."""
    partial_counts = map_batches(
        select_id_and_text(documents).select("text"),
        _count_partition_words,
        "key long, n long",
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))


def build_vocabulary(
    lexicon: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> Vocabulary:
    """Assign tokens to the most frequent words, breaking ties by hash, and to the shapes of all other words."""
    top_words = (
        lexicon.orderBy(F.desc("n"), "key").limit(settings.vocabulary_size).toArrow()
    )
    shape_totals = np.zeros((N_WORD_SHAPES, 2), np.int64)
    for shape, *totals in (
        lexicon.groupBy(F.pmod("key", F.lit(N_WORD_SHAPES)))
        .agg(F.sum("n"), F.count("n"))
        .collect()
    ):
        shape_totals[shape] = totals
    common = lexicon.where(
        F.col("n") > max(1, int(shape_totals[:, 0].sum()) // settings.common_words)
    ).toArrow()
    keys = top_words["key"].to_numpy()
    counts = top_words["n"].to_numpy()
    word_totals = np.column_stack([counts, np.ones_like(counts)])
    np.subtract.at(shape_totals, keys % N_WORD_SHAPES, word_totals)
    keys = np.append(keys, np.arange(N_WORD_SHAPES))
    totals = np.vstack([word_totals, shape_totals])
    order = np.argsort(-totals[:, 0], kind="stable")
    return Vocabulary(
        keys[order],
        *totals[order].T,
        pd.Series(common["n"].to_numpy(), common["key"].to_numpy()),
    )


def _log_counts(counts: np.ndarray) -> np.ndarray:
    """Return log-counts as float32, so that their float64 sums are exact in any order."""
    return np.log(np.maximum(counts, 1)).astype(np.float32)


def _compute_word_keys(words: Words) -> np.ndarray:
    """Compute a hash key for each distinct word, with its shape in the lowest bits and its four digits above them.

    Three digits encode the word's length, the two bytes after its first byte, and the two bytes before its last two.
    The fourth comes from the hash of the whole word.
    """
    data, bounds = from_binary(words.distinct)
    first, last = bounds[:-1], bounds[1:] - 1

    def hash_bytes_at(*positions: np.ndarray) -> np.ndarray:
        return mix64(
            256 ** np.arange(len(positions))[::-1]
            @ data[np.clip(positions, first, last)].astype(np.int64)
        )

    keys = words.distinct_hashes
    for digit in (
        hash_bytes_at(last - 3, last - 2),
        hash_bytes_at(first + 1, first + 2),
        (last - first).view(np.uint64),
    ):
        keys = keys * BASE + digit % BASE
    return (
        keys * N_WORD_SHAPES + hash_bytes_at(first, last - 1, last) % N_WORD_SHAPES
    ).view(np.int64)


def _compute_digit_frequencies(
    lexicon: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Return relative digit frequencies per shape, indexed by position, value and token. Word tokens get zeros."""

    def flat_index(
        key: Column | np.ndarray, digits: Column | np.ndarray, position: int
    ) -> Column | np.ndarray:
        return (position * BASE + digits % BASE) * N_WORD_SHAPES + key % N_WORD_SHAPES

    low_bits = F.pmod("key", F.lit(N_WORD_SHAPES * BASE**N_DIGITS))
    divisors = [N_WORD_SHAPES * BASE**n for n in range(N_DIGITS)]
    indices = F.array(
        *(
            flat_index(low_bits, F.floor(low_bits / divisor), position)
            for position, divisor in enumerate(divisors)
        )
    )
    totals = (
        lexicon.select("n", F.explode(indices).alias("cell"))
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((N_DIGITS, BASE, N_WORD_SHAPES), np.int64)
    keys = vocabulary.keys
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    is_shape = keys == keys % N_WORD_SHAPES
    for position, divisor in enumerate(divisors):
        np.subtract.at(
            counts.reshape(-1),
            flat_index(keys, keys // divisor, position),
            vocabulary.counts * ~is_shape,
        )
    return np.ascontiguousarray(
        counts[..., keys % N_WORD_SHAPES] * is_shape / np.maximum(vocabulary.counts, 1),
        np.float32,
    )


def _count_partition_words(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        words = Words(chunk["text"])
        yield {"key": _compute_word_keys(words), "n": np.bincount(words.codes)}


def _encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the texts and materialize the result, so that ``row`` ids stay stable across task retries."""
    schema = "tokens binary, common_log_counts double, rare_keys array<long>"
    encoded = compute_text_columns(documents, vocabulary.encode, schema)
    return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))


def _train_on_encoded(
    encoded: DataFrame,
    lexicon: DataFrame,
    vocabulary: Vocabulary,
    settings: LanguageModelSettings,
) -> MaskedLanguageModel:
    classes = compute_frequency_classes(vocabulary.counts, settings.n_classes)
    sizes = settings.reach, settings.embedding_size, settings.hidden_size
    network = WindowNetwork(
        classes, _compute_digit_frequencies(lexicon, vocabulary), *sizes
    )
    weights = network.initial_weights(vocabulary.counts, settings.seed)
    n_shards = max(
        1,
        math.ceil(
            vocabulary.counts.sum() / (settings.averagings * settings.shard_words)
        ),
    )
    for step in range(settings.epochs * settings.averagings):
        epoch, epoch_step = divmod(step, settings.averagings)
        row_hash = F.xxhash64("doc_id", "tokens", F.lit(settings.seed), F.lit(epoch))
        step_rows = encoded.select("tokens", row_hash.alias("lot")).where(
            F.pmod("lot", F.lit(settings.averagings)) == epoch_step
        )
        shards = step_rows.withColumn("shard", F.pmod(F.hash("lot"), F.lit(n_shards)))
        train_fn = partial(
            _train_shard, network=network, start=weights, settings=settings
        )
        deltas = map_groups(shards, ["shard"], train_fn, "change array<int>").select(
            F.posexplode("change")
        )
        mean_deltas = (
            deltas.groupBy("pos")
            .agg((F.sum("col") / F.count("col")).alias("mean"))
            .toArrow()
        )
        weights = weights.copy()
        weights[mean_deltas["pos"].to_numpy()] += (
            mean_deltas["mean"].to_numpy() * WEIGHT_UNIT
        )
    return MaskedLanguageModel(lexicon, vocabulary, network, weights)


def _train_shard(
    shard: pa.Table,
    network: WindowNetwork,
    start: np.ndarray,
    settings: LanguageModelSettings,
) -> Columns:
    """Run one AdaGrad pass over a shard and return the quantized weight deltas."""
    weights = start.copy()
    grad_sq_sum = np.ones_like(start)
    for chunk in iter_text_chunks(
        shard.sort_by("lot").combine_chunks().to_batches(), "tokens", TOKEN_CHUNK_BYTES
    ):
        padded, positions = network.pad(*from_binary(chunk["tokens"], TOKEN_DTYPE))
        masked_positions = np.random.default_rng(
            chunk["lot"][0].as_py() % 2**64
        ).permutation(positions)
        for offset in range(0, len(masked_positions), settings.batch_size):
            gradient = network.gradient(
                weights, padded, masked_positions[offset : offset + settings.batch_size]
            )
            grad_sq_sum += gradient * gradient
            weights -= settings.learning_rate * gradient / np.sqrt(grad_sq_sum)
    return {"change": [np.rint((weights - start) / WEIGHT_UNIT).astype(np.int32)]}


def _score_encoded(encoded: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Score each row as the sum over its words of: network log-probability - log count(token) + log count(word)."""
    score_fn = partial(
        _score_partition,
        network=model.network,
        weights=model.weights,
        token_counts=model.vocabulary.counts,
    )
    partial_scores = map_batches(
        encoded.drop("rare_keys"),
        score_fn,
        "row long, doc_id long, n_tokens long, subtotal double",
    )
    # Words that occur once contribute log(1) = 0, so most of the lexicon can be filtered out before the join.
    log_counts = model.lexicon.where(F.col("n") > 1).select(
        "key", F.log("n").cast("float").alias("log_count")
    )
    rare_words = encoded.select("row", F.explode("rare_keys").alias("key")).join(
        log_counts.hint("shuffle_hash"), "key"
    )
    rare_totals = rare_words.groupBy("row").agg(
        F.sum("log_count").alias("rare_log_counts")
    )
    total = F.col("subtotal") + F.coalesce("rare_log_counts", F.lit(0.0))
    return partial_scores.join(rare_totals.hint("shuffle_hash"), "row", "left").select(
        "doc_id",
        "n_tokens",
        total.alias("pseudo_log_likelihood"),
        F.exp(-F.try_divide(total, "n_tokens")).alias("pseudo_perplexity"),
    )


def _score_partition(
    batches: Batches,
    network: WindowNetwork,
    weights: np.ndarray,
    token_counts: np.ndarray,
) -> Iterator[Columns]:
    """Yield each row's partial score, which excludes the log-counts of its rare words."""
    log_counts = _log_counts(token_counts)
    for chunk in iter_text_chunks(batches, "tokens", TOKEN_CHUNK_BYTES):
        tokens, bounds = from_binary(chunk["tokens"], TOKEN_DTYPE)
        sizes = np.diff(bounds)
        word_scores = (
            network.log_probabilities(weights, *network.pad(tokens, bounds))
            - log_counts[extract_token_ids(tokens)]
        )
        subtotal = (
            np.bincount(sizes_to_segment_ids(sizes), word_scores, len(sizes))
            + chunk["common_log_counts"].to_numpy()
        )
        yield {
            "row": chunk["row"],
            "doc_id": chunk["doc_id"],
            "n_tokens": sizes,
            "subtotal": subtotal,
        }
