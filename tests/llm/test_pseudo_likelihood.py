"""Tests for the masked language model: numerical correctness, word counts and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from sparecast.llm.arrays import from_binary
from sparecast.llm.pseudo_likelihood import (
    TOKEN_DTYPE,
    LanguageModelSettings,
    build_vocabulary,
    count_words,
    score_against_corpus,
    score_documents,
    train_language_model,
)
from sparecast.llm.queries import pseudo_likelihoods, read_corpus_table
from sparecast.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    read_stored_texts,
    split_words,
)

# Three words share token 6. Maps each word's digits to its share of that token.
SHARING = {0x0123: 0.5, 0x0923: 0.3, 0xF124: 0.2}
DIGIT_SHARES = np.zeros((4, 16, 7))
DIGIT_SHARES[..., 6] = sum(
    share * np.eye(16)[digits >> 4 * np.arange(4) & 15]
    for digits, share in SHARING.items()
)
NETWORK = WindowNetwork(
    np.array([0, 1, 3, 7]), DIGIT_SHARES, reach=2, embedding_size=3, hidden_size=4
)
WEIGHTS = np.random.default_rng(0).normal(
    0, 0.7, len(NETWORK.initial_weights(np.ones(7), 0))
)
SMALL_MODEL_SETTINGS = LanguageModelSettings(
    vocabulary_size=100, averagings=2, batch_size=128, shard_words=8000
)


def log_probabilities(*sequences):
    offsets = np.cumsum([0, *map(len, sequences)])
    return NETWORK.log_probabilities(
        WEIGHTS, *NETWORK.pad(np.concatenate(sequences), offsets)
    )


def reference_score(model, counts, words):
    """Compute a text's pseudo-log-likelihood with an unbatched forward pass per word."""
    network = model.network
    unique_words = list({*counts, *words})
    layers = network._layers(model.weights)
    outputs = ("class", "token", "digit")
    codes = dict(
        zip(
            unique_words,
            from_binary(
                model.vocabulary.encode(pa.array(unique_words))["tokens"], TOKEN_DTYPE
            )[0].tolist(),
        )
    )
    token_ids = {word: code % 2**16 for word, code in codes.items()}
    digits = {
        word: [16 * n + code // 16 ** (4 + n) % 16 for n in range(4)]
        for word, code in codes.items()
    }
    padded = (
        [network.n_tokens] * 2
        + [token_ids[word] for word in words]
        + [network.n_tokens] * 2
    )
    score = 0
    for position, word in enumerate(words):
        inputs = np.concatenate(
            [layers["embedding"][padded[position + offset]] for offset in (0, 1, 3, 4)]
        )
        hidden = np.tanh(inputs @ layers["hidden"] + layers["hidden_bias"])
        exp_logits = {
            name: np.exp(layers[name] @ hidden + layers[f"{name}_bias"][:, 0])
            for name in outputs
        }
        class_id = np.searchsorted(network.class_bounds, token_ids[word], "right") - 1
        score += math.log(exp_logits["class"][class_id] / exp_logits["class"].sum())
        score += math.log(
            exp_logits["token"][token_ids[word]]
            / exp_logits["token"][
                slice(*network.class_bounds[class_id : class_id + 2])
            ].sum()
        )
        word_weights = {
            other: (counts[other] or 1) * exp_logits["digit"][digits[other]]
            for other in unique_words
        }
        score += math.log(
            np.mean(
                word_weights[word]
                / sum(
                    word_weights[other]
                    for other in counts
                    if token_ids[other] == token_ids[word]
                )
            )
        )
    return score


def generate_sentences(seed):
    """Generate sentences whose middle word is determined by both neighbours together, but by neither alone."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(4), rng.randrange(4)) for _ in range(30)]
    return " ".join(f"left{a} middle{a}{b} right{b}" for a, b in pairs)


def test_masked_token_probabilities_sum_to_one():
    word_shares = dict.fromkeys(range(6), 1) | {
        digits << 16 | 6: share for digits, share in SHARING.items()
    }
    probabilities = [
        share * math.exp(log_probabilities([3, 1, word, 5, 0])[2])
        for word, share in word_shares.items()
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_context_is_bidirectional_and_limited_to_window_and_document():
    tokens = [1, 2, 3, 4, 5, 6, 0]
    perturbed_scores = [
        log_probabilities([*tokens[:i], (tokens[i] + 1) % 7, *tokens[i + 1 :]])[3]
        for i in (0, 1, 2, 4, 5, 6)
    ]
    affects_prediction = [
        abs(score - log_probabilities(tokens)[3]) > 1e-5 for score in perturbed_scores
    ]
    assert affects_prediction == [False, True, True, True, True, False]
    np.testing.assert_allclose(
        log_probabilities([5, 5], tokens, [2])[2:-1],
        log_probabilities(tokens),
        rtol=1e-6,
    )


def test_gradient_matches_finite_differences():
    padded, positions = NETWORK.pad(
        np.array([0, 4, 2, 2, 0x0923_0006, 1, 3]), np.array([0, 5, 7])
    )

    def loss(weights):
        return -NETWORK.log_probabilities(weights, padded, positions).sum(dtype=float)

    numerical_gradient = [
        (loss(WEIGHTS + step) - loss(WEIGHTS - step)) / 4e-3
        for step in np.eye(len(WEIGHTS)) * 2e-3
    ]
    np.testing.assert_allclose(
        NETWORK.gradient(WEIGHTS, padded, positions), numerical_gradient, atol=2e-3
    )


def test_model_predicts_held_out_text_and_is_independent_of_partitioning(spark):
    corpus = make_numbered_documents(
        spark, [generate_sentences(seed) for seed in range(500)]
    )
    model = train_language_model(corpus, SMALL_MODEL_SETTINGS)
    words = generate_sentences("held out").split()
    held_out = make_numbered_documents(
        spark, [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    )
    original_perplexity, shuffled_perplexity = (
        row.pseudo_perplexity
        for row in sorted(score_documents(held_out, model).collect())
    )
    # With left context only, the best possible perplexity would be the cube root of 16.
    assert original_perplexity < 1.3 and shuffled_perplexity > 50
    np.testing.assert_array_equal(
        train_language_model(corpus.repartition(3), SMALL_MODEL_SETTINGS).weights,
        model.weights,
    )


def test_vocabulary_counts_cover_every_word(spark, small_data):
    counts = Counter(
        word
        for text in read_stored_texts(small_data).values()
        for word in split_words(text)
    )
    word_counts_df = count_words(read_corpus_table(spark, small_data, "documents"))
    assert sorted(row.n for row in word_counts_df.collect()) == sorted(counts.values())
    vocabulary = build_vocabulary(
        word_counts_df, LanguageModelSettings(vocabulary_size=50, common_words=1000)
    )
    assert sorted(vocabulary.common) == sorted(
        n for n in counts.values() if 1000 * n > counts.total()
    )
    assert (vocabulary.counts.sum(), vocabulary.n_members.sum()) == (
        counts.total(),
        len(counts),
    )
    assert vocabulary.counts[abs(vocabulary.keys) > 2**20].tolist() == [
        n for _, n in counts.most_common(50)
    ]


def test_query_scores_every_word_and_beats_unigram_baseline(spark, medium_data):
    rows = pseudo_likelihoods(spark, medium_data).collect()
    texts = read_stored_texts(medium_data)
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    counts = np.array(
        list(
            Counter(
                word for text in texts.values() for word in split_words(text)
            ).values()
        )
    )
    assert sum(row.pseudo_log_likelihood for row in rows) > counts @ (
        np.log(counts / counts.sum()) + 0.1
    )


@pytest.mark.parametrize("common_words", [1, 20, 10**6])
def test_scores_match_reference_with_in_memory_or_joined_counts(
    spark, like_a_cluster, common_words
):
    # Synthetic words; those starting with "k" and ending in "er" have the same word shape.
    counts = Counter({"the": 40, "keeper": 12, "kipper": 3, "kisser": 1, "of": 5})
    corpus = list(counts.elements())
    random.Random(0).shuffle(corpus)
    settings = replace(
        SMALL_MODEL_SETTINGS, vocabulary_size=1, averagings=1, common_words=common_words
    )
    model = train_language_model(
        make_numbered_documents(spark, [" ".join(corpus[:30]), " ".join(corpus[30:])]),
        settings,
    )
    texts = [
        *(f"the {word} of" for word in ("keeper", "kipper", "kisser", "kzqxer")),
        " ".join(corpus),
    ]
    scores = [
        row.pseudo_log_likelihood
        for row in sorted(
            score_documents(make_numbered_documents(spark, texts), model).collect()
        )
    ]
    assert scores == pytest.approx(
        [reference_score(model, counts, text.split()) for text in texts], rel=1e-5
    )


def test_context_disambiguates_rare_words_with_same_shape(spark):
    corpus = make_numbered_documents(
        spark, ["goal keeper saves", "smoked kipper tastes"] * 400
    )
    model = train_language_model(
        corpus,
        replace(SMALL_MODEL_SETTINGS, vocabulary_size=0, averagings=1, batch_size=32),
    )
    texts = [
        "goal keeper saves",
        "goal kipper saves",
        "smoked kipper tastes",
        "smoked keeper tastes",
    ]
    scores = [
        row.pseudo_log_likelihood
        for row in sorted(
            score_documents(make_numbered_documents(spark, texts), model).collect()
        )
    ]
    assert scores[0] > scores[1] + 0.5 and scores[2] > scores[3] + 0.5


def test_scores_edge_case_rows(odd_documents, no_documents):
    rows = score_against_corpus(odd_documents).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert all(
        (
            row[2:] == (0, None)
            if not row.n_tokens
            else 1 < row.pseudo_perplexity < math.inf
        )
        for row in rows
    )
    first, second = (row.pseudo_log_likelihood for row in rows if row.doc_id == 5)
    assert first == pytest.approx(second)
    assert score_against_corpus(no_documents).collect() == []
