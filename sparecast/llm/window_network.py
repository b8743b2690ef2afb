"""A small neural network that predicts a masked token from its left and right context."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from sparecast.llm.arrays import sizes_to_offsets, sizes_to_segment_ids

SCORING_BATCH_SIZE = 2048

# A word is encoded as its token id in the low 16 bits, plus four hex digits above them that identify it within the token.
TOKEN_BITS, N_DIGITS, BASE = 16, 4, 16


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are passed separately as one flat vector, so that Spark can average them.

    The embeddings of ``reach`` tokens on each side are concatenated and fed to one tanh layer. The output is a
    hierarchical softmax that predicts the masked token's class and then the token within that class, giving exact
    probabilities at a fraction of the cost of a full softmax. Classes are token id ranges delimited by ``class_bounds``.

    When several words share a token, four more softmaxes each predict one of the word's digits. Their prior is
    ``digit_shares``: the share of the token's occurrences, indexed by digit, value and token. The network outputs the
    token's probability times the mean ratio of predicted digit probability to prior. Multiplying this by the word's
    own share of the token gives an exact probability over the whole vocabulary, regardless of its size.
    """

    class_bounds: np.ndarray
    digit_shares: np.ndarray
    reach: int
    embedding_size: int
    hidden_size: int

    @property
    def n_tokens(self) -> int:
        """The number of tokens, which is also the id of the padding token."""
        return int(self.class_bounds[-1])

    def initial_weights(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution."""
        weights = np.zeros(sum(map(math.prod, self._shapes().values())), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        counts = token_counts + 0.5
        layers["embedding"][:] = rng.normal(0, 0.1, layers["embedding"].shape)
        layers["hidden"][:] = rng.normal(
            0, len(layers["hidden"]) ** -0.5, layers["hidden"].shape
        )
        layers["class_bias"][:, 0] = np.log(
            np.add.reduceat(counts, self.class_bounds[:-1]) / counts.sum()
        )
        layers["token_bias"][:, 0] = np.log(counts / counts.sum())
        return weights

    def pad(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text on both sides and return the padded array and the positions of the original tokens in it."""
        positions = np.arange(len(tokens)) + self.reach * (
            sizes_to_segment_ids(np.diff(offsets)) + 1
        )
        padded = np.full(
            len(tokens) + self.reach * len(offsets), self.n_tokens, tokens.dtype
        )
        padded[positions] = tokens
        return padded, positions

    def log_probabilities(
        self, weights: np.ndarray, padded: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each target word's log-probability given its context, minus the log of its share of its token."""
        layers = self._layers(weights)
        order = np.argsort(extract_token_ids(padded[positions]), kind="stable")
        result = np.empty(len(positions), np.float32)
        for start in range(0, len(positions), SCORING_BATCH_SIZE):
            batch = order[start : start + SCORING_BATCH_SIZE]
            *_, hidden = self._read(layers, padded, positions[batch])
            log_probs = np.zeros(len(batch), np.float32)
            for layer, units, rows, labels in self._choices(
                extract_token_ids(padded[positions[batch]])
            ):
                logits = _compute_logits(layers, layer, units, hidden[rows])
                log_probs[rows] += logits[labels, np.arange(len(labels))]
                log_probs[rows] -= np.log(np.exp(logits, out=logits).sum(axis=0))
            rows, *_, ratios = self._spell(layers, padded[positions[batch]], hidden)
            log_probs[rows] += np.log(ratios.mean(axis=0))
            result[batch] = log_probs
        return result

    def gradient(
        self, weights: np.ndarray, padded: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood of the tokens at the given positions."""
        positions = positions[
            np.argsort(extract_token_ids(padded[positions]), kind="stable")
        ]
        gradient = np.zeros_like(weights)
        layers = self._layers(weights)
        layer_grads = self._layers(gradient)
        context_ids, inputs, hidden = self._read(layers, padded, positions)
        hidden_grad = np.zeros_like(hidden)
        for layer, units, rows, labels in self._choices(
            extract_token_ids(padded[positions])
        ):
            logit_grad = np.exp(_compute_logits(layers, layer, units, hidden[rows]))
            logit_grad /= logit_grad.sum(axis=0)
            logit_grad[labels, np.arange(len(labels))] -= 1
            layer_grads[layer][units] = logit_grad @ hidden[rows]
            layer_grads[f"{layer}_bias"][units, 0] = logit_grad.sum(axis=1)
            hidden_grad[rows] += logit_grad.T @ layers[layer][units]
        rows, label_index, logit_grad, ratios = self._spell(
            layers, padded[positions], hidden
        )
        logit_grad[label_index] -= 1
        logit_grad *= (ratios / ratios.sum(axis=0))[:, None]
        logit_grad = logit_grad.reshape(N_DIGITS * BASE, len(rows))
        layer_grads["digit"][:], layer_grads["digit_bias"][:, 0] = logit_grad @ hidden[
            rows
        ], logit_grad.sum(axis=1)
        hidden_grad[rows] += logit_grad.T @ layers["digit"]
        hidden_grad *= 1 - hidden * hidden
        layer_grads["hidden"][:] = inputs.T @ hidden_grad
        layer_grads["hidden_bias"][:] = hidden_grad.sum(axis=0)
        flat_indices = context_ids.reshape(-1, 1) * self.embedding_size + np.arange(
            self.embedding_size
        )
        np.add.at(
            layer_grads["embedding"].reshape(-1),
            flat_indices.ravel(),
            (hidden_grad @ layers["hidden"].T).ravel(),
        )
        return gradient

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        n_classes = len(self.class_bounds) - 1
        return {
            "embedding": (self.n_tokens + 1, self.embedding_size),
            "hidden": (2 * self.reach * self.embedding_size, self.hidden_size),
            "hidden_bias": (self.hidden_size,),
            "class": (n_classes, self.hidden_size),
            "class_bias": (n_classes, 1),
            "token": (self.n_tokens, self.hidden_size),
            "token_bias": (self.n_tokens, 1),
            "digit": (N_DIGITS * BASE, self.hidden_size),
            "digit_bias": (N_DIGITS * BASE, 1),
        }

    def _layers(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        shapes = self._shapes()
        parts = np.split(
            weights, sizes_to_offsets(list(map(math.prod, shapes.values())))[1:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }

    def _read(
        self, layers: dict[str, np.ndarray], padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each position's context token ids, their concatenated embeddings, and the hidden activations."""
        context_offsets = np.delete(np.arange(-self.reach, self.reach + 1), self.reach)
        context_ids = extract_token_ids(
            padded[positions[:, None] + context_offsets]
        ).astype(np.intp)
        inputs = (
            layers["embedding"].take(context_ids, axis=0).reshape(len(positions), -1)
        )
        return (
            context_ids,
            inputs,
            np.tanh(inputs @ layers["hidden"] + layers["hidden_bias"]),
        )

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[str, slice, slice, np.ndarray]]:
        """Yield the layer name, output units, target rows and labels of each softmax needed for the sorted targets."""
        offsets = np.searchsorted(targets, self.class_bounds)
        yield "class", slice(None), slice(None), sizes_to_segment_ids(np.diff(offsets))
        for (low, high), (start, end) in zip(
            pairwise(self.class_bounds.tolist()), pairwise(offsets.tolist())
        ):
            if end > start and high - low > 1:
                yield "token", slice(low, high), slice(start, end), targets[
                    start:end
                ] - low

    def _spell(
        self, layers: dict[str, np.ndarray], words: np.ndarray, hidden: np.ndarray
    ) -> tuple:
        """Evaluate the digit softmaxes for words that share a token.

        Returns those words' rows, an index selecting their true digits, the probabilities of all digit values, and
        each true digit's ratio of predicted probability to prior.
        """
        rows = np.flatnonzero(self._is_shared[extract_token_ids(words)])
        digit_positions = np.arange(N_DIGITS)[:, None]
        label_index = (
            digit_positions,
            (words[rows] >> TOKEN_BITS + 4 * digit_positions) & (BASE - 1),
            np.arange(len(rows)),
        )
        probs = np.exp(
            _compute_logits(layers, "digit", slice(None), hidden[rows])
        ).reshape(N_DIGITS, BASE, len(rows))
        label_scores = probs[label_index]
        probs *= self.digit_shares.take(extract_token_ids(words[rows]), axis=2)
        normalizers = probs.sum(axis=1)
        probs /= normalizers[:, None]
        return rows, label_index, probs, label_scores / normalizers

    @cached_property
    def _is_shared(self) -> np.ndarray:
        return np.count_nonzero(self.digit_shares, axis=(0, 1)) > N_DIGITS


def extract_token_ids(words: np.ndarray) -> np.ndarray:
    return words.astype(np.uint16)


def compute_frequency_classes(token_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Return class boundaries for tokens sorted by count.

    Each class gets an equal share of the square-root counts, so frequent tokens fall into small classes.
    """
    cumulative_mass = np.cumsum(np.sqrt(token_counts + 0.5))
    inner_bounds = (
        np.searchsorted(
            cumulative_mass, cumulative_mass[-1] * np.arange(1, n_classes) / n_classes
        )
        + 1
    )
    return np.unique([0, *inner_bounds, len(token_counts)])


def _compute_logits(
    layers: dict[str, np.ndarray], layer: str, units: slice, hidden: np.ndarray
) -> np.ndarray:
    """Return one column of logits per row of ``hidden``, shifted to a maximum of 0 for numerical stability."""
    logits = layers[layer][units] @ hidden.T
    logits += layers[f"{layer}_bias"][units]
    logits -= logits.max(axis=0)
    return logits
