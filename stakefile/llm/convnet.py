"""A convolutional text classifier in NumPy (Kim, EMNLP 2014) over hashed word embeddings.

A word's vector is the sum of the embeddings of its hash and of its stem hashes, so inflected forms
share parameters. Filters of several widths are convolved over the whole text and max-pooled, and a
logistic output layer turns the pooled features into a score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from stakefile.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    iter_slices,
    split_words,
)

# Prefix length in bytes for each of a word's hashes. None hashes the whole word.
_STEM_LENGTHS = (None, 4, 5, 6)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Convolution windows and activations take about 40 times the memory of the input text.
_SLICE_BYTES = 1 << 19
# A marker is a hash that predicts the positive label with this precision. The log-odds are the
# prior that a given hash is a marker.
_MARKER_PRECISION = 0.98
_MARKER_LOG_ODDS = -9.0


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.2
    embedding_rate: float = 0.2
    seed: int = 0


@dataclass
class ConvNet:
    """A convolutional binary text classifier.

    Only hashes seen in training have an embedding. Row 0 is all zeros and is used for
    out-of-vocabulary hashes and padding.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Nulls are treated as empty."""
        scores = np.empty(len(texts))
        for chunk in iter_slices(texts, _SLICE_BYTES):
            hashes, word_ids, offsets = _hash_words(texts[chunk])
            vectors = self.embeddings[_lookup_embedding_rows(self.hashes, hashes)].sum(
                axis=1
            )
            activations, starts = self._convolve(
                vectors.take(word_ids, axis=0), offsets
            )
            scores[chunk] = self._decide(
                np.maximum.reduceat(activations, starts[:-1], axis=1).T
            )[1]
        return scores

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean log loss, keyed by parameter name.

        Each text is given as the embedding row indices of its words.
        """
        rows = np.concatenate(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        activations, starts = self._convolve(self.embeddings[rows].sum(axis=1), offsets)
        max_indices = np.array(
            [
                start + activations[:, start:end].argmax(1)
                for start, end in zip(starts, starts[1:])
            ]
        )
        pooled, scores = self._decide(
            activations[np.arange(len(activations)), max_indices]
        )
        logit_grad = (scores - labels) / len(labels)
        pooled_grad = logit_grad[:, None] * self.output * (pooled > 0)

        # With max pooling, the gradient flows only through each filter's argmax window.
        window_rows = self._padded(rows, offsets)[
            max_indices[:, :, None] + np.arange(self._span)
        ]
        vector_grad = pooled_grad[:, :, None, None] * self.filters
        embedding_grad = np.zeros_like(self.embeddings)
        np.add.at(
            embedding_grad,
            window_rows,
            vector_grad[:, :, :, None].astype(embedding_grad.dtype),
        )
        embedding_grad[0] = 0
        return {
            "embeddings": embedding_grad,
            "filters": np.einsum(
                "tf,tfwsd->fwd", pooled_grad, self.embeddings[window_rows]
            ),
            "filter_bias": pooled_grad.sum(axis=0),
            "output": logit_grad @ pooled,
            "output_bias": logit_grad.sum(keepdims=True),
        }

    @property
    def _span(self) -> int:
        return self.filters.shape[1]

    def _padded(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Zero-pad the texts so that no window spans two and an empty text still has a window."""
        padding = np.zeros((self._span, words.shape[1]), words.dtype)
        texts = np.split(words, offsets[1:-1])
        return np.concatenate(
            [padding[1:], *(part for text in texts for part in (text, padding))]
        )

    def _convolve(
        self, vectors: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the activations per filter and window, and the offsets of each text's windows."""
        padded = self._padded(vectors, offsets)
        num_windows = len(padded) - self._span + 1
        windows = np.hstack(
            [padded[shift : shift + num_windows] for shift in range(self._span)]
        )
        activations = self.filters.reshape(len(self.filters), -1) @ windows.T
        return activations, offsets + self._span * np.arange(len(offsets))

    def _decide(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        return pooled, _sigmoid(pooled @ self.output + self.output_bias)


class _EncodedText(NamedTuple):
    """A training text, stored as word indices into a shared lookup table of embedding rows."""

    table: np.ndarray
    words: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return self.table[self.words]


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ConvNet:
    """Train a network on texts with 0/1 labels. Training is deterministic."""
    rng = np.random.default_rng(config.seed)
    hashes, encoded = _encode(texts)
    in_width = (
        np.arange(max(config.widths))
        < np.repeat(config.widths, config.filters_per_width)[:, None]
    )
    mask = in_width[:, :, None].astype(np.float32)
    net = ConvNet(
        hashes,
        embeddings=np.zeros((len(hashes) + 1, config.dimensions), np.float32),
        filters=rng.normal(0, 0.1, (*in_width.shape, config.dimensions)).astype(
            np.float32
        )
        * mask,
        filter_bias=np.full(len(in_width), 0.01),
        output=np.full(len(in_width), 0.2),
        output_bias=np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    )
    # Warm-start from marker probabilities: with random initialisation, max pooling overfits to
    # rare words and memorises the training set.
    net.embeddings[1:, 0] = _estimate_marker_probabilities(encoded, labels, len(hashes))
    net.filters[:, :, 0] += in_width

    sum_sq_grads: dict[str, np.ndarray] = {}
    for _ in range(config.steps if encoded else 0):
        batch = rng.integers(len(encoded), size=config.batch_size)
        gradients = net.gradients([encoded[i].rows for i in batch], labels[batch])
        net.embeddings -= config.embedding_rate * gradients.pop("embeddings")
        gradients["filters"] *= mask
        for name, gradient in gradients.items():
            sum_sq_grads[name] = sum_sq_grads.get(name, 1e-3) + gradient**2
            getattr(net, name)[...] -= (
                config.learning_rate * gradient / np.sqrt(sum_sq_grads[name])
            )
    return net


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of each distinct lowercased word, the word indices and the text offsets."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = to_byte_buffer(lowered)
    words = split_words(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    hashes = [
        [xxh32_intdigest(word[:length], seed) for word in words.vocabulary]
        for seed, length in enumerate(_STEM_LENGTHS)
    ]
    return np.array(hashes, np.uint32).T, words.indices, words.offsets


def _lookup_embedding_rows(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the embedding row index of each hash, or 0 if it is out of vocabulary."""
    indices = pc.index_in(hashes.ravel(), pa.array(vocabulary)).fill_null(-1).to_numpy()
    return indices.reshape(hashes.shape) + 1


def _encode(texts: pa.Array) -> tuple[np.ndarray, list[_EncodedText]]:
    """Build a vocabulary of the hashes found in more than one text, and encode the texts."""
    chunks = [_hash_words(texts[chunk]) for chunk in iter_slices(texts, _SLICE_BYTES)]
    occurrences = [np.empty(0, np.uint32)]
    for hashes, word_ids, offsets in chunks:
        hashes_per_text = [
            np.unique(hashes[text]) for text in np.split(word_ids, offsets[1:-1])
        ]
        unique_hashes, counts = np.unique(
            np.concatenate(hashes_per_text), return_counts=True
        )
        occurrences.append(unique_hashes.repeat(counts.clip(max=2)))
    unique_hashes, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    vocabulary = unique_hashes[counts > 1]
    encoded = []
    for hashes, word_ids, offsets in chunks:
        table = _lookup_embedding_rows(vocabulary, hashes)
        encoded += [
            _EncodedText(table, text) for text in np.split(word_ids, offsets[1:-1])
        ]
    return vocabulary, encoded


def _estimate_marker_probabilities(
    texts: Sequence[_EncodedText], labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Estimate the probability that each hash is a marker rather than independent of the label.

    Near-duplicates of a positive text make all of its rare words look like markers. A second pass
    therefore down-weights texts that contain far more markers than the median positive text.
    """
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    log_ratios = np.log(
        [
            (1 - _MARKER_PRECISION) / (1 - positive_rate),
            _MARKER_PRECISION / positive_rate,
        ]
    )[labels]

    def compute_posteriors(weights: np.ndarray | float) -> np.ndarray:
        log_odds = np.r_[-np.inf, np.full(vocab_size, _MARKER_LOG_ODDS)]
        for text, update in zip(texts, log_ratios * weights):
            log_odds[text.rows] += update
        return _sigmoid(log_odds)

    unweighted = compute_posteriors(1.0)
    marker_counts = np.array(
        [1 + unweighted[np.unique(text.rows)].sum() for text in texts]
    )
    median_count = np.median(marker_counts[labels == 1]) if labels.any() else 1
    return compute_posteriors(np.minimum(2 * median_count / marker_counts, 1) ** 2)[1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
