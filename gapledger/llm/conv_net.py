"""A small convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014): hashed word embeddings, filters of several widths, max pooling and a logistic output.

Max pooling suits toxicity detection, where one phrase can determine the label and text length should not dilute it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
from xxhash import xxh32_intdigest

from gapledger.llm.weak_supervision import sigmoid

# A word's embedding is the sum of one hashed row per prefix length. The full word is hashed twice so that a single
# collision cannot alias it, and the stems let the model generalise to unseen inflections.
_STEM_LENGTHS = (None, None, 6, 4)
_WORD = re.compile(r"\w+")
_TEXT_CHUNK = re.compile(r"(?s).{1,65536}\S*")
_WORDS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class ConvNetConfig:
    """Network architecture and training hyperparameters."""

    n_buckets: int = 1 << 20
    n_dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class HashedTexts:
    """Texts encoded as word IDs, with the hash buckets (embedding row indices) for each ID."""

    texts: list[np.ndarray]
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[str], n_buckets: int) -> HashedTexts:
        vocab = defaultdict(count().__next__)
        encoded_texts = [
            np.fromiter(map(vocab.__getitem__, _iter_words(text)), np.int32)
            for text in texts
        ]
        hashes = (
            xxh32_intdigest(word[:length].encode(), seed)
            for word in vocab
            for seed, length in enumerate(_STEM_LENGTHS)
        )
        return cls(
            encoded_texts,
            (np.fromiter(hashes, np.uint32) % n_buckets).reshape(
                -1, len(_STEM_LENGTHS)
            ),
        )


class ConvNet:
    """Text CNN. Filters share one array of shape (tap, filter, dimension); narrower filters stay zero-padded."""

    def __init__(self, design: ConvNetConfig) -> None:
        rng = np.random.default_rng(design.seed)
        widths = np.repeat(design.widths, design.filters_per_width)
        self.design = design
        self.embeddings = (
            rng.standard_normal((design.n_buckets, design.n_dimensions), np.float32)
            / 100
        )
        self._taps = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        self.filters = (
            rng.standard_normal(
                (*self._taps.shape[:2], design.n_dimensions), np.float32
            )
            / 3
            * self._taps
        )
        self.biases = np.zeros(len(widths), np.float32)
        self.output = np.full(len(widths), 0.1, np.float32)
        self.offset = np.full(1, -3, np.float32)

    @classmethod
    def train(
        cls, examples: HashedTexts, labels: np.ndarray, design: ConvNetConfig
    ) -> ConvNet:
        """Train on mini-batches: Adam for the dense parameters, SGD for the embedding rows selected by max pooling."""
        net = cls(design)
        rng = np.random.default_rng(design.seed)
        net.embeddings[:, 0] += _log_count_ratios(
            examples, labels, design.n_buckets
        ) / len(_STEM_LENGTHS)
        params = [net.filters, net.biases, net.output, net.offset]
        exp_avgs = [np.zeros_like(param) for param in params]
        exp_avg_sqs = [np.zeros_like(param) for param in params]
        n_steps = max(
            design.epochs * len(labels) // design.batch_size, design.min_steps
        )
        for step in range(1, n_steps + 1):
            batch = rng.integers(len(labels), size=design.batch_size)
            texts = [examples.buckets[examples.texts[row]] for row in batch]
            dense_grads, rows, embedding_grads = net.gradients(texts, labels[batch])
            lr_decay = 1 - step / (n_steps + 1)
            for param, grad, exp_avg, exp_avg_sq in zip(
                params, dense_grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                param -= (
                    lr_decay
                    * design.learning_rate
                    * exp_avg
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
                )
            np.subtract.at(
                net.embeddings,
                rows,
                lr_decay * design.embedding_rate * embedding_grads[:, None],
            )
        return net

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """Return the positive-class probability for each text."""
        hashed = HashedTexts.of(texts, self.design.n_buckets)
        vectors = self._embedded(hashed.buckets)
        pooled = np.zeros((len(hashed.texts), len(self.biases)))
        for row, word_ids in zip(pooled, hashed.texts):
            for start in range(0, len(word_ids), _WORDS_PER_STEP):
                chunk = vectors.take(
                    word_ids[start : start + _WORDS_PER_STEP + len(self.filters)],
                    axis=0,
                )
                np.maximum(
                    row,
                    self._convolved(chunk)[:, :_WORDS_PER_STEP].max(axis=1)
                    + self.biases,
                    out=row,
                )
        return sigmoid(pooled @ self.output + self.offset)

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute gradients of the mean log loss.

        Return the dense gradients (filters, biases, output, offset), the embedding row indices of the words
        selected by max pooling, and the embedding gradient for each of those words.
        """
        n_taps, n_filters, _ = self.filters.shape
        rows = np.zeros((len(texts), n_taps, n_filters, len(_STEM_LENGTHS)), np.int64)
        in_bounds = np.zeros((len(texts), n_taps, n_filters), bool)
        for index, buckets in enumerate(texts):
            if len(buckets):
                positions = (
                    self._convolved(self._embedded(buckets)).argmax(axis=1)
                    + np.arange(n_taps)[:, None]
                )
                rows[index], in_bounds[index] = buckets.take(
                    positions, axis=0, mode="clip"
                ), positions < len(buckets)
        windows = self._embedded(rows) * in_bounds[..., None] * self._taps
        pooled = (
            np.maximum((windows * self.filters).sum(axis=(1, 3)) + self.biases, 0)
            * in_bounds[:, 0]
        )
        d_logits = (
            (sigmoid(pooled @ self.output + self.offset) - labels) / len(texts)
        ).astype(np.float32)
        d_conv = d_logits[:, None] * self.output * (pooled > 0)
        d_expanded = d_conv[:, None, :, None]
        grads = [
            (d_expanded * windows).sum(axis=0),
            d_conv.sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        ]
        return grads, rows[in_bounds], (d_expanded * self.filters)[in_bounds]

    def _embedded(self, buckets: np.ndarray) -> np.ndarray:
        return sum(
            self.embeddings.take(buckets[..., stem], axis=0)
            for stem in range(len(_STEM_LENGTHS))
        )

    def _convolved(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's response to the window starting at each word, zero-padding the end of the text."""
        responses = self.filters[0] @ vectors.T
        for tap in range(1, min(len(self.filters), len(vectors))):
            responses[:, :-tap] += self.filters[tap] @ vectors[tap:].T
        return responses


def _iter_words(text: str) -> Iterator[str]:
    """Iterate over lowercased words chunk by chunk, to avoid holding all the words of a long text in memory."""
    return chain.from_iterable(
        _WORD.findall(chunk[0].lower()) for chunk in _TEXT_CHUNK.finditer(text)
    )


def _log_count_ratios(
    examples: HashedTexts, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Compute each bucket's positive log-count ratio, weighted by significance, to warm-start the embeddings.

    Max pooling propagates gradients to only a few words per text, so a randomly initialised network needs
    many examples to find the predictive words, and overfits to the others in the meantime.
    """
    counts = np.zeros((2, n_buckets), np.float32)
    for word_ids, label in zip(examples.texts, labels):
        np.add.at(
            counts[int(label)],
            examples.buckets[np.unique(word_ids)].ravel(),
            np.float32(1),
        )
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_ratios = np.log((counts + priors) / (priors * (counts.sum(axis=0) + 1)))
    significance = (counts * log_ratios).sum(axis=0) - np.log1p(
        np.count_nonzero(counts[1])
    )
    return np.maximum(log_ratios[1], 0) * sigmoid(significance)
