"""A convolutional text classifier in NumPy (Kim, 2014): hashed embeddings, filters of several widths, max pooling.

K-max pooling keeps each filter's top activations (Kalchbrenner et al., 2014), so that the network can distinguish one
suspicious word from several.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxtide.llm.blocks import blocks, sizes_to_offsets
from rxtide.llm.text import Tokens, normalize_letters, hash_texts, split_words

STEM_LENGTHS = (4, 6)
# Minimum document frequency. Rarer buckets stay zero, so that the network cannot memorise texts by their rare words.
MIN_TEXTS = 4
# Additive smoothing: a pseudo-count per bucket, split by the class prior, that shrinks the log odds of rare words.
PRIOR_TEXTS = 40.0
# Fraction of training examples that use only word prefixes, to simulate unseen inflections.
WORD_DROPOUT = 0.25
NEGATIVE_DECAY = 0.99
# Initial value of AdaGrad's squared-gradient accumulators.
DAMPING = 1e-3
# Training shares a machine with the Spark driver. Small blocks limit memory use on top of the sample and the model.
TRAINING_BLOCK_BYTES = 1 << 17


class CnnSettings(NamedTuple):
    """Architecture and training hyperparameters. Pooling keeps the top ``maxima`` activations per filter."""

    buckets: int = 1 << 19
    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True, eq=False)
class TextCnn:
    """A text CNN that sums the hashed embeddings of each word and its prefixes, which inflected forms share.

    ``filters`` has shape (tap, filter, dimension); narrow filters have zeros in their trailing taps. Bucket 0 of
    ``embeddings`` is reserved for padding and stays zero. ``weights`` has shape (pooling rank, filter).
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text in a block, without truncating the texts."""
        words, buckets = _hash_words(texts, len(self.embeddings))
        vectors, offsets = words.spaced(
            self.embed(buckets)[words.codes], len(self.filters)
        )
        return self.classify(self.pool(self.convolve(vectors), offsets)[1])[1]

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        return sum(
            self.embeddings.take(column, axis=0).astype(np.float32, copy=False)
            for column in buckets.T
        )

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's activation for the window ending at each position.

        A text's trailing padding is also the next text's leading padding, wrapping around from the last text to the
        first, so every tap is applied to every word regardless of its position.
        """
        activations = np.zeros((self.filters.shape[1], len(vectors)), np.float32)
        for tap, weights in enumerate(self.filters):
            activations[:, tap:] += weights @ vectors[: len(vectors) - tap].T
            activations[:, :tap] += weights @ vectors[len(vectors) - tap :].T
        return activations

    def pool(
        self, activations: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of the top-k activations, each with shape (padded text, rank, filter).

        A text's last window covers only padding and can be selected for multiple ranks.
        """
        filter_indices = np.arange(len(activations))
        top_indices = np.empty((len(offsets) - 1, *self.weights.shape), np.int64)
        for text_top_indices, start, stop in zip(
            top_indices, offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            remaining = activations[:, start:stop].copy()
            for max_indices in text_top_indices:
                remaining[filter_indices, remaining.argmax(axis=1, out=max_indices)] = (
                    -np.inf
                )
                remaining[:, -1] = activations[:, stop - 1]
        top_indices += offsets[:-1, None, None]
        return top_indices, activations[filter_indices, top_indices]

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's ReLU features and positive-class probability from its pooled activations."""
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = (features * self.weights).sum(
            axis=(1, 2), dtype=np.float64
        ) + self.bias
        return features, (1 + np.tanh(logits / 2)) / 2


def train_cnn(
    negatives: pa.Array | None, positives: pa.Array | None, settings: CnnSettings
) -> TextCnn:
    """Minimise the logistic loss with AdaGrad. If either class has no examples, every text scores 0.

    Only a filter's top activation may have a negative weight, and such weights decay at every step, so that long benign
    text cannot mask a predictive word. The final embeddings use half precision, since every worker holds a copy.
    """
    rng = np.random.default_rng(settings.seed)
    taps = np.arange(max(settings.widths))
    tap_mask = (taps[:, None] < np.repeat(settings.widths, settings.filters_per_width))[
        :, :, None
    ]
    model = _initialize_model(tap_mask, settings, rng)
    if not (negatives and positives):
        model.bias[:] = -np.inf
        return model

    examples = [
        *_build_padded_examples(negatives, settings),
        *_build_padded_examples(positives, settings),
    ]
    labels = np.repeat([0.0, 1.0], [len(negatives), len(positives)])
    doc_freqs = _count_texts_by_bucket(examples, labels, settings.buckets)
    model.embeddings[:, 0] = _compute_log_odds_ratios(doc_freqs, labels.mean())
    trainable = doc_freqs.sum(axis=0) >= MIN_TEXTS
    model.embeddings[~trainable] = 0

    dense_params = [model.filters, model.filter_biases, model.weights, model.bias]
    dense_sq_sums = [np.full_like(param, DAMPING) for param in dense_params]
    bucket_sq_sums = np.full(settings.buckets, DAMPING, np.float32)
    stem_mask = np.arange(1 + len(STEM_LENGTHS)) > 0
    for _ in range(settings.steps):
        batch_indices = rng.integers(len(examples), size=settings.batch_size)
        batch = [
            examples[index] * (stem_mask if rng.random() < WORD_DROPOUT else 1)
            for index in batch_indices
        ]
        buckets, bucket_grads, dense_grads = compute_gradients(
            model, batch, labels[batch_indices]
        )
        dense_grads[0] *= tap_mask
        for param, sq_sum, grad in zip(dense_params, dense_sq_sums, dense_grads):
            sq_sum += grad**2
            param -= settings.learning_rate * grad / np.sqrt(sq_sum)
        model.weights[model.weights < 0] *= NEGATIVE_DECAY
        model.weights[1:] = np.maximum(model.weights[1:], 0)
        bucket_grads *= trainable[buckets, None]
        bucket_sq_sums[buckets] += (bucket_grads**2).sum(axis=1)
        model.embeddings[buckets] -= (
            settings.learning_rate
            * bucket_grads
            / np.sqrt(bucket_sq_sums[buckets, None])
        )
    examples.clear()
    return replace(model, embeddings=model.embeddings.astype(np.float16))


def compute_gradients(
    model: TextCnn, examples: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Backpropagate the mean loss. Return the active buckets, their gradients and the four dense parameter gradients.

    Gradients flow only through the windows selected by pooling.
    """
    buckets = np.concatenate(examples)
    vectors = model.embed(buckets)
    top_indices, pooled = model.pool(
        model.convolve(vectors),
        sizes_to_offsets([len(example) for example in examples]),
    )
    features, probabilities = model.classify(pooled)

    d_logits = (probabilities - labels) / len(labels)
    d_pooled = d_logits[:, None, None] * model.weights * (features > 0)
    windows = np.add.outer(-np.arange(len(model.filters)), top_indices)
    d_filters = np.einsum("erf,terfd->tfd", d_pooled, vectors[windows])
    d_windows = np.einsum("erf,tfd->terfd", d_pooled, model.filters)
    positions, d_vectors = _sum_by_key(
        windows.ravel(), d_windows.reshape(-1, vectors.shape[1])
    )
    bucket_ids, d_embeddings = _sum_by_key(
        buckets[positions].ravel(), np.repeat(d_vectors, buckets.shape[1], axis=0)
    )
    d_weights = np.einsum("e,erf->rf", d_logits, features)
    return (
        bucket_ids,
        d_embeddings,
        [d_filters, d_pooled.sum(axis=(0, 1)), d_weights, d_logits.sum(keepdims=True)],
    )


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the rows for each key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.column_stack(
        [np.bincount(inverse, column) for column in rows.T]
    )


def _hash_words(texts: pa.Array, n_buckets: int) -> tuple[Tokens, np.ndarray]:
    """Split texts into lowercase runs of letters. Return the tokens and the hash buckets of each distinct word."""
    code_points, offsets = normalize_letters(texts)
    text = code_points.tobytes().decode("utf-32-le")
    words = split_words(
        pa.array(
            [text[start:stop] for start, stop in zip(offsets, offsets[1:])],
            pa.large_string(),
        )
    )
    forms = [
        words.vocabulary,
        *(pc.utf8_slice_codeunits(words.vocabulary, 0, size) for size in STEM_LENGTHS),
    ]
    hashes = np.column_stack(
        [hash_texts(form) + np.uint64(salt) for salt, form in enumerate(forms)]
    )
    return words, (1 + hashes % np.uint64(n_buckets - 1)).astype(np.int32)


def _build_padded_examples(texts: pa.Array, settings: CnnSettings) -> list[np.ndarray]:
    examples = []
    for block in blocks(texts, TRAINING_BLOCK_BYTES):
        words, buckets = _hash_words(block, settings.buckets)
        padded, offsets = words.spaced(buckets[words.codes], max(settings.widths))
        examples += np.split(padded, offsets[1:-1])
    return examples


def _initialize_model(
    tap_mask: np.ndarray, settings: CnnSettings, rng: np.random.Generator
) -> TextCnn:
    """Create a model with small random values, with every filter biased to average dimension 0, the log odds ratio.

    Each pooling rank starts with half the weight of the previous one.
    """
    n_taps, n_filters, _ = tap_mask.shape
    embeddings = rng.standard_normal(
        (settings.buckets, settings.dimensions), np.float32
    )
    embeddings *= 0.05
    embeddings[0] = 0
    filters = 0.3 * rng.standard_normal(
        (n_taps, n_filters, settings.dimensions), np.float32
    )
    filters[:, :, :1] += 1 / tap_mask.sum(axis=0)
    weights = np.outer(
        0.5 ** np.arange(settings.maxima), np.full(n_filters, 1 / n_filters)
    ).astype(np.float32)
    return TextCnn(
        embeddings,
        filters * tap_mask,
        np.zeros(n_filters, np.float32),
        weights,
        np.zeros(1, np.float32),
    )


def _count_texts_by_bucket(
    examples: list[np.ndarray], labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return each bucket's document frequency in the negative and positive classes, excluding padding."""
    doc_freqs = np.zeros((2, n_buckets))
    for example, label in zip(examples, labels):
        doc_freqs[int(label), example[example > 0]] += 1
    return doc_freqs


def _compute_log_odds_ratios(doc_freqs: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return each bucket's smoothed log odds ratio for the positive class.

    Using these as initial values (Li et al., 2017) lets pooling find one predictive word among thousands from the
    first training step.
    """
    negative, positive = np.log(
        doc_freqs / [[1 - positive_rate], [positive_rate]] + PRIOR_TEXTS
    )
    return positive - negative
