"""A convolutional text classifier in NumPy (Kim, "Convolutional neural networks for sentence classification", 2014).

A word vector is the sum of the hashed embeddings of the word, two of its prefixes and its suffix, so the model
generalizes to unseen inflections. Filters of several widths are convolved over the vectors, max-pooled over the text,
and fed to a logistic output layer.

Max pooling backpropagates only to the few words with the highest activations, and a rare predictive word is unlikely
to be among them under random initialization. One embedding dimension is therefore initialized from each feature's
association with the label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    hash_spans,
    counts_to_offsets,
    run_start_mask,
)
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Byte lengths of the prefixes and the suffix used as subword features.
_BEGINNINGS, _ENDING = (4, 6), 4

_WINDOWS_PER_STEP = 4096
_BATCH_SIZE = 32
_MIN_TEXTS_PER_FEATURE = 3
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3

# Initial Adagrad accumulator value for embeddings, which keeps early updates proportional to the gradient.
# Without it, even a tiny first gradient causes a full-size step, and rare words soon outweigh predictive ones.
_EMBEDDING_INERTIA = 0.1


@dataclass(frozen=True)
class Architecture:
    """Network size: ``n_filters`` filters for each of the ``widths``, over ``2 ** hash_bits`` embeddings."""

    widths: Sequence[int] = (1, 2, 3)
    n_filters: int = 16
    dimensions: int = 16
    hash_bits: int = 17

    def __post_init__(self):
        if (
            min(
                self.n_filters,
                self.dimensions,
                self.hash_bits,
                len(self.widths),
                *self.widths,
            )
            < 1
        ):
            raise ValueError("all sizes must be at least 1")


@dataclass
class TextCNN:
    """Learned parameters of the network.

    A feature's hash selects its row in ``embeddings``, and ``owners`` stores the hash each row was trained for. Other
    features map to the last row, which is zero, so a hash collision cannot make an unseen word look toxic.
    ``filters`` has one matrix per window position and is zero-padded beyond each filter's width.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        rows = (features & np.uint64(len(self.owners) - 1)).astype(np.int32)
        return np.where(
            self.owners.take(rows) == features, rows, np.int32(len(self.owners))
        )

    def logits(self, features: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return each text's logit, given the concatenated ``word_features`` and the word count of each text."""
        rows, boundaries = self.padded(self.rows_of(features), n_words)
        maxima = np.zeros((len(n_words), len(self.weights)), np.float32)
        for _, texts, starts, activations in self.slide(rows, boundaries):
            maxima[texts] = np.maximum(
                maxima[texts], np.maximum.reduceat(activations, starts, axis=1).T
            )
        return (np.maximum(maxima + self.offsets, 0).astype(float) * self.weights).sum(
            axis=1
        ) + self.bias

    def padded(
        self, rows: np.ndarray, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows with one window of padding around each text, and the window offsets that delimit texts."""
        width = len(self.filters)
        pad_positions = np.repeat(counts_to_offsets(n_words), width)
        return np.insert(
            rows, pad_positions, len(self.owners), axis=1
        ), counts_to_offsets(n_words + width)

    def slide(
        self, rows: np.ndarray, boundaries: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Convolve the filters over all windows, in chunks of bounded size regardless of text length.

        Yields the chunk's first window index, the slice of texts it spans, their offsets in it, and the activations.
        """
        for start in range(0, boundaries[-1], _WINDOWS_PER_STEP):
            size = min(_WINDOWS_PER_STEP, boundaries[-1] - start)
            vectors = self.embeddings.take(
                rows[:, start : start + size + len(self.filters)], axis=0
            ).sum(axis=0)
            windows = np.concatenate(
                [vectors[pos : pos + size] for pos in range(len(self.filters))], axis=1
            )
            texts = slice(
                np.searchsorted(boundaries, start, "right") - 1,
                np.searchsorted(boundaries, start + size),
            )
            activations = self.filters.reshape(windows.shape[1], -1).T @ windows.T
            yield start, texts, np.maximum(boundaries[texts] - start, 0), activations

    def gradients(
        self, rows: np.ndarray, n_words: np.ndarray, labels: np.ndarray
    ) -> dict[str, tuple]:
        """Return gradients of the mean logistic loss, as (index of affected entries, gradient) per parameter."""
        rows, boundaries = self.padded(rows, n_words)
        maxima = np.zeros((len(n_words), len(self.weights)), self.filters.dtype)
        max_idx = np.repeat(boundaries[:-1, None], len(self.weights), axis=1)
        for base, texts, starts, activations in self.slide(rows, boundaries):
            for i, start, segment in zip(
                range(texts.start, texts.stop),
                starts,
                np.split(activations, starts[1:], 1),
            ):
                peak_idx = segment.argmax(axis=1)
                peaks = segment[np.arange(len(segment)), peak_idx]
                is_higher = peaks > maxima[i]
                maxima[i, is_higher], max_idx[i, is_higher] = (
                    peaks[is_higher],
                    base + start + peak_idx[is_higher],
                )

        pooled = np.maximum(maxima + self.offsets, 0)
        errors = (
            (1 + np.tanh((pooled @ self.weights + self.bias) / 2)) / 2 - labels
        ) / len(labels)
        conv_grads = errors[:, None] * self.weights * (pooled > 0)
        active_rows = rows[:, max_idx[:, :, None] + np.arange(len(self.filters))]
        word_grads = np.einsum("tf,pdf->tfpd", conv_grads, self.filters)
        is_trainable = active_rows < len(self.owners)
        row_ids, inverse = np.unique(active_rows[is_trainable], return_inverse=True)
        row_grads = np.broadcast_to(word_grads, (len(active_rows), *word_grads.shape))[
            is_trainable
        ]
        return {
            "embeddings": (
                row_ids,
                np.stack(
                    [np.bincount(inverse, col, len(row_ids)) for col in row_grads.T],
                    axis=1,
                ),
            ),
            "filters": (
                ...,
                np.einsum(
                    "tf,tfpd->pdf", conv_grads, self.embeddings[active_rows].sum(axis=0)
                ),
            ),
            "offsets": (..., conv_grads.sum(axis=0)),
            "weights": (..., errors @ pooled),
            "bias": (..., errors.sum()),
        }


def word_features(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the words from ``arrays.find_words``, with one row for whole words and one per prefix or suffix."""
    suffix_len = np.minimum(lengths, _ENDING)
    spans = [
        (starts, lengths),
        *((starts, np.minimum(lengths, size)) for size in _BEGINNINGS),
    ]
    hashes = np.stack(
        [
            hash_spans(data, *span)
            for span in [*spans, (starts + lengths - suffix_len, suffix_len)]
        ]
    )
    return hashes + np.arange(len(hashes), dtype=np.uint64)[:, None] * GOLDEN_GAMMA


def train_cnn(
    texts: Sequence[np.ndarray], labels: np.ndarray, shape: Architecture, n_steps: int
) -> TextCNN:
    """Train a network with Adagrad on each text's ``word_features``. ``labels`` must contain both 0 and 1.

    Mini-batches are class-balanced, and training is deterministic.
    """
    rng = np.random.default_rng(0)
    filter_mask = np.arange(max(shape.widths))[:, None, None] < np.repeat(
        shape.widths, shape.n_filters
    )
    model = _init_model(
        *_assign_embedding_rows(texts, labels, shape.hash_bits),
        filter_mask,
        shape.dimensions,
        rng,
    )
    encoded = [model.rows_of(features) for features in texts]
    class_indices = [
        rng.permutation(np.flatnonzero(labels == label)) for label in (0, 1)
    ]
    accumulators = {
        name: np.full_like(value, 1e-4)
        for name, value in vars(model).items()
        if name != "owners"
    }
    accumulators["embeddings"] += _EMBEDDING_INERTIA
    for batch in np.hstack(
        [np.resize(indices, (n_steps, _BATCH_SIZE // 2)) for indices in class_indices]
    ):
        rows = [encoded[i] for i in batch]
        n_words = np.array([text_rows.shape[1] for text_rows in rows])
        for name, (index, gradient) in model.gradients(
            np.concatenate(rows, axis=1), n_words, labels[batch]
        ).items():
            param = getattr(model, name)
            gradient = gradient + _WEIGHT_DECAY * param[index] * (
                name in ("filters", "weights")
            )
            accumulators[name][index] += gradient**2
            param[index] -= (
                _LEARNING_RATE * gradient / np.sqrt(accumulators[name][index])
            )
        model.filters *= filter_mask
    return model


def _assign_embedding_rows(
    texts: Sequence[np.ndarray], labels: np.ndarray, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each embedding row, the most predictive feature that hashes to it and its label association score."""
    per_text = [
        values[run_start_mask(values)]
        for values in (np.sort(features, axis=None) for features in texts)
    ]
    features, inverse = distinct(np.concatenate(per_text))
    totals = np.bincount(inverse, minlength=len(features))
    positives = np.bincount(
        inverse[np.repeat(labels == 1, list(map(len, per_text)))],
        minlength=len(features),
    )
    frequent = np.flatnonzero(totals >= _MIN_TEXTS_PER_FEATURE)
    scores = _label_association_scores(
        positives[frequent], totals[frequent], labels.mean()
    )
    order = np.lexsort((-totals[frequent], -scores))
    candidates = features[frequent][order]
    rows, first_idx = np.unique(
        candidates % np.uint64(1 << hash_bits), return_index=True
    )
    row_hashes = np.zeros(1 << hash_bits, np.uint64)
    row_scores = np.zeros(1 << hash_bits)
    row_hashes[rows], row_scores[rows] = candidates[first_idx], scores[order][first_idx]
    return row_hashes, row_scores


def _label_association_scores(
    positives: np.ndarray, totals: np.ndarray, base_rate: float, z: float = 3
) -> np.ndarray:
    """Score from 0 to 1 how far the Wilson lower bound of the positive rate exceeds ``base_rate``."""
    margin = z * np.sqrt(positives * (totals - positives) / totals + z * z / 4)
    return np.maximum(
        (positives + z * z / 2 - margin) / (totals + z * z) - base_rate, 0
    ) / (1 - base_rate)


def _init_model(
    row_hashes: np.ndarray,
    row_scores: np.ndarray,
    filter_mask: np.ndarray,
    dimensions: int,
    rng: np.random.Generator,
) -> TextCNN:
    """Initialize small random parameters, with each filter's first position tied to the label association score."""
    width, _, n_filters = filter_mask.shape
    embeddings = rng.normal(0, 0.02, (len(row_hashes) + 1, dimensions))
    embeddings[:-1, 0], embeddings[-1] = row_scores / max(row_scores.max(), 1e-3), 0
    filters = rng.normal(0, 0.1, (width, dimensions, n_filters)) * filter_mask
    filters[0, 0] = 1
    parameters = (
        embeddings,
        filters,
        np.zeros(n_filters),
        np.full(n_filters, 6 / n_filters),
        np.array(-4.0),
    )
    return TextCNN(row_hashes, *(values.astype(np.float32) for values in parameters))
