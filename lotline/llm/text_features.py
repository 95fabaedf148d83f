"""Surface features that separate prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    byte_view,
    hash_words,
    mix64,
    run_lengths,
    run_start_mask,
    slice_batches,
)
from lotline.llm.corpus import select_texts
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    _PROSE_PUNCTUATION.encode(),
    "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ).encode(),
)
_BYTE_CLASS_MEMBERSHIP = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], float
)
_SHORT_TEXT_WORDS = (5, 15, 45)
_REPETITION_NGRAM_SIZES = (1, 2, 4)


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``features`` of the full text for every row. Values are finite even for empty texts.

    The features are the ratios of uppercase letters, digits, whitespace, punctuation and symbols; byte entropy; mean
    word length; the ratio of the most frequent word; the ratios of repeated unigrams, bigrams and 4-grams; and
    short-text indicators. Squared ratios are included so that high values can be weighted disproportionately.
    """
    return select_texts(docs).mapInArrow(
        _featurize_batches, "doc_id bigint, features array<float>"
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features = featurize_texts(batch["text"]).astype(np.float32)
        feature_lists = to_list_array(
            features.ravel(), np.full(len(batch), features.shape[1])
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": feature_lists})


def featurize_texts(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text."""
    data, offsets = byte_view(texts)
    word_hashes, n_words = hash_words(texts, string.whitespace.encode())
    *class_ratios, entropy = np.array(
        [_byte_features(text) for text in np.split(data, offsets[1:-1])]
    ).T
    ratios = np.array([*class_ratios, *_repetition_features(word_hashes, n_words)])
    log_word_length = np.log((np.diff(offsets) + 1) / (n_words + 1))
    short_text_scores = [np.exp(-n_words / scale) for scale in _SHORT_TEXT_WORDS]
    return np.column_stack(
        [*ratios, *ratios**2, entropy, log_word_length, *short_text_scores]
    )


def _byte_features(text: np.ndarray) -> list[float]:
    freqs = np.bincount(text, minlength=256) / max(len(text), 1)
    nonzero_freqs = freqs[freqs > 0]
    return [*_BYTE_CLASS_MEMBERSHIP @ freqs, -nonzero_freqs @ np.log2(nonzero_freqs)]


def _repetition_features(
    word_hashes: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    """Return each text's most-frequent-word ratio and its duplicate n-gram ratio for each n-gram size."""
    shift = np.uint64(64 - len(n_words).bit_length())
    text_ids = np.repeat(np.arange(len(n_words)), n_words)
    counts, ngrams, current_n = [], word_hashes, 1
    for n in _REPETITION_NGRAM_SIZES:
        if n > current_n:
            ngrams = mix64(ngrams[:-current_n] * GOLDEN_GAMMA + ngrams[current_n:])
            current_n = n
        ngram_text_ids = text_ids[: len(ngrams)]
        keys = np.sort(
            (ngram_text_ids.view(np.uint64) << shift | ngrams >> 64 - shift)[
                ngram_text_ids == text_ids[n - 1 :]
            ]
        )
        is_first = run_start_mask(keys)
        if n == 1:
            counts.append(np.zeros(len(n_words), np.int64))
            np.maximum.at(
                counts[0], (keys[is_first] >> shift).view(np.int64), run_lengths(keys)
            )
        counts.append(
            np.bincount(
                (keys[~is_first] >> shift).view(np.int64), minlength=len(n_words)
            )
        )
    return [count / np.maximum(n_words, 1) for count in counts]
