from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.corpus import read_table
from lotline.llm.quality import classify_quality, fit_bradley_terry
from lotline.llm.queries import quality_report, quality_scores
from lotline.llm.text_features import featurize_texts
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents_df,
    junk,
    edge_case_texts,
    prose,
)

MIXED_QUALITY_TEXTS = {
    n: (junk if n % 4 == 0 else prose)(n, 40 + n) for n in range(120)
}


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id bigint, quality int")


def reference_features(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = data.lower().split()
    char_classes = (
        rb"[A-Z]",
        rb"\d",
        rb"\s",
        rb"""[.,;:'"()?-]""",
        rb"[!#-&*+/<=>@\[-`{-~]",
    )
    ratios = [
        len(re.findall(pattern, data)) / max(len(data), 1) for pattern in char_classes
    ]
    ngram_lists = [
        list(zip(*(words[n:] for n in range(length)))) for length in (1, 2, 4)
    ]
    repeat_counts = [
        max(Counter(words).values(), default=0),
        *(len(ngrams) - len(set(ngrams)) for ngrams in ngram_lists),
    ]
    ratios += [count / max(len(words), 1) for count in repeat_counts]
    entropy = sum(
        count / len(data) * math.log2(len(data) / count)
        for count in Counter(data).values()
    )
    length_features = [
        math.log((len(data) + 1) / (len(words) + 1)),
        *(math.exp(-len(words) / n) for n in (5, 15, 45)),
    ]
    return [*ratios, *(ratio**2 for ratio in ratios), entropy, *length_features]


def test_features_strengths_and_threshold_match_reference(spark):
    """With one negative example, all pairs are sampled equally often, so plain gradient descent minimises the same loss."""
    texts = dict(
        enumerate([*MIXED_QUALITY_TEXTS.values(), *edge_case_texts().values()])
    )
    features = np.array([reference_features(text) for text in texts.values()])
    assert featurize_texts(
        pa.array(text or "" for text in texts.values())
    ) == pytest.approx(features)

    positive_ids = [n for n in range(40) if n % 4]
    scale = np.maximum(
        features[positive_ids + [0] * len(positive_ids)].std(axis=0), 0.01
    )
    differences = (features[positive_ids] - features[0]) / scale
    weights = np.zeros(len(scale))
    for step in range(30_000):
        gradient = 1e-4 * weights - differences.T @ (
            1 / (1 + np.exp(differences @ weights))
        ) / len(positive_ids)
        weights -= min(step / 100, 20) * gradient
    strengths = features @ (weights / scale)

    labels = make_labels_df(spark, [(0, 0), *((n, 1) for n in positive_ids)])
    rows = sorted(
        classify_quality(
            make_documents_df(spark, texts), labels, reject_share=0.25, cut=0.3
        ).collect()
    )
    assert [row.strength for row in rows] == pytest.approx(strengths, abs=0.02)
    margins = strengths - np.sort(strengths)[32:34].mean()
    assert [row.accepted for row in rows] == (margins > 0).tolist()
    unsaturated = [
        (row.score, margin) for row, margin in zip(rows, margins) if 1 < abs(margin) < 9
    ]
    slopes = [
        math.log(score / (1 - score) * 7 / 3) / margin for score, margin in unsaturated
    ]
    assert len(slopes) > 3 and max(slopes) == pytest.approx(min(slopes), rel=0.02)


def test_held_out_recall_is_high_for_both_classes(spark, larger_sample):
    scored = (
        quality_report(spark, larger_sample)
        .join(read_table(spark, larger_sample, "labels"), "doc_id")
        .collect()
    )
    held_out = [row for row in scored if zlib.crc32(str(row.doc_id).encode()) % 5 == 0]
    assert held_out == [row for row in scored if row.held_out]
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )


def test_scores_all_edge_case_texts(spark, odd_corpus):
    rows = collect_by_doc_id(quality_report(spark, odd_corpus))
    assert rows.keys() == edge_case_texts().keys()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    assert (rows[-5].score, rows[3].score) == (rows[0].score, rows[2**63 - 1].score)


def test_held_out_labels_do_not_leak_into_training(spark):
    def compute_scores(flip_held_out: bool) -> dict:
        labels = (
            (
                n,
                int(
                    (n % 4 > 0)
                    ^ (flip_held_out and zlib.crc32(str(n).encode()) % 5 == 0)
                ),
            )
            for n in MIXED_QUALITY_TEXTS
        )
        return collect_by_doc_id(
            quality_scores(
                make_documents_df(spark, MIXED_QUALITY_TEXTS),
                make_labels_df(spark, labels),
            )
        )

    baseline = compute_scores(False)
    assert baseline == compute_scores(True)
    assert all(row.predicted == (n % 4 > 0) for n, row in baseline.items())


def test_rejects_configured_fraction_of_lowest_scoring_documents(spark):
    labels = make_labels_df(spark, ((n, int(n % 4 > 0)) for n in MIXED_QUALITY_TEXTS))
    rows = classify_quality(
        make_documents_df(spark, MIXED_QUALITY_TEXTS),
        labels,
        reject_share=0.4,
        max_examples=10,
    ).collect()
    assert [row.accepted for row in sorted(rows, key=lambda row: row.strength)] == [
        False
    ] * 48 + [True] * 72


def test_accepts_all_documents_without_preference_pairs(spark):
    rows = classify_quality(
        make_documents_df(spark, MIXED_QUALITY_TEXTS),
        make_labels_df(spark, [(1, 1), (4, 0), (4, 1), (8, None)]),
    ).collect()
    assert [(row.score, row.accepted) for row in rows] == [(0.5, True)] * len(
        MIXED_QUALITY_TEXTS
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -0.1, 0.0])
    a, b = rng.normal(size=(2, 20_000, 3)) * [1, 10, 1]
    a_wins = (rng.random(len(a)) < 1 / (1 + np.exp((b - a) @ weights)))[:, None]
    assert np.allclose(
        fit_bradley_terry(np.where(a_wins, a, b), np.where(a_wins, b, a)),
        weights,
        rtol=0.05,
        atol=0.03,
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b", "", "a", "b a b a b a", *MIXED_QUALITY_TEXTS.values()][:12]
    unbatched = np.concatenate([featurize_texts(pa.array([text])) for text in texts])
    assert np.isfinite(unbatched).all() and np.array_equal(
        featurize_texts(pa.array(texts)), unbatched
    )
