"""Tests for toxicity classification. The toxic terms are synthetic nonsense words."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotline.llm import text_cnn, toxicity
from lotline.llm.arrays import NOT_ALPHANUMERIC, find_words
from lotline.llm.corpus import read_table
from lotline.llm.queries import toxicity_report
from lotline.llm.text_cnn import Architecture, TextCNN, train_cnn, word_features
from lotline.llm.toxicity import TrainingConfig, calibrate_thresholds, classify_toxicity
from tests.llm.samples import (
    make_arrow_documents,
    collect_by_doc_id,
    make_documents_df,
    edge_case_texts,
    prose,
    write_corpus,
)

SMALL_ARCHITECTURE = Architecture(
    widths=(1, 2, 4), n_filters=2, dimensions=3, hash_bits=10
)


def extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    *words, n_words = find_words(pa.array(texts), NOT_ALPHANUMERIC)
    return word_features(*words), n_words


def train_model(
    texts: list[str], labels: list[int], architecture: Architecture, n_steps: int
) -> TextCNN:
    return train_cnn(
        [extract_features([text])[0] for text in texts],
        np.array(labels),
        architecture,
        n_steps,
    )


def make_toxic_text(seed: int, toxic_term: str) -> str:
    return f"{prose(seed, seed % 50)} {toxic_term} {prose(-seed, 20)}"


def test_classifies_held_out_documents_and_detects_languages(spark, larger_sample):
    labelled_df = read_table(spark, larger_sample).join(
        read_table(spark, larger_sample, "labels"), "doc_id"
    )
    rows = toxicity_report(spark, larger_sample).join(labelled_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows if row.held_out)
    assert (
        confusion[1, 1] > 3 * confusion[1, 0] and confusion[0, 0] > 30 * confusion[0, 1]
    )
    top_pairs = Counter((row.language, row.lang) for row in rows).most_common(4)
    assert (
        len(dict(pair for pair, _ in top_pairs))
        == len({lang for (_, lang), _ in top_pairs})
        == 4
    )
    assert sum(count for _, count in top_pairs) > 0.95 * len(rows)


def test_scoring_ignores_held_out_labels_and_metadata_and_does_not_truncate(
    spark, tmp_path_factory
):
    texts = {
        n: make_toxic_text(n, f"Zorgle{prose(n, 1)}" * (n % 4 == 0)) for n in range(200)
    }
    texts |= {
        300: prose(300, 40_000),
        301: f"{prose(300, 40_000)} zorglenew",
        302: None,
        303: texts[8],
    }
    labels = {n: int(n % 4 == 0) for n in range(200)}
    table = make_arrow_documents(texts)
    flipped_labels = {
        n: label ^ (zlib.crc32(str(n).encode()) % 3 == 1) for n, label in labels.items()
    }
    first, second = (
        collect_by_doc_id(
            toxicity_report(
                spark, write_corpus(tmp_path_factory.mktemp("toxic"), *tables)
            )
        )
        for tables in [
            (table, labels),
            (table.select(["doc_id", "text"]), flipped_labels),
        ]
    )
    assert first == second and first[303].score == pytest.approx(first[8].score)
    assert {n: row.predicted for n, row in first.items()} == labels | {
        300: 0,
        301: 1,
        302: 0,
        303: 1,
    }


def test_scores_all_edge_case_rows(spark, odd_corpus):
    rows = collect_by_doc_id(toxicity_report(spark, odd_corpus))
    assert rows.keys() == edge_case_texts().keys() and all(
        0 < row.score < 1 for row in rows.values()
    )
    assert rows[-5].score == rows[0].score and rows[3].score == pytest.approx(
        rows[4].score
    )


def test_flags_nothing_without_a_valid_example_of_each_class(spark):
    labels = spark.createDataFrame(
        [(1, 0), (2, 0), (2, 1), (3, None), (9, 1), (None, 1)],
        "doc_id bigint, toxic int",
    )
    rows = classify_toxicity(
        make_documents_df(spark, {1: "a", 2: "b", 3: "c"}), labels
    ).collect()
    assert sorted((row.doc_id, row.score, row.flagged) for row in rows) == [
        (n, 0, False) for n in (1, 2, 3)
    ]


def test_saved_model_reproduces_scores_and_classifies_new_documents(spark, tmp_path):
    texts = {n: make_toxic_text(n, "zorgle" * (n % 2)) for n in range(40)} | {40: None}
    labels = spark.range(40).selectExpr("id AS doc_id", "id % 2 AS toxic")
    model, scored_df = toxicity.fit_and_classify(
        make_documents_df(spark, texts),
        labels,
        0.7,
        TrainingConfig(n_steps=30, shape=SMALL_ARCHITECTURE),
    )
    toxicity.save_model(spark, model, str(tmp_path))
    inference_df = make_documents_df(
        spark, texts | {50: make_toxic_text(50, "zorgle"), 51: prose(51, 30)}
    )
    rescored = collect_by_doc_id(
        toxicity.score_toxicity(
            inference_df, toxicity.load_model(spark, str(tmp_path)), 0.7
        )
    )
    assert (rescored.pop(50).flagged, rescored.pop(51).flagged) == (
        True,
        False,
    ) and model.thresholds.all()
    assert {n: row.score for n, row in rescored.items()} == pytest.approx(
        dict(scored_df.select("doc_id", "score").collect())
    )


def test_embedding_updates_are_damped_for_small_gradients(monkeypatch):
    texts = [make_toxic_text(n, "zorgle" * (n % 2)) for n in range(40)]

    def measure_max_first_update() -> float:
        before, after = (
            train_model(texts, [0, 1] * 20, SMALL_ARCHITECTURE, n_steps).embeddings
            for n_steps in (0, 1)
        )
        return np.abs(after - before)[before[:, 0] == 0].max()

    damped_update = measure_max_first_update()
    monkeypatch.setattr(text_cnn, "_EMBEDDING_INERTIA", 0)
    assert 0 < damped_update < measure_max_first_update() / 4


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    docs = make_documents_df(
        spark,
        {n: f"{n:03d} " * (50 if n % 2 else 5) for n in range(100)}
        | {101: "long " * 500},
    )
    monkeypatch.setattr(
        toxicity,
        "train_cnn",
        lambda texts, *_: Counter(features.shape[1] for features in texts),
    )
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    assert toxicity.train_model(
        docs, labels, TrainingConfig(max_examples=30, max_bytes=1000)
    ).network == {5: 30, 50: 5}


def test_calibrates_threshold_per_language(spark):
    rng = random.Random(4)
    rows = [
        (language, logit, int(rng.random() < 1 / (1 + math.exp(threshold - logit))))
        for language, threshold in enumerate([-2, 2])
        for logit in (rng.uniform(-6, 6) for _ in range(3000))
    ]
    examples = spark.createDataFrame(
        [*rows, (0, -1e9, 0), (1, 1e9, 1)], "language int, logit double, toxic int"
    )
    assert calibrate_thresholds(examples, 3) == pytest.approx([-2, 2, 0], abs=0.2)


def test_logits_match_reference_convolution_with_max_pooling():
    model = train_model(
        [make_toxic_text(n, "zorgle" * (n % 2)) for n in range(40)],
        [0, 1] * 20,
        SMALL_ARCHITECTURE,
        30,
    )
    texts = ["", "zorgle", prose(1, 4090), "the of", prose(2, 5000) + " zorgle", ""]
    expected = []
    for text in texts:
        vectors = [
            sum(
                model.embeddings[value % 1024] * (model.owners[value % 1024] == value)
                for value in word
            )
            for word in extract_features([text])[0].T
        ]
        vectors = [np.zeros(3)] * 4 + vectors + [np.zeros(3)] * 3
        responses = [
            sum(vectors[n + p] @ model.filters[p] for p in range(4))
            for n in range(len(vectors) - 3)
        ]
        expected.append(
            np.maximum(np.max(responses, axis=0) + model.offsets, 0) @ model.weights
            + model.bias
        )
    assert model.logits(*extract_features(texts)) == pytest.approx(expected, abs=1e-4)
    assert model.filters.any(axis=1).sum(axis=0).tolist() == [1, 1, 2, 2, 4, 4]


def test_gradients_match_finite_differences():
    texts = [make_toxic_text(n, "zorgle" * (n % 2)) for n in range(11)] + [
        prose(3, 4200)
    ]
    labels = np.array([0, 1] * 6)
    owners, *parameters = vars(
        train_model(texts, labels, SMALL_ARCHITECTURE, 3)
    ).values()
    model, (features, n_words) = TextCNN(
        owners, *(values.astype(float) for values in parameters)
    ), extract_features(texts)

    def compute_loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * model.logits(features, n_words)
        ).mean()

    for name, (index, gradient) in model.gradients(
        model.rows_of(features), n_words, labels
    ).items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        losses = []
        for delta in (step, -2 * step, step):
            getattr(model, name)[index] += delta
            losses.append(compute_loss())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        ), name


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    texts = [
        f"{make_toxic_text(n, 'wet noodle' if n % 2 else 'noodle')} {make_toxic_text(n + 1, 'wet')}"
        for n in range(500)
    ]
    model = train_model(texts[:400], [0, 1] * 200, Architecture(hash_bits=12), 600)
    assert (
        (model.logits(*extract_features(texts[400:])) > 0) == [0, 1] * 50
    ).mean() > 0.9
