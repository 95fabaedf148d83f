"""Document quality classification with a Bradley-Terry ranking model.

A document's strength is a linear function of its features, and the probability that one document is preferred to
another is the sigmoid of their strength difference. Weights are learned from preference pairs. Pairwise differences do
not determine an intercept, so the acceptance threshold is set afterwards, at a quantile of the corpus-wide strengths.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    exp,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from lotline.llm.corpus import ensure_unique_ids, stored
from lotline.llm.ordering import running_total
from lotline.llm.text_features import text_features
from lotline.operators.frames import named_columns

_L2_PENALTY = 1e-4
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Ranker:
    """Feature weights and the linear calibration that maps a strength to the log-odds of high quality."""

    weights: tuple[float, ...]
    slope: float
    intercept: float

    def strength(self, features: Column) -> Column:
        products = zip_with(
            features, lit(list(self.weights)), lambda feature, weight: feature * weight
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    cut: float = 0.5,
    max_examples: int = 10_000,
    pairs_per_example: int = 10,
) -> DataFrame:
    """Return each document's ``strength``, its ``score`` from 0 to 1, and whether it is ``accepted``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for high quality and 0 for low. Every positive example is preferred to
    every negative one. The ranker is trained on at most ``max_examples`` per class, using text features only.
    Each example is paired with at least ``pairs_per_example`` samples from the other class.

    The lowest-ranked ``reject_share`` of documents is rejected. It defaults to the ranker's estimate of the low-quality
    fraction, so nothing is dropped from a clean corpus. Scores increase with strength and cross the ``cut`` threshold at
    that quantile. Identical texts get identical scores, and ties spanning the quantile go to the side holding most of them.

    Null texts are scored as empty strings. Null labels, conflicting labels and labels with no matching document are
    ignored. If either class has no examples, no pairs can be formed and all documents are accepted with score ``cut``.
    Empty input returns no rows. See ``corpus.ensure_unique_ids`` for the handling of null and duplicate ids.
    """
    if not 0 < cut < 1 or not 0 <= (reject_share or 0) <= 1:
        raise ValueError(
            "the cut must lie strictly between 0 and 1, and reject_share from 0 to 1"
        )
    features = stored(text_features(ensure_unique_ids(docs)), "features")
    ranker = train_ranker(features, labels, max_examples, pairs_per_example)
    if ranker is None:
        return features.select(
            "doc_id", *named_columns(strength=lit(0.0), score=lit(cut), accepted="true")
        )

    strength = col("strength")
    ranked = stored(
        features.select("doc_id", ranker.strength(col("features")).alias("strength")),
        "strengths",
    )
    if reject_share is None:
        reject_share = (
            1
            - ranked.agg(
                avg(_sigmoid(ranker.slope * strength + ranker.intercept))
            ).first()[0]
        )
    log_odds = ranker.slope * (
        strength - _quantile_threshold(ranked, reject_share)
    ) + math.log(cut / (1 - cut))
    return ranked.withColumn("score", _sigmoid(log_odds)).withColumn(
        "accepted", col("score") >= cut
    )


def train_ranker(
    features: DataFrame, labels: DataFrame, max_examples: int, pairs_per_example: int
) -> Ranker | None:
    """Fit a ranker on a deterministic sample of the labelled documents. Return None if either class is missing."""
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(quality="int(min(quality))", highest="max(quality)"))
        .where("quality = highest")
    )
    examples = stored(features.join(valid_labels, "doc_id"), "examples")
    class_counts = dict(examples.groupBy("quality").count().collect())
    if len(class_counts) < 2:
        return None
    neg, pos = (
        _sample_features(
            examples.where(col("quality") == label), class_counts[label], max_examples
        )
        for label in (0, 1)
    )

    n_pairs = pairs_per_example * max(len(neg), len(pos))
    shuffled_idx = np.random.default_rng(0).permutation(n_pairs)
    weights = fit_bradley_terry(
        pos[np.arange(n_pairs) % len(pos)], neg[shuffled_idx % len(neg)]
    )

    # Platt scaling, weighting each example by the inverse sampling rate of its class.
    strengths = np.concatenate([pos, neg]) @ weights
    signs = np.repeat([1, -1], [len(pos), len(neg)])
    mean_strength = strengths.mean()
    sample_weights = np.where(
        signs > 0, class_counts[1] / len(pos), class_counts[0] / len(neg)
    )
    slope, bias = _minimize_logistic_loss(
        np.column_stack([signs * (strengths - mean_strength), signs]), sample_weights
    )
    slope = max(slope, _L2_PENALTY)
    return Ranker(
        tuple(weights.tolist()), float(slope), float(bias - slope * mean_strength)
    )


def fit_bradley_terry(preferred: np.ndarray, rejected: np.ndarray) -> np.ndarray:
    """Fit feature weights that maximize the likelihood of each ``preferred`` row outranking its ``rejected`` row."""
    feature_std = np.maximum(np.concatenate([preferred, rejected]).std(axis=0), 0.01)
    return (
        _minimize_logistic_loss(
            (preferred - rejected) / feature_std, np.ones(len(rejected))
        )
        / feature_std
    )


def _minimize_logistic_loss(rows: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
    """Minimize the weighted mean of ``log(1 + exp(-row @ weights))`` plus a small L2 penalty, using damped Newton steps."""
    sample_weights = sample_weights / sample_weights.sum()

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -rows @ weights)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(rows.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = (1 - np.tanh(rows @ weights / 2)) / 2
        gradient = _L2_PENALTY * weights - (sample_weights * error_prob) @ rows
        hessian = (
            rows.T * (sample_weights * error_prob * (1 - error_prob))
        ) @ rows + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _sample_features(examples: DataFrame, total: int, limit: int) -> np.ndarray:
    """Return the feature matrix for at most ``limit`` of the ``total`` examples, sampled by a hash of ``doc_id``."""
    id_hash = xxhash64("doc_id")
    candidates = examples.where(pmod(id_hash, lit(total)) < 2 * limit + 100)
    sample = (
        candidates.orderBy(id_hash, "doc_id")
        .limit(limit)
        .select("features")
        .toArrow()["features"]
        .combine_chunks()
    )
    return sample.flatten().to_numpy().reshape(len(sample), -1).astype(float)


def _quantile_threshold(ranked: DataFrame, quantile: float) -> float:
    """Return a strength threshold separating the bottom ``quantile`` of documents from the rest, using exact ranks."""
    histogram, total = running_total(
        ranked.groupBy("strength").count(), ["strength"], "count"
    )
    strength = col("strength")
    is_below = col("before") + col("count") / 2 < quantile * total
    lower, upper = histogram.agg(
        F.max(when(is_below, strength)), F.min(when(~is_below, strength))
    ).first()
    if lower is None or upper is None:
        return upper - 1 if lower is None else lower + 1
    return (lower + upper) / 2


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
