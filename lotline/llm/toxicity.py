"""Toxicity scoring with a convolutional network and per-language thresholds.

The network is trained on a bounded sample of the labelled texts, then broadcast and applied to every text without
truncation. Its confidence usually varies by language, so each language gets its own threshold, calibrated on all of
its labelled documents. Languages are detected from the text, since corpus language tags are often missing or wrong.
A score therefore depends only on the text, and scoring never shuffles text.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, octet_length, xxhash64

from lotline.llm.arrays import (
    NOT_ALPHANUMERIC,
    find_words,
    counts_to_offsets,
    slice_batches,
)
from lotline.llm.corpus import (
    Workspace,
    broadcast,
    ensure_unique_ids,
    stored,
    select_texts,
)
from lotline.llm.languages import (
    cluster_languages,
    predict_language,
    byte_bigram_profiles,
)
from lotline.llm.text_cnn import Architecture, TextCNN, train_cnn, word_features
from lotline.operators.frames import named_columns, union_by_name
from lotline.session import register_pickle_by_value
from lotline.sinks.files import write_parquet

register_pickle_by_value(__name__)

# For calibration, logits are clipped to this limit and binned in steps of 0.01.
_STEPS_PER_LOGIT, _LOGIT_LIMIT = 100, 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_examples`` full texts and ``max_bytes`` per label."""

    max_examples: int = 3000
    max_bytes: int = 8 << 20
    n_steps: int = 300
    max_languages: int = 16
    shape: Architecture = Architecture()


@dataclass(frozen=True)
class ToxicityModel:
    """The network, language centroids and thresholds. Size depends only on ``TrainingConfig`` (10 MB by default)."""

    network: TextCNN
    languages: np.ndarray
    thresholds: np.ndarray


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    cut: float = 0.5,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return each document's ``language`` id, raw ``logit``, ``score`` from 0 to 1, and whether it is ``flagged``.

    ``labels`` has columns ``doc_id`` and ``toxic`` (1 or 0). The score increases with the logit and reaches ``cut`` at
    the threshold for the text's language. Identical texts get identical scores, and texts are never truncated.

    Null texts are scored as empty strings. Extra columns are ignored, as are labels that are null, conflicting or match
    no document. If either class has no examples, no model is trained and all scores are 0.
    Empty input returns no rows. For null and duplicate ids, see ``corpus.ensure_unique_ids``.
    """
    return fit_and_classify(docs, labels, cut, config)[1]


def fit_and_classify(
    docs: DataFrame,
    labels: DataFrame,
    cut: float = 0.5,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[ToxicityModel | None, DataFrame]:
    """Return the calibrated model (None if it could not be trained) and the ``classify_toxicity`` output."""
    _validate_cutoff(cut)
    docs = ensure_unique_ids(docs)
    with Workspace() as workspace:
        valid_labels = workspace.stored(
            _drop_conflicting_labels(labels).join(
                docs.select("doc_id"), "doc_id", "semi"
            ),
            "labels",
        )
        model = train_model(docs, valid_labels, config)
        if model is None:
            defaults = named_columns(
                doc_id="bigint(doc_id)",
                language="0",
                logit="0d",
                score="0d",
                flagged="false",
            )
            return None, docs.select(*defaults)
        predictions = stored(apply_model(docs, model), "logits")
        thresholds = calibrate_thresholds(
            predictions.join(valid_labels, "doc_id"), len(model.languages)
        )
    return replace(model, thresholds=np.array(thresholds)), _add_scores(
        predictions, thresholds, cut
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cut: float = 0.5
) -> DataFrame:
    """Score documents with a pretrained model in one pass, without labels. The schema matches ``classify_toxicity``.

    Every row is scored regardless of its id. Edge-case texts and extra columns are handled as in that function.
    """
    _validate_cutoff(cut)
    return _add_scores(apply_model(docs, model), model.thresholds.tolist(), cut)


def save_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Write the model as a single-row Parquet table. It holds only plain arrays, so loading it executes no code."""
    buffer = io.BytesIO()
    np.savez(
        buffer,
        languages=model.languages,
        thresholds=model.thresholds,
        **vars(model.network),
    )
    write_parquet(
        spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]})), folder
    )


def load_model(spark: SparkSession, folder: str) -> ToxicityModel:
    arrays = dict(np.load(io.BytesIO(spark.read.parquet(folder).first().arrays)))
    languages = arrays.pop("languages")
    thresholds = arrays.pop("thresholds")
    return ToxicityModel(TextCNN(**arrays), languages, thresholds)


def train_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel | None:
    """Train on a deterministic sample of documents with one label each. Return None if either class is missing.

    Thresholds are left at 0; use ``calibrate_thresholds`` to estimate them.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = union_by_name(
        labels.where(f"toxic = {label}").orderBy(*sort_keys).limit(config.max_examples)
        for label in (0, 1)
    )
    text_bytes = octet_length("text")
    sample = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(text_bytes <= config.max_bytes)
        .groupBy("text", "toxic")
        .agg(*named_columns(doc_id="min(doc_id)"))
        .withColumn(
            "n_bytes",
            F.sum(text_bytes).over(Window.partitionBy("toxic").orderBy(*sort_keys)),
        )
        .where(F.col("n_bytes") <= config.max_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    targets = sample["toxic"].to_numpy()
    if len(set(targets)) < 2:
        return None
    doc_features, profiles = [], []
    for batch in slice_batches(sample.to_batches()):
        features, n_words, batch_profiles = _extract_features(batch["text"])
        doc_features += np.split(features, np.cumsum(n_words)[:-1], axis=1)
        profiles.append(batch_profiles)
    network = train_cnn(doc_features, targets, config.shape, config.n_steps)
    languages = cluster_languages(np.concatenate(profiles), config.max_languages)
    return ToxicityModel(network, languages, np.zeros(len(languages)))


def apply_model(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``language`` and ``logit`` for every row, regardless of its id."""
    predict = partial(_predict_batches, shared=broadcast(docs.sparkSession, model))
    return select_texts(docs).mapInArrow(
        predict, "doc_id bigint, language int, logit double"
    )


def calibrate_thresholds(examples: DataFrame, n_languages: int) -> list[float]:
    """Return, for each ``language``, the ``logit`` at which an example has a 50% probability of being ``toxic``.

    Each threshold is the MAP estimate from its language's labels, under a unit-variance normal prior centered on the
    pooled threshold of all languages. Languages with few labels therefore shrink toward the pooled value. Only a
    histogram is collected to the driver.
    """
    bin_expr = f"rint(greatest(least(logit, {_LOGIT_LIMIT}), -{_LOGIT_LIMIT}) * {_STEPS_PER_LOGIT}) / {_STEPS_PER_LOGIT}"
    histogram = (
        examples.groupBy("language", *named_columns(level=bin_expr), "toxic")
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    languages, *bin_columns = (column.to_numpy() for column in histogram.columns)
    pooled = _estimate_map_threshold(*bin_columns, prior=0.0)
    return [
        _estimate_map_threshold(
            *(col[languages == lang] for col in bin_columns), pooled
        )
        for lang in range(n_languages)
    ]


def _estimate_map_threshold(
    logits: np.ndarray, toxic: np.ndarray, counts: np.ndarray, prior: float
) -> float:
    """Find the MAP threshold by bisection, which works because the log-posterior's slope is decreasing."""
    low = -2.0 * _LOGIT_LIMIT
    high = 2.0 * _LOGIT_LIMIT
    while high - low > 1e-9:
        middle = (low + high) / 2
        slope = counts @ (1 / (1 + np.exp(middle - logits)) - toxic) - (middle - prior)
        low, high = (middle, high) if slope > 0 else (low, middle)
    return low


def _validate_cutoff(cut: float) -> None:
    if not 0 < cut < 1:
        raise ValueError("the cut must lie strictly between 0 and 1")


def _add_scores(
    predictions: DataFrame, thresholds: list[float], cut: float
) -> DataFrame:
    log_odds = (
        F.col("logit") - lit(thresholds)[F.col("language")] + math.log(cut / (1 - cut))
    )
    return predictions.withColumn("score", 1 / (1 + exp(-log_odds))).withColumn(
        "flagged", F.col("score") >= cut
    )


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    ranges = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(toxic="min(toxic)", highest="max(toxic)"))
    )
    return ranges.where("toxic = highest").select(
        "doc_id", *named_columns(toxic="int(toxic)")
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features of all words, plus each text's word count and byte bigram profile."""
    data, starts, lengths, n_words = find_words(texts, NOT_ALPHANUMERIC)
    profiles = byte_bigram_profiles(
        data, counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    )
    return word_features(data, starts, lengths), n_words, profiles


def _predict_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast[ToxicityModel]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in slice_batches(batches):
        features, n_words, profiles = _extract_features(batch["text"])
        columns = [
            batch["doc_id"],
            predict_language(profiles, model.languages),
            model.network.logits(features, n_words),
        ]
        yield pa.record_batch(columns, ["doc_id", "language", "logit"])
