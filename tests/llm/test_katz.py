from __future__ import annotations

import math
import zlib

import pytest

from lotline.llm import katz
from lotline.llm.queries import language_model_report
from tests.llm.brute_force import KatzBackoffModel
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents_df,
    edge_case_texts,
    prose,
)
from tests.support.counters import measure_shuffle_bytes


def test_edge_case_scores_match_reference_model(spark, odd_corpus):
    texts = edge_case_texts()
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    model = KatzBackoffModel([texts[n] for n in texts.keys() - held_out], order=3)
    unigram_counts = model.followers[()]
    rows = collect_by_doc_id(language_model_report(spark, odd_corpus))
    assert rows.keys() == texts.keys() and held_out
    for n, row in rows.items():
        token_counts = [unigram_counts[token] for _, token in model.events(texts[n])]
        base_score = sum(
            math.log10((count + 1) / (unigram_counts.total() + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert tuple(row)[1:5] == (
            n in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, model.score(texts[n])), rel=1e-9
        )


@pytest.mark.parametrize(
    "order, fan_out, n_scored", [(1, 2, 300), (2, 4, 30), (3, 4, 30)]
)
def test_each_order_matches_reference_model_across_blocks_and_shards(
    spark, monkeypatch, order, fan_out, n_scored
):
    monkeypatch.setattr(katz, "_MIN_BLOCKS_PER_WAVE", 2)
    training_texts = {n: prose(n, 150) for n in range(40)} | {
        50 + n: "always the same words" for n in range(9)
    }
    texts = {
        0: training_texts[0],
        1: "always the same thing",
        2: "",
        **{n: prose(-n, 80) for n in range(3, n_scored)},
    }
    model = katz.train(
        make_documents_df(spark, training_texts),
        order,
        block_bytes=6000,
        fan_out=fan_out,
    )
    reference = KatzBackoffModel(training_texts.values(), order)
    scores = {
        n: row.score
        for n, row in collect_by_doc_id(
            katz.score(make_documents_df(spark, texts), model)
        ).items()
    }
    assert scores == pytest.approx(
        {n: reference.score(text) for n, text in texts.items()}, rel=1e-9
    )
    assert (
        model.layout.route.n_shards > 4
        and spark.catalog.listTables(pattern="ngrams*") == []
    )


def test_training_does_not_reshuffle_ngrams_for_backoff_weights(spark):
    """Scoring shuffles every n-gram once, so its shuffle size is the baseline."""
    docs = make_documents_df(spark, {n: prose(n, 2000) for n in range(40)})
    models = []
    training_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: models.append(katz.train(docs, order=3))
    )
    assert (
        0
        < training_shuffle_bytes
        < 1.3 * measure_shuffle_bytes(spark, lambda: katz.score(docs, *models))
    )
    assert spark.catalog.listTables(pattern="lotline_blocks*") == []


def test_multi_wave_training_treats_null_text_as_empty_and_deduplicates_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(katz, "_MIN_BLOCKS_PER_WAVE", 1)
    texts = {n: prose(n, 150) for n in range(-5, 15)} | {20: "", 21: None}
    rows = [*texts.items(), (3, texts[3]), (4, None), (None, "words without an id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = collect_by_doc_id(
        katz.score(docs, katz.train(docs, order=3, block_bytes=3000))
    )
    reference = KatzBackoffModel([text or "" for text in texts.values()], order=3)
    assert {n: row.score for n, row in scores.items()} == pytest.approx(
        {n: reference.score(text or "") for n, text in texts.items()}, rel=1e-9
    )


def test_reference_model_probabilities_sum_to_one():
    model = KatzBackoffModel(
        [prose(n, 100) for n in range(20)] + ["always the same"] * 9, order=3
    )
    for context in [
        ("start", "start"),
        (b"of", b"the"),
        (b"always", b"the"),
        (b"never", b"seen"),
    ]:
        assert sum(
            model.probability(context, token) for token in [*model.followers[()], None]
        ) == pytest.approx(1)


def test_good_turing_discounted_mass_equals_singleton_count():
    frequencies = [2000, 700, 380, 240, 170, 125]
    assert katz.good_turing_discounts(frequencies)[1:] @ frequencies == pytest.approx(
        2000
    )
    assert not katz.good_turing_discounts([0, 0, 0, 0, 0, 0]).any()


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    (row,) = katz.score(
        make_documents_df(spark, {1: "two words"}),
        katz.train(make_documents_df(spark, {})),
    ).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0)
