from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from lotline import storage
from lotline.llm.corpus import read_table, stored
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    make_arrow_documents,
    collect_by_doc_id,
    make_documents_df,
    replace_every_nth_word,
    junk,
    edge_case_texts,
    prose,
    write_corpus,
)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    passage = prose(999, 60)
    texts = {n: prose(n, 100 + n) for n in range(60)} | {
        100 + n: junk(n, 90) for n in range(20)
    }
    labels = {n: int(n < 100) for n in texts} | {300: 0, 301: 0, 302: None}
    texts |= {
        200: texts[1],
        201: replace_every_nth_word(texts[2], 60),
        300: None,
        301: "",
    }
    texts |= {202: f"{prose(202, 150)}\n{passage}", 203: f"{prose(203, 150)} {passage}"}
    table = make_arrow_documents([*texts.items(), (5, texts[5]), (None, texts[6])])
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, [["clash"] * len(table)])
    corpus_dir = write_corpus(tmp_path, table, labels)

    docs = read_table(spark, corpus_dir)
    remaining_ids = set(texts)
    dropped_by_stage = [{*range(100, 120), 300, 301}, {1}, {201}, set()]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs = stored(stage(spark, docs, corpus_dir), name)
        remaining_ids = remaining_ids - dropped_ids
        assert (docs.columns, collect_by_doc_id(docs).keys()) == (
            table.column_names,
            remaining_ids,
        )

    texts[203] = texts[203].removesuffix(passage)
    for n, row in collect_by_doc_id(docs).items():
        assert (row.text, row.n_chars) == (texts[n], len(texts[n]))
    pieces = collect_by_doc_id(corpus_pipeline.pack_sequences(spark, docs, corpus_dir))
    assert pieces.keys() == remaining_ids and all(
        len(row.ids) == 4 * row.doc_tokens for row in pieces.values()
    )


def test_drops_document_only_if_all_its_text_is_removed(spark):
    texts = {1: prose(1, 80), 2: prose(1, 80)[30:200], 3: None, 4: ""}
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, spark.createDataFrame(make_arrow_documents(texts)), ""
    )
    assert {n: row.text for n, row in collect_by_doc_id(deduped_df).items()} == {
        1: texts[1],
        3: "",
        4: "",
    }


def test_empty_corpus_produces_no_sequences(spark, empty_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "start_session", lambda name: spark)
    corpus_pipeline.main(["--input", empty_corpus, "--output", str(tmp_path)])
    assert all(
        spark.read.parquet(f"{tmp_path}/{name}").isEmpty()
        for name in ("pieces", "sequences")
    )


@pytest.mark.parametrize(
    "name, gone",
    [
        ("quality", set()),
        ("exact_dedup", {-(2**63), -5, 3, 4}),
        ("near_dedup", {0, 3, 4, 2**63 - 1}),
        ("suffix_dedup", {3, 2**63 - 1}),
        ("packing", set()),
    ],
)
def test_each_stage_handles_edge_case_texts_and_interval_column(
    spark, empty_corpus, name, gone
):
    docs = make_documents_df(spark, edge_case_texts()).withColumn(
        "age", expr("INTERVAL '1-2' YEAR TO MONTH")
    )
    result = stored(dict(corpus_pipeline.STAGES)[name](spark, docs, empty_corpus), name)
    assert {
        doc_id for (doc_id,) in result.select("doc_id").collect()
    } == edge_case_texts().keys() - gone
    if name != "packing":
        assert (
            result.dtypes == docs.dtypes
            and result.where("NOT age <=> INTERVAL 14 MONTHS").isEmpty()
        )


def test_cli_writes_all_pieces_and_retains_only_packing_table(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "start_session", lambda name: spark)
    shared_dir = Path(storage.get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    corpus_pipeline.main(["--input", sample, "--output", str(tmp_path)])
    assert [
        folder.name.partition("-")[0]
        for folder in set(shared_dir.iterdir()) - existing_paths
    ] == ["packing"]
    pieces, sequences = (
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name in ("pieces", "sequences")
    )
    assert (
        sum(row.length for row in pieces)
        == sum(sum(row.piece_lengths) for row in sequences)
        > 0
    )
    assert (
        0.5
        < len({row.doc_id for row in pieces}) / read_table(spark, sample).count()
        < 1
    )
