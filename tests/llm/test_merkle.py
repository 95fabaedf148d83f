from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql.functions import col, concat_ws, substring

from lotline.llm.corpus import read_table
from lotline.llm.merkle import (
    pair_with_next_doc,
    compare_versions,
    compute_fingerprints,
    first_changed_paragraph,
    tree_similarity,
    diff_paragraphs,
    merkle_tree,
)
from tests.llm.samples import make_documents_df, edge_case_texts
from tests.support.compare import assert_same_rows

LINES = [f"Paragraph number {n}." for n in range(60)]


def nodes_by_hand(text: str | None) -> list[str]:
    """Return the expected Merkle tree nodes, root first. Sentences are returned as text rather than hashed."""

    def hash_node(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    groups = [[]]
    for line in (text or "").split("\n"):
        groups[-1].append(hash_node("paragraph", line))
        if not line or groups[-1][-1][0] in "01":
            groups.append([])
    sections = [hash_node("section", "".join(group)) for group in groups if group]
    sentences = filter(None, re.split("[.!?] +|[。！？\n]", text or ""))
    return [
        hash_node("root", "".join(sections)),
        *sections,
        *(leaf for group in groups for leaf in group),
        *sentences,
    ]


def test_computes_root_hash_for_every_row(spark, odd_corpus, empty_corpus):
    docs = read_table(spark, odd_corpus)
    roots = compute_fingerprints(docs).select("doc_id", "tree.root")
    expected = [(row.doc_id, nodes_by_hand(row.text)[0]) for row in docs.collect()]
    assert sorted(map(str, map(tuple, roots.collect()))) == sorted(map(str, expected))
    assert "Python" not in roots._jdf.queryExecution().executedPlan().toString()
    assert compute_fingerprints(read_table(spark, empty_corpus)).collect() == []


def test_compares_each_document_with_edited_version_and_next_document(
    spark, many_tasks, odd_corpus, empty_corpus
):
    texts = sorted(
        ((n, text or "") for n, text in edge_case_texts().items()), reverse=True
    )
    expected = []
    for (doc_id, text), (_, next_text) in zip(texts, texts[1:] + texts[:1]):
        edited = f"{text}\n{next_text[:50]}"
        nodes, *other_trees = map(nodes_by_hand, (text, edited, next_text))
        similarities = [
            2 * len({*nodes} & {*other}) / (len({*nodes}) + len({*other}))
            for other in other_trees
        ]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                digest,
                nodes[0],
                other_trees[0][0],
                *similarities,
                text.count("\n") + 1,
            )
        )
    edited_col = concat_ws("\n", "text", substring("next.text", 1, 50))
    assert_same_rows(
        compare_versions(
            pair_with_next_doc(read_table(spark, odd_corpus)).withColumn(
                "edited", edited_col
            )
        ),
        expected,
    )
    assert pair_with_next_doc(read_table(spark, empty_corpus)).collect() == []


def test_computes_similarity_and_first_changed_paragraph(spark):
    full_text = "\n".join(LINES)
    cases = [
        (full_text, full_text, None),
        (None, "", None),
        ("a", "b", 0),
        (full_text, full_text + "\n", 60),
    ]
    cases += [
        (full_text, "\n".join([*LINES[:n], "New.", *LINES[n:]]), n)
        for n in range(0, 60, 7)
    ]
    cases += [("\n".join(LINES[:n]), full_text, n) for n in range(1, 60)]
    trees = spark.createDataFrame(cases, "a string, b string, expected int").select(
        "*", merkle_tree(col("a")).alias("x"), merkle_tree(col("b")).alias("y")
    )
    for a, b, expected, similarity, first_changed in trees.select(
        "a",
        "b",
        "expected",
        tree_similarity(trees.x, trees.y),
        first_changed_paragraph(trees.x, trees.y),
    ).collect():
        x = set(nodes_by_hand(a))
        y = set(nodes_by_hand(b))
        assert (similarity, first_changed) == (
            pytest.approx(2 * len(x & y) / (len(x) + len(y))),
            expected,
        )


def test_similarity_counts_shared_sentences_in_changed_paragraph(spark):
    cases = [
        ("One. Two! Three? Four.", "One. Two! Five? Six.", 2 / 7),
        ("一。二。三。", "一。二。四。", 2 / 6),
        ("One. Two.", "One! Two.", 2 / 5),
        ("One. Two.", "Three. Four.", 0.0),
    ]
    pairs = spark.createDataFrame(cases, "a string, b string, expected double")
    rows = pairs.select(
        tree_similarity(merkle_tree(pairs.a), merkle_tree(pairs.b)), "expected"
    ).collect()
    assert all(similarity == pytest.approx(expected) for similarity, expected in rows)


def test_diff_reports_added_and_removed_paragraph_positions(spark):
    edited_lines = ["First.", *LINES[:30], "Rewritten.", *LINES[31:]]
    old_df = make_documents_df(
        spark, {1: "\n".join(LINES), 2: "Same.", 3: "Gone.", 5: None}
    )
    new_df = make_documents_df(
        spark, {1: "\n".join(edited_lines), 2: "Same.", 4: "New.", 5: ""}
    )
    assert sorted(map(tuple, diff_paragraphs(old_df, new_df).collect())) == [
        (1, "added", 0),
        (1, "added", 31),
        (1, "removed", 30),
        (3, "removed", 0),
        (4, "added", 0),
    ]
