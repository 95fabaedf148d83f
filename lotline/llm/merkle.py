"""Document fingerprints: a Merkle tree over paragraphs and sections, built in pure Spark SQL.

Paragraphs are split on line feeds. Sections use content-defined chunking: a section ends after an empty paragraph,
and after about one in eight of the others, selected by hash. Boundaries depend on content rather than position, so an
insertion changes one branch instead of every later one. Each tree level is hashed with its own prefix.

Each paragraph also stores short hashes of its sentences. They do not affect equality, but measure how much of an
edited paragraph is unchanged, which matters for texts without line feeds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lotline.llm.corpus import ensure_unique_ids, stored, slice_array, select_texts
from lotline.llm.ordering import with_next_row
from lotline.operators.frames import named_columns

_EMPTY_PARAGRAPH_HASH = hashlib.sha256(b"paragraph:").hexdigest()
_SENTENCE_DELIMITER = "[.!?] +|[。！？]"


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``tree`` for every row, without validating ids. Null text is treated as empty."""
    return select_texts(docs).select("doc_id", merkle_tree(col("text")).alias("tree"))


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of ``root`` and ``sections``. Texts are equal iff their roots are.

    Each section has a ``hash``, the zero-based index of its ``first`` paragraph, and its ``paragraphs``. Each paragraph
    has a ``hash`` and the 64-bit hashes of its ``sentences``.
    """

    def build_tree(sections: Column) -> Column:
        return struct(
            *named_columns(
                root=_hash_node("root", array_join(sections["hash"], "")),
                sections=sections,
            )
        )

    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return _let(_let(paragraphs, _build_sections), build_tree)


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct node hashes. It is 1 only for equal texts."""

    def dice(a: Column, b: Column) -> Column:
        return 2 * size(array_intersect(a, b)) / (size(a) + size(b))

    similarity = _let(
        _distinct_node_hashes(tree),
        lambda a: _let(_distinct_node_hashes(other), lambda b: dice(a, b)),
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def first_changed_paragraph(tree: Column, other: Column) -> Column:
    """Return the index of the first differing paragraph, searching the trees top-down; null if the texts are equal."""

    def find_in_section(index: Column) -> Column:
        a = get(tree["sections"], index)
        b = get(other["sections"], index)
        offset = _first_difference(a["paragraphs"]["hash"], b["paragraphs"]["hash"])
        return coalesce(a["first"], b["first"]) + coalesce(offset, lit(0))

    section_index = _first_difference(
        tree["sections"]["hash"], other["sections"]["hash"]
    )
    return when(tree["root"] != other["root"], _let(section_index, find_in_section))


def pair_with_next_doc(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and ``tree``, plus those of the ``next`` one by descending id.

    The order wraps around, so a single document is paired with itself. Null text is treated as empty, other columns are
    dropped, and empty input returns no rows. For null and duplicate ids, see ``corpus.ensure_unique_ids``.
    """
    texts = ensure_unique_ids(docs).select(
        *named_columns(doc_id="bigint(doc_id)", text="coalesce(string(text), '')")
    )
    return with_next_row(
        texts, "doc_id", descending=True, tree=merkle_tree(col("text"))
    )


def compare_versions(paired_docs: DataFrame) -> DataFrame:
    """Return the root hashes and similarity of each document's original and edited versions.

    Expects the output of ``pair_with_next_doc`` plus an ``edited`` text column. ``near_next``, the similarity to the
    next document, is a baseline for chance overlap. ``first_edited_paragraph`` is null if the versions are equal.
    """
    tree = col("tree")
    edited_tree = col("edited_tree")
    return paired_docs.withColumn("edited_tree", merkle_tree(col("edited"))).select(
        "doc_id",
        *named_columns(
            n_chars="bigint(length(text))",
            edited_sha256="sha2(edited, 256)",
            fingerprint="tree.root",
            edited_fingerprint="edited_tree.root",
            near_edited=tree_similarity(tree, edited_tree),
            near_next=tree_similarity(tree, col("next.tree")),
            first_edited_paragraph=first_changed_paragraph(tree, edited_tree),
        ),
    )


def diff_paragraphs(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Diff two versions of a corpus by paragraph, returning ``doc_id``, ``change`` and ``paragraph``.

    A paragraph is either 'removed' from the old text or 'added' to the new one, and is indexed within that text. Only
    documents whose roots differ are compared, and within them only the sections missing from the other version.
    Moved paragraphs are not reported. A document present in only one version is reported as fully removed or added.
    Null text is treated as empty. For null and duplicate ids, see ``corpus.ensure_unique_ids``.
    """
    old_trees = compute_fingerprints(ensure_unique_ids(old_docs)).toDF(
        "doc_id", "removed"
    )
    new_trees = compute_fingerprints(ensure_unique_ids(new_docs)).toDF(
        "doc_id", "added"
    )
    changed = stored(
        old_trees.join(new_trees, "doc_id", "full").where(
            "NOT removed.root <=> added.root"
        ),
        "edited",
    )
    removed, added = (
        changed.select("doc_id", lit(side).alias("change"), inline(f"{side}.sections"))
        for side in ("removed", "added")
    )
    removed, added = (
        sections.selectExpr(
            "doc_id", "change", "first", "posexplode(paragraphs.hash) AS (place, hash)"
        )
        for sections in _anti_join_both_ways(removed, added)
    )
    removed, added = _anti_join_both_ways(removed, added)
    return removed.unionByName(added).selectExpr(
        "doc_id", "change", "first + place AS paragraph"
    )


def _anti_join_both_ways(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return left.join(right, ["doc_id", "hash"], "anti"), right.join(
        left, ["doc_id", "hash"], "anti"
    )


def _build_paragraph_node(line: Column) -> Column:
    sentences = array_remove(split(line, _SENTENCE_DELIMITER), "")
    hashes = transform(sentences, lambda sentence: xxhash64(sentence))
    return struct(*named_columns(hash=_hash_node("paragraph", line), sentences=hashes))


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(end: Column) -> Column:
        paragraph_hash = get(paragraphs, end - 1)["hash"]
        return (
            (end == size(paragraphs))
            | (paragraph_hash == _EMPTY_PARAGRAPH_HASH)
            | (paragraph_hash < "2")
        )

    def build_section(start: Column, end: Column) -> Column:
        children = slice_array(paragraphs, start, end)
        return struct(
            *named_columns(
                hash=_hash_node("section", array_join(children["hash"], "")),
                first=start,
                paragraphs=children,
            )
        )

    return _let(
        F.filter(sequence(lit(1), size(paragraphs)), is_section_end),
        lambda ends: transform(
            ends, lambda end, i: build_section(coalesce(get(ends, i - 1), lit(0)), end)
        ),
    )


def _distinct_node_hashes(tree: Column) -> Column:
    sections = tree["sections"]
    paragraphs = flatten(sections["paragraphs"])
    sentences = flatten(paragraphs["sentences"]).cast("array<string>")
    return array_distinct(
        concat(array(tree["root"]), sections["hash"], paragraphs["hash"], sentences)
    )


def _first_difference(a: Column, b: Column) -> Column:
    return (
        array_position(zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1
    ).cast("int")


def _hash_node(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]
