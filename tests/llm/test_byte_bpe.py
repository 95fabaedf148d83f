from __future__ import annotations

import hashlib
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm.byte_bpe import BpeMerger, Vocabulary, decode, encode
from lotline.llm.corpus import read_table
from lotline.llm.queries import bpe_round_trip
from lotline.llm.tokenizing import vocabulary_path
from lotline.llm.word_splitting import (
    SPLIT_PATTERN,
    matches,
    spaced_chunks,
    split_words,
)
from tests.llm.samples import collect_by_doc_id, make_documents_df, edge_case_texts


@cache
def loaded(
    name: str = "byte_bpe_50k.tiktoken", pattern: str = SPLIT_PATTERN
) -> tuple[Vocabulary, tiktoken.Encoding]:
    vocabulary = Vocabulary.load(vocabulary_path(name))
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return vocabulary, tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, odd_corpus):
    rows = collect_by_doc_id(
        bpe_round_trip(spark, odd_corpus).where("doc_id NOT IN (3, 5)")
    )
    assert len(rows) == len(edge_case_texts()) - 2
    for doc_id, row in rows.items():
        text = edge_case_texts()[doc_id] or ""
        ids = loaded()[1].encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_encode_matches_tiktoken_with_small_blocks_and_alternate_vocabulary(
    spark, sample
):
    vocabulary, reference = loaded("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, sample)
    encoded = collect_by_doc_id(encode(docs, vocabulary, block_bytes=100_000))
    assert all(
        encoded[row.doc_id].ids == reference.encode_ordinary(row.text)
        for row in docs.collect()
    )


def test_splitting_matches_tiktoken_across_unicode_versions(spark):
    vocabulary, reference = loaded()
    code_points = [
        code_point
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = {
        n: " ".join(f"{chr(code_point)}'s" for code_point in code_points[n::4])
        for n in range(4)
    }
    encoded = collect_by_doc_id(encode(make_documents_df(spark, texts), vocabulary))
    assert all(
        encoded[n].ids == reference.encode_ordinary(text) for n, text in texts.items()
    )


def test_custom_split_pattern_is_applied_to_unchunked_text(spark):
    pattern = r"\S+ ?|\s"
    texts = {1: "spaces end the words, même là", 2: None}
    vocabulary, reference = loaded(pattern=pattern)
    encoded = collect_by_doc_id(
        encode(make_documents_df(spark, texts), vocabulary, pattern)
    )
    assert all(
        encoded[n].ids == reference.encode_ordinary(text or "")
        for n, text in texts.items()
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text("as'1.é漢 \t\n\x1c\x85\xa0\u1680\u2003\u3000", max_size=25),
        min_size=1,
        max_size=5,
    )
)
def test_chunking_preserves_word_splits(texts):
    texts = pa.array(["skipped", *texts])[1:]
    chunked_words = [
        split_words(chunks.values, SPLIT_PATTERN).flatten().to_pylist()
        for chunks in spaced_chunks(texts)
    ]
    assert chunked_words == matches(texts, SPLIT_PATTERN).to_pylist()


def test_encode_and_decode_preserve_rows_with_null_or_duplicate_ids(spark):
    vocabulary, _ = loaded()
    encoded = encode(
        make_documents_df(spark, [(None, ""), (1, None), (1, None)]), vocabulary
    )
    rows = decode(
        encoded.union(spark.sql("SELECT 2L, CAST(NULL AS array<int>)")), vocabulary
    ).collect()
    assert [tuple(row) for row in rows] == [
        (None, [], b""),
        (1, [], b""),
        (1, [], b""),
        (2, None, b""),
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text("ae .=-0l", min_size=1, max_size=40) | st.text(min_size=1, max_size=10),
        max_size=8,
    )
)
def test_merger_merges_overlapping_pairs_left_to_right(words):
    vocabulary, unsplit_reference = loaded(pattern="(?s).+")
    words = [*words, *(word[0] * len(word) for word in words)]
    token_ids = BpeMerger(pa.array(words, pa.string()), vocabulary).run()
    assert token_ids.to_pylist() == [
        unsplit_reference.encode_ordinary(word) for word in words
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary([b"a", b"b", b"ab"])
