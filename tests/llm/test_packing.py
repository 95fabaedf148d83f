from __future__ import annotations

import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotline.llm.corpus import read_table
from lotline.llm.packing import (
    assemble_sequences,
    assign_sequences,
    chunk_documents,
    pack_pieces,
)
from lotline.llm.queries import packing_report
from lotline.llm.tokenizing import load_encoder, vocabulary_path
from tests.llm.samples import edge_case_texts


def test_chunking_covers_each_token_of_edge_case_texts_once(spark, odd_corpus):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in edge_case_texts().items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    assert sorted(
        tuple(row)[:5] for row in packing_report(spark, odd_corpus).collect()
    ) == sorted(expected)


def test_sequences_are_contiguous_nearly_full_and_assembled_in_order(spark, sample):
    pieces = chunk_documents(
        read_table(spark, sample),
        vocabulary_path("word_bpe_49k.json"),
        end_id=2,
        capacity=2048,
    )
    packed = pack_pieces(pieces, 2048, group_pieces=120)
    rows = sorted(packed.collect(), key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 2048, pad_id=-1).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(row.length for row in rows) > 0.93 * 2048 * len(sequences)
    for sequence_id, sequence_rows in groupby(rows, lambda row: row.sequence_id):
        ids, lengths = [], []
        for row in sequence_rows:
            assert row.offset == len(ids)
            ids += np.frombuffer(row.ids, "<u4").tolist()
            lengths.append(row.length)
        padding = [] if len(ids).bit_count() == 1 else [-1] * (2048 - len(ids))
        assert len(ids) <= 2048 and tuple(sequences[sequence_id]) == (
            sequence_id,
            ids + padding,
            lengths,
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    lengths.sort(reverse=True)
    bins = [[] for _ in range(-(-sum(lengths) // 64))]
    for length, sequence_id, offset in zip(
        lengths, *assign_sequences(lengths, 64, parity_tokens=16)
    ):
        costs = [
            (sum(n + n * n / 16 for n in sizes), index)
            for index, sizes in enumerate(bins)
            if sum(sizes) + length <= 64
        ]
        expected = min(costs, default=(0, len(bins)))[1]
        bins += [] if costs else [[]]
        assert (sequence_id, offset) == (expected, sum(bins[expected]))
        bins[expected].append(length)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_deduplicated_words_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = load_encoder(vocabulary_path(name))
    tricky_texts = [
        "ΟΔΟΣ ΟΔΟΣ. a b ́c",
        "Plain, words!!! (and) x-y don't 12ab ... <|ENDOFTEXT|> a<|endoftext|>b",
    ]
    for texts in (
        [*(text or "" for text in edge_case_texts().values())],
        tricky_texts,
        ["İstanbul, and more."],
        ["", ""],
    ):
        batches = encoder(
            [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
        )
        encoded = [ids for batch in batches for ids in batch["ids"].to_pylist()]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
