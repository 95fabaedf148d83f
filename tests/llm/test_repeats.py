from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm.queries import repeated_passage_report
from lotline.llm.repeats import remove_repeated_substrings
from lotline.llm.suffix_sort import find_runs, find_duplicate_suffixes
from tests.llm.brute_force import duplicate_byte_masks
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents_df,
    edge_case_texts,
    prose,
)
from tests.support.settings import changed_settings


def apply_removal_mask(text: str | None, mask: list[bool]) -> bytes:
    return bytes(
        byte for byte, is_removed in zip((text or "").encode(), mask) if not is_removed
    )


def test_removes_exactly_the_duplicate_bytes_from_edge_case_texts(spark, odd_corpus):
    texts = edge_case_texts()
    expected = {
        doc_id: (
            doc_id,
            len(mask),
            sum(mask),
            sum(is_removed for is_removed, _ in groupby(mask)),
            hashlib.sha256(apply_removal_mask(texts[doc_id], mask)).hexdigest(),
        )
        for doc_id, mask in duplicate_byte_masks(texts, 100).items()
    }
    assert {
        n: tuple(row)
        for n, row in collect_by_doc_id(
            repeated_passage_report(spark, odd_corpus)
        ).items()
    } == expected


@pytest.mark.parametrize("depth, bucket_windows", [(100, 50), (13, 1 << 19), (2, 500)])
def test_oversized_and_partial_buckets_do_not_affect_result(
    spark, many_tasks, depth, bucket_windows
):
    rng, passage = random.Random(depth), prose(0, 45)
    texts = {
        n: prose(n, 15)
        + passage[rng.randrange(60) : rng.randrange(140, 260)]
        + prose(-n, 9)
        for n in range(90)
    }
    texts |= {
        100: "ab" * 51,
        101: "x" * 101,
        102: "y" * 100,
        103: passage[:99],
        104: passage[99:],
    }
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        rows = collect_by_doc_id(
            remove_repeated_substrings(
                make_documents_df(spark, texts), depth, bucket_windows
            )
        )
    expected_masks = duplicate_byte_masks(texts, depth)
    assert {n: row.kept for n, row in rows.items()} == {
        n: apply_removal_mask(texts[n], expected_masks[n]) for n in texts
    }


def test_splitting_multibyte_character_leaves_valid_text(spark):
    # In UTF-8, é and ĩ share their second byte, and ä and ö share their first byte.
    row = collect_by_doc_id(
        remove_repeated_substrings(
            make_documents_df(spark, {1: "1é shared ä1", 2: "2ĩ shared ö2"}), depth=6
        )
    )[2]
    assert (row.kept, row.text, [tuple(span) for span in row.removed]) == (
        b"2\xc4\xb62",
        "22",
        [(2, 12)],
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=150), min_size=1, max_size=5),
    st.sampled_from([1, 3, 9, 20, 100]),
)
def test_runs_cover_every_window_once_and_equal_windows_share_radix_digit(texts, depth):
    digits = [
        ((row, start + offset), digit)
        for runs in find_runs(pa.array(texts), depth)
        for row, start, size, digit in zip(
            *(runs[name].tolist() for name in ("row", "start", "size", "digit"))
        )
        for offset in range(size)
    ]
    windows = {
        (row, n): text[n : n + depth]
        for row, text in enumerate(texts)
        for n in range(len(text) - depth + 1)
    }
    assert [position for position, _ in digits] == list(windows)
    assert len({(windows[position], digit) for position, digit in digits}) == len(
        set(windows.values())
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"\xff" * 9]), min_size=20, max_size=80
    ),
    st.integers(1, 20),
)
def test_radix_sort_flags_all_duplicates_after_first_occurrence(parts, depth):
    data = b"".join(parts)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    is_duplicate = find_duplicate_suffixes(
        np.frombuffer(data, np.uint8),
        np.arange(len(windows)),
        np.zeros(len(windows)),
        depth,
    )
    assert is_duplicate.tolist() == [
        window in windows[:n] for n, window in enumerate(windows)
    ]
