from __future__ import annotations

import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    make_arrow_documents,
    edge_case_texts,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write the edge-case texts plus a null ID, a duplicate row, an ID with two texts and conflicting column names."""
    texts = edge_case_texts()
    table = make_arrow_documents(
        [
            *texts.items(),
            (None, texts[3]),
            (3, texts[3]),
            (5, "A text that sorts first"),
        ]
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, [["clash"] * len(table)])
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        table,
        {1: 0, 2: 1, 3: 1, 5: 0, 7: None, 8: 1, 99: 0},
    )


@pytest.fixture(scope="session")
def tidy_corpus(tmp_path_factory) -> str:
    """Write the same documents as ``odd_corpus``, with one row per ID."""
    return write_corpus(
        tmp_path_factory.mktemp("tidy-corpus"),
        make_arrow_documents(edge_case_texts()),
        {},
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("empty-corpus"), make_arrow_documents({}), {}
    )
