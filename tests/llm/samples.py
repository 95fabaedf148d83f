"""Builders for small document tables. All texts are synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "row",
        "digest",
        "ids",
        "start",
        "size",
        "shard",
        "score",
        "kept",
        "quality",
        "tree",
        "a.b",
    ),
    *(
        "word",
        "n",
        "key",
        "length",
        "item_id",
        "rank",
        "terms",
        "toxic",
        "language",
        "logit",
        "next",
        "range",
    ),
)

_SYLLABLES = (
    "ta",
    "ren",
    "mo",
    "il",
    "sha",
    "ne",
    "or",
    "qué",
    "lu",
    "bi",
    "est",
    "an",
)
_COMMON_WORDS = ("the", "of", "and", "a", "in")


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 2, 1))[0] for word in words
    ).strip()


def junk(seed: int, n_words: int) -> str:
    words = prose(seed, n_words).split()
    return (
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * (n_words // 2)),
    )[seed % 3]


def replace_every_nth_word(text: str, n: int, replacement: str = "changed") -> str:
    """Replace every ``n``-th word of the text with ``replacement``."""
    return " ".join(
        replacement if i % n == n - 1 else word for i, word in enumerate(text.split())
    )


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, very long, periodic, duplicate and non-ASCII texts, with IDs spanning the int64 range."""
    return {
        -(2**63): prose(1, 60),
        -5: None,
        0: "",
        1: " \t\n\r\n  ",
        2: prose(2, 30_000),
        3: prose(1, 60),
        4: prose(1, 60).encode().upper().decode(),
        5: "a" * 3000,
        6: "Ünï çödé 漢字 🙂 İß x\x00y\x1f <|endoftext|> it's 1234 é",
        7: "Licensed under CC BY-NC 4.0.\n" + prose(7, 40),
        8: prose(8, 40) + " " + prose(1, 60)[20:260],
        2**63 - 1: prose(1, 60),
    }


def make_arrow_documents(texts) -> pa.Table:
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        dict(
            doc_id=doc_id,
            text=text,
            lang=(None, "en", "fr")[size % 3],
            source=f"s{size % 4}",
            n_chars=size,
        )
        for doc_id, text in pairs
        for size in [len(text or "")]
    ]
    return pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)


def make_documents_df(spark, texts):
    """Create a documents DataFrame from a dict of texts by ID or from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(make_arrow_documents(texts))


def write_corpus(folder: Path, table: pa.Table, labels: dict[int, int | None]) -> str:
    """Write the documents, their labels (used for both quality and toxicity) and a benchmark of edge-case items."""
    items = [
        None,
        "",
        "?!",
        "unheard",
        prose(1, 60),
        "The the THE 漢字 É",
        prose(9, 5000),
    ]
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        pa.table([list(labels), *[list(labels.values())] * 2], schema=LABEL_SCHEMA),
        folder / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def collect_by_doc_id(df) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
