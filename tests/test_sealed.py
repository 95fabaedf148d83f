"""Test writing and reading encrypted extracts. All passphrases and ledger rows are synthetic."""

from __future__ import annotations

import json
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotline.plans.ledger_files import seal_service_ledger
from lotline.sinks import sealed
from lotline.sinks.sealed import IntegrityError, read_encrypted
from lotline.sources.tables import read_table
from tests.support.city import INF, NAN, write_tables
from tests.support.deliveries import PASSPHRASE

SEGMENT_BYTES = 2000
REMARKS = [
    None,
    "",
    "NA",
    "null",
    ' a "b"\\\r\n\x00☕ ',
    "confidential " * 300,
    "middling " * 100,
]
AMOUNTS = [None, NAN, INF, -INF, -0.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
TIMESTAMPS = [
    None,
    datetime(2019, 3, 10, 2, 30, 0, 1),
    datetime.min,
    datetime.max,
    datetime(1582, 10, 10),
]
LEDGER_ROWS = [
    (
        2**63 - 1 - n,
        REMARKS[n % 4],
        n,
        TIMESTAMPS[n % 5],
        None,
        AMOUNTS[n % 8],
        REMARKS[n % 7],
    )
    for n in range(60)
]
LEDGER_ROWS += LEDGER_ROWS


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory) -> list[Path]:
    """Write two extracts of the same ledger, encrypted with the same passphrase, and return their paths."""
    ledger = read_table(
        spark,
        write_tables(tmp_path_factory.mktemp("ledger"), {"services": LEDGER_ROWS}),
        "services",
    )
    output_dirs = [tmp_path_factory.mktemp("sealed") for _ in range(2)]
    for output_dir in output_dirs:
        seal_service_ledger(
            spark,
            {"services": ledger.repartition(3)},
            str(output_dir),
            segment_bytes=SEGMENT_BYTES,
        )
    return [output_dir / "sealed_ledger" for output_dir in output_dirs]


def segments_of(extract: Path) -> list[tuple[int, bytes]]:
    return sorted(
        tuple(row.values()) for row in pq.read_table(extract / "segments").to_pylist()
    )


def test_round_trip_preserves_values_and_respects_segment_size_limit(spark, extracts):
    rows = [
        tuple(row.values())
        for row in read_encrypted(spark, str(extracts[0]), PASSPHRASE)
        .toArrow()
        .to_pylist()
    ]
    assert Counter(repr(row[:-1]) for row in rows) == Counter(map(repr, LEDGER_ROWS))
    row_counts = Counter(row[-1] for row in rows)
    assert all(
        len(ciphertext) - 28 <= SEGMENT_BYTES or row_counts[segment_no] == 1
        for segment_no, ciphertext in segments_of(extracts[0])
    )
    assert (
        max(row_counts.values()) > 2
        and len({segment_no >> 32 for segment_no in row_counts}) == 3
    )


def test_files_and_query_plans_do_not_leak_plaintext_or_secrets(
    spark, extracts, capsys
):
    stored_bytes = (
        b"".join(ciphertext for _, ciphertext in segments_of(extracts[0]))
        + (extracts[0] / "manifest.json").read_bytes()
    )
    read_encrypted(spark, str(extracts[0]), PASSPHRASE).explain(True)
    keys = sealed._derive_keys(
        PASSPHRASE, json.loads((extracts[0] / "manifest.json").read_text())["salt"]
    )
    exposed_bytes = (stored_bytes + capsys.readouterr().out.encode()).lower()
    assert not any(
        secret.encode() in exposed_bytes
        for secret in ["confidential", PASSPHRASE, *(key.hex() for key in keys)]
    )


@pytest.mark.parametrize(
    "tamper, reason",
    [
        (
            lambda segments, _: [
                *segments[:-1],
                (segments[-1][0], segments[-1][1][:20] + segments[-1][1][:19:-1]),
            ],
            "1 segments were changed",
        ),
        (
            lambda segments, _: [
                (segments[0][0], b""),
                (segments[1][0], None),
                *segments[2:],
            ],
            "2 segments were changed",
        ),
        (
            lambda segments, _: [
                (segments[0][0], segments[1][1]),
                (segments[1][0], segments[0][1]),
                *segments[2:],
            ],
            "2 segments were changed",
        ),
        (
            lambda segments, other_segments: [other_segments[0], *segments[1:]],
            "another extract",
        ),
        (lambda segments, _: [*segments[:-1], segments[0]], "1 segments are doubled"),
        (lambda segments, _: segments[:-1], "1 segments are missing"),
    ],
    ids=["altered", "emptied", "swapped", "foreign", "doubled", "cut short"],
)
def test_rejects_tampered_extract(spark, extracts, tmp_path, tamper, reason):
    shutil.copy(extracts[0] / "manifest.json", tmp_path)
    segments = pa.table(
        list(zip(*tamper(*map(segments_of, extracts)))), ["segment_no", "sealed"]
    )
    pq.write_to_dataset(segments, tmp_path / "segments")
    with pytest.raises(IntegrityError, match=reason):
        read_encrypted(spark, str(tmp_path), PASSPHRASE)


def test_rejects_wrong_passphrase_tampered_manifest_and_missing_files(
    spark, extracts, tmp_path
):
    def assert_rejected(extract_dir: Path, passphrase: str, reason: str) -> None:
        with pytest.raises(IntegrityError, match=reason):
            read_encrypted(spark, str(extract_dir), passphrase)

    manifest = json.loads((extracts[0] / "manifest.json").read_text())
    assert_rejected(extracts[0], "a wrong guess", "passphrase")
    assert_rejected(tmp_path, PASSPHRASE, "no readable manifest")
    (tmp_path / "manifest.json").write_text(
        json.dumps(manifest | {"n_segments": 0, "checksum": 0})
    )
    assert_rejected(tmp_path, PASSPHRASE, "manifest was changed")
    (tmp_path / "manifest.json").write_text(json.dumps(manifest))
    assert_rejected(tmp_path, PASSPHRASE, "cannot be read")


def test_empty_ledger_overwrites_existing_extract(spark, extracts, empty, tmp_path):
    shutil.copytree(extracts[0], tmp_path / "sealed_ledger")
    assert seal_service_ledger(spark, empty, str(tmp_path)).collect() == []
