"""Tests for reading one large CSV file in parallel splits. All records are synthetic, some deliberately malformed."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from lotline.plans.ledger_files import import_ledger_file
from lotline.sources.tables import SCHEMAS, SchemaError
from tests.support.city import INF, NAN
from tests.support.deliveries import make_csv_file
from tests.support.settings import changed_settings

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    "é",
    "NA",
    "\\",
]


@pytest.fixture
def small_splits(spark):
    sizes = {
        "files.maxPartitionBytes": "300",
        "files.maxPartitionNum": "8",
        "execution.arrow.maxRecordsPerBatch": "17",
    }
    with changed_settings(
        spark, {f"spark.sql.{name}": size for name, size in sizes.items()}
    ):
        yield


def test_ledger_import_is_lossless_and_idempotent(spark, small_splits, tmp_path):
    timestamp = datetime(2019, 3, 10, 2, 30, 0, 999_999)
    remarks = [
        None,
        "",
        "NA",
        ' a "b" \\ ',
        "x\r\ny\rz\n\n",
        '1,"2",3,NA,NA,4.0,"5"\n' * 60,
        "plain\n" * 400,
        "☕",
    ]
    amounts = [None, NAN, INF, -INF, 0.1 + 0.2, 5e-324, -1e300]
    rows = [
        (n // 2, remarks[n % 3], n, timestamp, None, amounts[n % 7], remarks[n % 8])
        for n in range(40)
    ]
    (tmp_path / "ledger.csv").write_bytes(
        make_csv_file(",".join(SCHEMAS["services"]), rows, backwards=True)[:-1]
    )
    for _ in range(2):
        imported = import_ledger_file(spark, f"{tmp_path}/ledger.csv", str(tmp_path))
    assert imported.dtypes == [("record_no", "bigint"), *SCHEMAS["services"].items()]
    assert repr(sorted(map(tuple, imported.collect()))) == repr(
        [(n, *row) for n, row in enumerate(rows, 1)]
    )
    assert len(imported.inputFiles()) > 3


@pytest.mark.parametrize(
    "content, reason",
    [(b"", "no header"), (b"service_id,handle\n1,a\n", "lacks.*serv_type")],
)
def test_rejects_invalid_header(spark, tmp_path, content, reason):
    (tmp_path / "ledger.csv").write_bytes(content)
    with pytest.raises(SchemaError, match=reason):
        import_ledger_file(spark, f"{tmp_path}/ledger.csv")
