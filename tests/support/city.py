"""A small synthetic city dataset with as many data quality issues as the schemas allow."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lotline import codes
from lotline.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

SERVICE_CODES = [
    (1, "\tMowing "),
    (2, "\tBuilding Board Up"),
    (3, "\tVacant Building Registration "),
    (4, "\tVacant Building Penalty"),
    (5, "\tSpraying"),
    (6, "\tInterest"),
    (7, "\tbuilding board up"),
    (8, "Mowing"),
    (9, "\t"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    SCHEMAS["parcels"]["outline"]: pa.list_(
        pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
    ),
}

_EDGE_CASE_HANDLES = [
    None,
    None,
    "",
    "junk",
    'a,"b"\nc',
    "10000NA0010",
    "10001000NA",
    "20001000010",
    "10001000010\n",
]
_EDGE_CASE_BLOCK_PARCELS = [
    (None, 10),
    (NAN, 10),
    (INF, None),
    (1.0, None),
    (1.0, 1234),
    (-0.05, -5),
    (12345.67, 1),
]
_EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "02/30/2017 00:00:00",
    "01/05/2018",
    "1/1/2018 24:00:00",
    "1/1/2018 0:00:00 AM",
    "1/1/2018 1:00:00\n",
    " 03-12-2017  02:30:00 ",
    "3.12.17 12:00:01am",
    "12/31/68 11:59:59 Pm",
    "1/1/69 0:00:00",
    "12/31/2015 23:59:59",
    "1/1/2016 0:00:00",
]


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write one Parquet file per table in ``SCHEMAS``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to Parquet with the schema of ``table``, padding short rows with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        ),
        path,
    )


def grid_point(column: float, row: float) -> tuple[float, float]:
    """Return the (longitude, latitude) of a point on a slightly rotated grid of lots of about 10 by 22 metres."""
    return (
        -90.25 + 0.00011 * column - 0.00002 * row,
        38.6 + 0.0002 * row + 0.00001 * column,
    )


def make_ring(*corners: tuple[float, float]) -> list[tuple[float, float]]:
    return [grid_point(*corner) for corner in (*corners, corners[0])]


def make_lot(column: float, row: float, size: float = 1) -> list[tuple[float, float]]:
    return make_ring(
        (column, row),
        (column + size, row),
        (column + size, row + size),
        (column, row + size),
    )


def make_edge_case_city(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate every table except ``landed_files``, skewed so one parcel has a third of each department's records."""
    rng = random.Random(seed)
    choice = rng.choice
    lots = {
        (1 + row + 0.35 * (column // 12), 10 * (1 + column % 12)): make_lot(
            column, row + row // 2 * 2
        )
        for row in range(12)
        for column in range(24)
    }
    handles = [
        f"1{round(block * 100):06d}{choice('0' * 15 + '17')}{parcel:03d}"
        for block, parcel in lots
    ]

    def random_handle() -> str | None:
        valid = choice(handles)
        mistyped = choice(
            [
                f" {valid}",
                f"{valid}.0",
                valid[:-1],
                valid[:-1] + "O",
                valid + "0",
                valid[1:],
            ]
        )
        return rng.choices(
            [handles[0], valid, mistyped, choice(_EDGE_CASE_HANDLES)], [33, 58, 5, 4]
        )[0]

    def random_block_parcel() -> tuple:
        return rng.choices(
            [(1.0, 10), choice(list(lots)), choice(_EDGE_CASE_BLOCK_PARCELS)],
            [33, 63, 4],
        )[0]

    def random_year() -> int | None:
        return choice([None, *range(2009, 2022), *range(2009, 2022)])

    def random_timestamp() -> datetime | None:
        # Ten-day steps often produce gaps of exactly 30, 90 and 730 days.
        offset = timedelta(
            days=10 * rng.randrange(330), microseconds=choice([0, 0, 0, 1])
        )
        return None if rng.random() < 0.03 else datetime(2012, 3, 11, 2, 30) + offset

    def random_issue_date() -> str | None:
        issued_at = random_timestamp()
        date_format = choice(["%m/%d/%y %H:%M:%S", "%m-%d-%Y %I:%M:%S %p"])
        return (
            issued_at.strftime(date_format)
            if issued_at and rng.random() < 0.8
            else choice(_EDGE_CASE_DATES)
        )

    def random_owner_field(*spellings: str) -> str | None:
        return (
            choice([None, " ", ".,", *spellings * 3]) if rng.random() < 0.9 else "CITY"
        )

    def make_assessment() -> tuple:
        land_use = choice(
            [
                None,
                1010,
                1010,
                9100,
                9100,
                9111,
                5000,
                5100,
                9140,
                1110,
                1110,
                1110,
                7600,
            ]
        )
        owner_no = rng.randrange(250)
        street_no = rng.randrange(400)
        return (
            random_handle(),
            choice([None, 0, 2015, 2016, 2017, 2019, 2020]),
            choice([None, 18, 19, 27, 28, 30, 37, 38]),
            land_use,
            choice([None, 6242, *[1110] * 30]),
            random_owner_field(f"RENÉ {owner_no} INC", f" rené  {owner_no}, Inc."),
            random_owner_field(
                f"{street_no} ELM ST", f"{street_no} Elm St.", f"RENÉ {street_no} INC"
            ),
        )

    def make_service(service_id: int) -> tuple:
        performed_at = random_timestamp()
        delay = timedelta(days=choice([-1, 2, 2, 30, 400]), microseconds=choice([0, 1]))
        return (
            service_id,
            random_handle(),
            choice([None, 99, *[1] * 30, 2, 2, 2, 3, 4, *[5, 6] * 8, 7, 8, 9]),
            performed_at,
            performed_at + delay if performed_at and rng.random() < 0.95 else None,
            choice(
                [
                    None,
                    NAN,
                    INF,
                    -INF,
                    -20.5,
                    0.001,
                    *(rng.randrange(30000) / 100 for _ in range(20)),
                ]
            ),
            choice([None, 'said "no",\r\nleft']),
        )

    def make_numbered_rows(count: int, make_record) -> list[tuple]:
        return [
            (row_no, *make_record())
            for row_no in rng.sample(range(-5, 5 * count), count)
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 10), len(rows) + len(rows) // 10
        )

    parcel_rows = [
        (key, [choice([shape, shape[::-1]])])
        for key, shape in zip(handles, lots.values(), strict=True)
    ]
    parcel_rows += rng.sample(parcel_rows, 12) + [parcel_rows[5]] * 6
    parcel_rows += [
        (choice(handles), outline) for outline in _make_edge_case_outlines() * 2
    ]
    malformed_handles = [*_EDGE_CASE_HANDLES, f" {handles[3]}", "1.000100001e10"]
    parcel_rows += [
        (key, [make_lot(column, -1)]) for column, key in enumerate(malformed_handles)
    ]
    numeric_handles = [None, NAN, INF, 1.5, 1e15, -3.0, *map(float, handles)]
    balances = [None, NAN, 0.0, 0.0, -3.5, 0.004, 0.1, 0.2, 118.6, 2345.67]
    permit_kinds = ["demolition", "demolition", "building", "occupancy", "Building"]
    tables = {
        "parcels": make_numbered_rows(len(parcel_rows), iter(parcel_rows).__next__),
        "assessments": make_numbered_rows(900, make_assessment),
        "buildings": make_numbered_rows(
            400,
            lambda: (
                choice(["commercial", "residential", "other"]),
                *random_block_parcel(),
                choice([None, "OF", "IN", "of", "OF "]),
            ),
        ),
        "condemnations": make_numbered_rows(
            300,
            lambda: (
                random_handle(),
                choice([None, "", "B", "L", "b"]),
                choice([None, "", "zz", *codes.CONDEMNATION_TYPES]),
            ),
        ),
        "land_bank": make_numbered_rows(
            150,
            lambda: (
                random_handle(),
                choice([None, "Available", "Available", "available", "Sold"]),
                choice([None, "", " Side Yard ", 'Mixed, "see"\nfile \\', "Café ☕"]),
            ),
        ),
        "maintained": make_numbered_rows(
            250,
            lambda: (
                choice(numeric_handles),
                choice(
                    [
                        None,
                        "",
                        "Vacant Lot",
                        "vacant building",
                        *["Vacant Building"] * 4,
                    ]
                ),
            ),
        ),
        "surveys": add_duplicates(
            [(random_handle(), random_year()) for _ in range(300)]
        ),
        "tax_bills": add_duplicates(
            [
                (*random_block_parcel(), choice(balances), random_year())
                for _ in range(1500)
            ]
        ),
        "permits": add_duplicates(
            [
                (
                    choice(permit_kinds),
                    random_handle(),
                    *random_block_parcel(),
                    random_issue_date(),
                )
                for _ in range(600)
            ]
        ),
        "services": add_duplicates(
            [make_service(service_id) for service_id in range(1200)]
        ),
        "service_codes": SERVICE_CODES,
    }
    return {
        name: rows + _make_baseline_block().get(name, [])
        for name, rows in tables.items()
    }


def _make_baseline_block() -> dict[str, list[tuple]]:
    """Build a minimal block where every third parcel is an available land bank lot and the rest are residential."""
    handles = {parcel_no: f"10099000{parcel_no:03d}" for parcel_no in range(9)}
    return {
        "parcels": [
            (10_000 - parcel_no, handle, [make_lot(parcel_no, -10)])
            for parcel_no, handle in handles.items()
        ],
        "buildings": [
            (10_000 + parcel_no, "residential", 99.0, parcel_no, None)
            for parcel_no in handles
            if parcel_no % 3
        ],
        "land_bank": [
            (10_000 + parcel_no, handles[parcel_no], "Available", None)
            for parcel_no in (0, 3, 6)
        ],
    }


def _make_edge_case_outlines() -> list:
    circle = [
        (40 + math.cos(step * math.pi / 30), math.sin(step * math.pi / 30))
        for step in range(60)
    ]
    self_intersecting = [*circle[:20], circle[21], circle[20], *circle[22:]]
    square = make_lot(30, 0)
    return [
        None,
        [],
        [None],
        [[]],
        [square, None],
        [square[:3]],
        [square[:-1]],
        [[*square[:2], None, *square[2:]]],
        [[*square[:2], (NAN, 38.6), (None, 38.6), *square[2:]]],
        [[(y, x) for x, y in square]],
        [[grid_point(31, 5)] * 4],
        [make_ring((33, 0), (34, 1), (34, 0), (33, 1))],
        [make_lot(35, 0, 3), make_lot(36, 1)],
        [make_lot(36, 1)],
        [make_ring(*circle)],
        [make_ring(*self_intersecting)],
        [[(-93.0, 36.0), (-92.999, 36.0), (-92.999, 36.001), (-93.0, 36.0)]],
    ]
