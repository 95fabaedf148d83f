"""Versioned storage for the city-wide source tables. Versions share unchanged data files.

An update writes only the new records of the changed sub-blocks, into its own folder. It then atomically publishes one
manifest for all 14 tables. Readers see none of the update until then, so an interrupted update leaves every table at
the previous version. A rollback only publishes a new manifest.

    versions/v0000000002.json       the manifest of version 2
    data/<write>/part=surveys-7/    the surveys in bucket 7, as written by one update
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, lit

from lotline import storage
from lotline.functions.text import matches
from lotline.operators.frames import named_columns, union_by_name
from lotline.session import map_concurrently
from lotline.sources.extracts import EXTRACTS
from lotline.sources.tables import Tables
from lotline.sources.versions import (
    CODES_TABLE,
    RECORD_COLUMNS,
    Part,
    Version,
    union_as_records,
    place_bucket_id,
    get_unused_fields,
    place_join_condition,
    build_place_lookup,
)

BUCKET_ROWS = 4_000_000

# The upper limit bounds the manifest size, and therefore everything an update collects or broadcasts.
MIN_BUCKETS, MAX_BUCKETS = 4, 1 << 16

# A bucket is compacted once this many versions have appended to it, or most of its rows are superseded.
MAX_WRITES_PER_BUCKET = 8

# Row count that justifies a separate task, and a separate write for a table, without the other tables' columns.
WRITE_ROWS = 250_000

# xxhash64 skips nulls, so include null flags to detect a value that has moved to an adjacent column.
_ROW_HASH = (
    f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in RECORD_COLUMNS)})"
)

# Hashes are summed in three bit segments, which is as exact as a decimal sum and far cheaper.
_HASH_BITS = 22
_HASH_SUMS = (
    f"sum(hash & {2**_HASH_BITS - 1})",
    f"sum(shiftright(hash, {_HASH_BITS}) & {2**_HASH_BITS - 1})",
    f"sum(shiftright(hash, {2 * _HASH_BITS}))",
)

_PROVENANCE_COLUMNS = ("delivery_id", "file_id", "record_no")


class CityStore:
    """A versioned, single-writer table store. A concurrent writer fails instead of overwriting the first's commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._data = f"{folder}/data"
        self._own_writes: list[storage.OwnedFolder] = []
        # Checksums of version 0 by table and place. Set only if this instance created the store.
        self._first_digests: DataFrame | None = None

    def versions(self) -> list[int]:
        """Return the retained version numbers, oldest first."""
        names = set(storage.list_names(self.spark, f"{self.folder}/versions"))
        published = (
            name.removesuffix(".json")
            for name in names
            if re.fullmatch(r"v[0-9]+\.json", name)
        )
        return sorted(
            int(name[1:]) for name in published if f"{name}.expired" not in names
        )

    def version(self) -> int | None:
        """The number of the current version, or None if there is none yet."""
        return max(self.versions(), default=None)

    def open(self, number: int | None = None) -> Version:
        """Open a retained version, by default the current one."""
        retained = self.versions()
        number = max(retained, default=0) if number is None else number
        if number not in retained:
            raise FileNotFoundError(
                f"{self.folder} keeps the versions {retained}, and not {number}"
            )
        return Version.from_manifest(
            self.spark,
            self._data,
            storage.read_text_file(self.spark, self._note(number)),
        )

    def tables(self, number: int | None = None) -> dict[str, DataFrame]:
        """Return all 14 tables of one version."""
        version = self.open(number)
        return {name: version.table(name) for name in EXTRACTS}

    def create(self, tables: Tables, n_buckets: int | None = None) -> Version:
        """Write version 0. By default, the bucket count is derived from the record and core counts."""
        records_df = union_as_records(tables)
        checksums_df = storage.materialize(
            _compute_checksums(records_df, "source_table", "place"), "digests"
        )
        if n_buckets is None:
            (n_rows,) = checksums_df.agg(F.sum("n_rows")).first()
            n_buckets = _bucket_count(
                n_rows or 0, self.spark.sparkContext.defaultParallelism
            )
        version = self._publish(
            Version(self.spark, self._data, 0, "start", n_buckets, frozenset(), {}),
            records_df,
            checksums_df,
        )
        self._first_digests = checksums_df
        return version

    def replace_places(
        self,
        sub_blocks_df: DataFrame,
        new: DataFrame,
        change: str,
        allow_empty: bool = False,
    ) -> Version:
        """Overwrite all records of the given sub-blocks, and all service codes, with the unioned records in ``new``.

        ``sub_blocks_df`` has one column, and the new records must belong to those sub-blocks. Both inputs are read more
        than once. Only the buckets containing these sub-blocks are read from the store. Unchanged sub-blocks are not
        written. If nothing changed, a new version is created only if ``allow_empty`` is set.
        """
        current = self.open()
        codes_df = self.spark.range(1, numPartitions=1).select(lit(CODES_TABLE))
        places = (
            sub_blocks_df.toDF("place")
            .where(matches(col("place"), "[0-9]{6}"))
            .union(codes_df)
        )
        checksums_df = storage.materialize(
            _compute_checksums(new, "source_table", "place"), "digests"
        )
        changed_places, n_unchanged = _diff_digests(
            current, places, checksums_df, self._first_digests
        )
        if not changed_places and not allow_empty:
            return current

        sizes = current.bucket_sizes()
        number = current.number + 1
        n_writes = Counter(
            bucket
            for bucket, _ in {(part.bucket, part.written_in) for part in current.parts}
        )
        to_compact = current.within(
            {
                b
                for b in n_unchanged
                if 2 * n_unchanged[b] < sizes[b] or n_writes[b] >= MAX_WRITES_PER_BUCKET
            }
        )
        replaced = {**current.replaced, **dict.fromkeys(changed_places, number)}
        compacted_df = replace(to_compact, replaced=replaced).records()
        lookup_df = build_place_lookup(self.spark, changed_places)
        checksums_df = union_by_name(
            [
                checksums_df.join(lookup_df, "place"),
                _compute_checksums(compacted_df, "source_table", "place"),
            ]
        )
        changed_df = new.join(
            lookup_df.toDF("changed"), place_join_condition("changed")
        ).drop("changed")
        version = replace(
            current,
            number=number,
            change=change,
            parts=current.parts - to_compact.parts,
            replaced=replaced,
        )
        return self._publish(
            version, union_by_name([changed_df, compacted_df]), checksums_df
        )

    def roll_back(self, number: int) -> Version:
        """Publish a new version identical to a retained one, without reading or copying any records."""
        return self._publish(
            replace(
                self.open(number),
                number=self.version() + 1,
                change=f"rollback to {number}",
            )
        )

    def compact(self, n_buckets: int | None = None) -> Version:
        """Rewrite the current records, dropping superseded ones. Pass ``n_buckets`` to rebucket a store that has grown."""
        current = self.open()
        version = replace(
            current, number=current.number + 1, change="compaction", parts=frozenset()
        )
        return self._publish(
            replace(version, n_buckets=n_buckets or current.n_buckets),
            current.records(),
        )

    def faulty_parts(self, number: int | None = None) -> list[Part]:
        """Return the parts of a version that are missing or do not match the manifest's row counts and checksums."""
        version = self.open(number)
        existing_parts = [
            part
            for part in version.parts
            if storage.exists(self.spark, version.folder_of(part))
        ]
        actual_parts = set(
            _compute_parts(version.rows_of(existing_parts), version.n_buckets)
        )
        return sorted(
            part
            for part in version.parts
            if part._replace(write="") not in actual_parts
        )

    def expire(self, version_numbers: Iterable[int]) -> list[str]:
        """Expire versions and clean up the parts that no retained version references. The current one cannot be expired.

        Only parts written by this instance are deleted. The folders of other unreferenced parts, from earlier or
        interrupted runs, are returned and listed in ``unused.txt`` for a retention policy to remove. Superseded records
        that share a part with current ones stay on disk until their bucket is rewritten, for example by ``compact``.
        """
        expiring = set(version_numbers) & set(self.versions())
        if self.version() in expiring:
            raise ValueError("the current version cannot be expired")
        for number in sorted(expiring):
            storage.write_note(self.spark, self._note(number, "expired"), "")
        referenced = {
            (part.write, part.name)
            for number in self.versions()
            for part in self.open(number).parts
        }
        for owned_folder in self._own_writes:
            owned_folder.keep_only(
                {name for write, name in referenced if write == owned_folder.name}
            )
        unreferenced = [
            f"{self._data}/{write}/{name}"
            for write in storage.list_names(self.spark, self._data)
            for name in storage.list_names(self.spark, f"{self._data}/{write}")
            if name.startswith("part=") and (write, name) not in referenced
        ]
        storage.write_note(
            self.spark,
            f"{self.folder}/unused.txt",
            "".join(f"{folder}\n" for folder in unreferenced),
        )
        return unreferenced

    def _publish(
        self,
        version: Version,
        append_df: DataFrame | None = None,
        checksums_df: DataFrame | None = None,
    ) -> Version:
        """Write ``append_df``, if any, and only then commit the manifest. Reuses ``checksums_df`` if given."""
        if not 1 <= version.n_buckets <= MAX_BUCKETS:
            raise ValueError(f"a store has 1 to {MAX_BUCKETS} buckets")
        if append_df is not None:
            written_in = lit(version.number).alias("written_in")
            df = append_df.select(*RECORD_COLUMNS, written_in)
            if checksums_df is None:
                parts = _compute_parts(df, version.n_buckets)
            else:
                parts = _collect_parts(
                    _merge_checksums(
                        checksums_df.select("*", written_in),
                        *_part_key_columns(version.n_buckets),
                    )
                )
            version = replace(
                version, parts=version.parts | self._write(df, parts, version.n_buckets)
            )
        storage.write_text_atomic(
            self.spark, self._note(version.number), version.manifest()
        )
        return version

    def _write(self, df: DataFrame, parts: list[Part], n_buckets: int) -> set[Part]:
        """Write each large table to its own new folder, and all small tables to a shared one."""
        table_sizes, writes = Counter(), defaultdict(list)
        for part in parts:
            table_sizes[part.table] += part.n_rows
        for part in sorted(
            parts, key=lambda part: (-table_sizes[part.table], -part.n_rows)
        ):
            writes[
                part.table if table_sizes[part.table] >= WRITE_ROWS else None
            ].append(part)
        folders = {key: storage.OwnedFolder(self.spark, self._data) for key in writes}
        self._own_writes.extend(folders.values())
        map_concurrently(
            self.spark,
            lambda key: write_parts(df, writes[key], n_buckets, folders[key].location),
            writes,
        )
        return {
            part._replace(write=folders[key].name)
            for key, written_parts in writes.items()
            for part in written_parts
        }

    def _note(self, number: int, kind: str = "json") -> str:
        return f"{self.folder}/versions/v{number:010d}.{kind}"


def write_parts(df: DataFrame, parts: list[Part], n_buckets: int, folder: str) -> None:
    """Write the rows that belong to ``parts``, with one file per ``BUCKET_ROWS`` rows of each part.

    Other tables' columns are dropped and read back as null. So are the provenance columns of a large table if they are
    all null; its records then have no order to preserve and are not sorted. Constant columns are not shuffled.
    """
    spark = df.sparkSession
    tables, buckets, version_numbers, sizes, *_ = zip(*parts)
    part_values = {"source_table": tables, "written_in": version_numbers}
    constant_columns = {
        name: lit(values[0])
        for name, values in part_values.items()
        if len(set(values)) == 1
    }
    df = df.where(col("source_table").isin(*set(tables)))
    keep_provenance = (
        sum(sizes) < WRITE_ROWS
        or not df.where(coalesce(*_PROVENANCE_COLUMNS).isNotNull()).isEmpty()
    )
    df = df.drop(
        *get_unused_fields(set(tables)),
        *constant_columns,
        *([] if keep_provenance else _PROVENANCE_COLUMNS),
    )
    n_files = [n // BUCKET_ROWS + 1 for n in sizes]
    file_layout = {
        "source_table": tables,
        "bucket": buckets,
        "n_files": n_files,
        "files_end": list(accumulate(n_files)),
    }
    n_tasks = min(
        max(spark.sparkContext.defaultParallelism, sum(sizes) // WRITE_ROWS),
        sum(n_files),
    )
    salt = f"if(n_files = 1, 0, pmod(hash(spark_partition_id(), {', '.join(df.columns)}), n_files))"
    join_keys = [
        name for name in ("source_table", "bucket") if name not in constant_columns
    ]
    # Every row matches a part. Use a left join, as an inner join adds a null check that recomputes every place.
    partitioned_df = (
        df.select("*", place_bucket_id(n_buckets))
        .join(
            broadcast(
                spark.createDataFrame(pa.table(file_layout)).drop(*constant_columns)
            ),
            join_keys,
            "left",
        )
        .select(
            *df.columns,
            *named_columns(task=f"int((files_end - 1 - {salt}) % {n_tasks})"),
        )
        .repartitionById(n_tasks, "task")
        .select(*df.columns, *named_columns(**constant_columns))
        .withColumn("part", concat_ws("-", "source_table", place_bucket_id(n_buckets)))
    )
    writer = partitioned_df.write.partitionBy("part").bucketBy(n_buckets, "place")
    if keep_provenance:
        writer = writer.sortBy("place", "delivery_id", "record_no")
    with storage.catalog_entry(spark, "parts") as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=storage.qualify_path(spark, folder)
        )


def _bucket_count(n_rows: int, n_cores: int) -> int:
    """Choose a bucket count that divides evenly among the usable cores, since one task writes or links each bucket."""
    n_usable_cores = max(min(n_cores, n_rows // WRITE_ROWS), 1)
    return min(
        max(-(-n_rows // (BUCKET_ROWS * n_usable_cores)) * n_usable_cores, MIN_BUCKETS),
        MAX_BUCKETS,
    )


def _diff_digests(
    current: Version, places: DataFrame, new: DataFrame, first: DataFrame | None
) -> tuple[list[str], dict[int, int]]:
    """Return the ``places`` whose checksums differ from ``new``, and the unchanged row count of each affected bucket."""
    stored_df = _load_digests(current.around(places), places, first)
    diff_inputs = [
        stored_df.selectExpr("place", "sums AS stored", "n_rows AS n_stored"),
        _merge_checksums(new, "place").selectExpr("place", "sums AS delivered"),
        places.selectExpr("place", "1 AS listed"),
    ]
    place_aggs = named_columns(
        is_changed="count(listed) > 0 AND NOT max(stored) <=> max(delivered)",
        is_stray="count(listed) = 0 AND count(delivered) > 0",
        n_stored="coalesce(sum(n_stored), 0)",
    )
    bucket_aggs = named_columns(
        changed="collect_list(if(is_changed, place, NULL))",
        n_kept="sum(if(is_changed, 0, n_stored))",
        has_strays="bool_or(is_stray)",
    )
    buckets = (
        union_by_name(diff_inputs)
        .groupBy("place")
        .agg(*place_aggs)
        .groupBy(place_bucket_id(current.n_buckets))
        .agg(*bucket_aggs)
        .collect()
    )
    if any(row.has_strays for row in buckets):
        raise ValueError(
            "there are records outside the sub-blocks that they are to replace"
        )
    changed_places = sorted(place for row in buckets for place in row.changed)
    return changed_places, {row.bucket: row.n_kept for row in buckets if row.changed}


def _load_digests(
    version: Version, places: DataFrame, first: DataFrame | None
) -> DataFrame:
    """Return a checksum row for each place of a version, with ``sums`` populated at least for the given ``places``.

    If ``first`` provides the cached checksums of version 0, the parts remaining from that version are not read.
    """
    cached_parts = {
        part for part in version.parts if part.written_in == 0 and first is not None
    }
    lookup_df = broadcast(places.distinct().toDF("listed"))
    records_df = (
        replace(version, parts=version.parts - cached_parts)
        .records()
        .join(lookup_df, place_join_condition("listed"), "left")
    )
    checksums_df = _compute_checksums(
        records_df, "place", hashed=f"if(listed IS NOT NULL, {_ROW_HASH}, NULL)"
    )
    if not cached_parts:
        return checksums_df
    # Within a version, all records of a place come from one write, so cached and computed checksums never overlap.
    cached_df = first.where(
        place_bucket_id(version.n_buckets).isin({part.bucket for part in cached_parts})
    )
    cached_df = replace(version, parts=frozenset(cached_parts)).unreplaced(
        cached_df.withColumn("written_in", lit(0))
    )
    return union_by_name([checksums_df, _merge_checksums(cached_df, "place")])


def _compute_checksums(
    df: DataFrame, *keys: Column | str, hashed: str = _ROW_HASH
) -> DataFrame:
    """Group by ``keys`` and compute each group's row count (``n_rows``) and row hash sums (``sums``)."""
    hashes_df = df.select(*keys, *named_columns(hash=hashed))
    return hashes_df.groupBy(*hashes_df.columns[:-1]).agg(
        *named_columns(n_rows="count(*)", sums=f"array({', '.join(_HASH_SUMS)})")
    )


def _merge_checksums(checksums_df: DataFrame, *keys: Column | str) -> DataFrame:
    sums_sql = ", ".join(f"sum(sums[{index}])" for index in range(len(_HASH_SUMS)))
    return checksums_df.groupBy(*keys).agg(
        *named_columns(n_rows="sum(n_rows)", sums=f"array({sums_sql})")
    )


def _part_key_columns(n_buckets: int) -> list[Column | str]:
    return ["source_table", place_bucket_id(n_buckets), "written_in"]


def _compute_parts(df: DataFrame, n_buckets: int) -> list[Part]:
    return _collect_parts(_compute_checksums(df, *_part_key_columns(n_buckets)))


def _collect_parts(checksums_df: DataFrame) -> list[Part]:
    return [
        Part(
            *part_fields,
            sum(
                hash_sum << index * _HASH_BITS
                for index, hash_sum in enumerate(hash_sums)
            ),
        )
        for *part_fields, hash_sums in checksums_df.collect()
    ]
