"""A snapshot of the city store: a set of immutable parts and the methods to read them.

A part holds the rows that one update wrote for one table and one bucket. The bucketing key, ``place``, is the record's
sub-block, so all records of a handle are in the same bucket of every table. A version also tracks when each sub-block
was last replaced; records written for it before then are superseded.

The parts of all tables are read with one unified schema, mostly null for any given table, so that a single job can
compare them all. A file may omit the columns of other tables.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    substring,
    substring_index,
    when,
)

from lotline import storage
from lotline.functions.keys import build_handle, is_in_handle_range, extract_block_key
from lotline.functions.lookups import literal
from lotline.operators.frames import named_columns, empty_dataframe, union_by_name
from lotline.operators.linkage import BUCKET_COLUMN
from lotline.sources.extracts import EXTRACTS, OFFICE_COLUMNS
from lotline.sources.tables import Tables, to_ddl

# The service codes are the only table not keyed by parcel, so they get a dedicated ``place`` value.
CODES_TABLE = "service_codes"
PARCEL_TABLES = tuple(name for name in EXTRACTS if name != CODES_TABLE)

_LINEAGE_COLUMNS = dict.fromkeys(("delivery_id", "file_id", "record_no"), "bigint")
_DATA_COLUMNS = {
    name: dtype
    for extract in EXTRACTS.values()
    for name, dtype in extract.columns.items()
    if name != "HANDLE"
}
RECORD_COLUMNS = {
    "source_table": "string",
    "place": "string",
    **_LINEAGE_COLUMNS,
    **_DATA_COLUMNS,
}
_PART_SCHEMA = f"{to_ddl(RECORD_COLUMNS)}, written_in int"

# Versions are compared only on the columns supplied by the offices.
COMPARED_COLUMNS = [name for name in _DATA_COLUMNS if name in OFFICE_COLUMNS]

_PARTS_PER_STATEMENT = 1000

# A sub-block's parcels map to slots in one bitmask. A prime modulus spreads them evenly even if numbered in tens.
_SLOTS, _ALL_SLOTS = 61, -1
_PARCEL_NO_EXPR = "try_cast(substr(Handle, 9) AS int)"


class Part(NamedTuple):
    """Part metadata. ``checksum`` ignores row order. ``write`` is the output folder of version ``written_in``."""

    table: str
    bucket: int
    written_in: int
    n_rows: int
    checksum: int
    write: str = ""

    @property
    def name(self) -> str:
        return f"part={self.table}-{self.bucket}"


def union_as_records(tables: Tables) -> DataFrame:
    """Union tables that have the delivery schemas into one DataFrame with ``RECORD_COLUMNS``."""
    records = union_by_name(
        _align_to_record_schema(df, name) for name, df in tables.items()
    )
    place = (
        when(col("source_table") == CODES_TABLE, CODES_TABLE)
        .when(
            is_in_handle_range(col("CityBlock"), col("Parcel")), substring("key", 2, 6)
        )
        .otherwise(place_from_handle(col("key")))
    )
    return (
        records.withColumn("key", record_handle())
        .withColumn("place", place)
        .selectExpr(*RECORD_COLUMNS)
    )


@cache
def record_handle() -> Column:
    """Return a unified record's ``Handle``, building it from block and parcel for tables keyed by those."""
    is_keyed_by_block = col("source_table").isin(
        [name for name in EXTRACTS if "CityBlock" in EXTRACTS[name].columns]
    )
    derived_handle = build_handle(col("CityBlock"), col("Parcel"))
    return (
        when(is_keyed_by_block, derived_handle).otherwise(col("Handle")).alias("Handle")
    )


def place_from_handle(handle: Column) -> Column:
    """Return a handle's sub-block. A handle without one gets its own ``place``, outside every district."""
    return coalesce(extract_block_key(handle), concat(lit("handle "), handle)).alias(
        "place"
    )


def extract_table(records: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    """Project one table's unified records back to that table's schema, plus any ``extra_columns``."""
    return records.selectExpr(
        *_LINEAGE_COLUMNS,
        *(f"{column} AS {column}" for column in EXTRACTS[name].columns),
        *extra_columns,
    )


def get_unused_fields(table_names: Collection[str]) -> list[str]:
    """Return the data fields of the unified schema that none of the given tables uses."""
    used_fields = {
        column.lower() for name in table_names for column in EXTRACTS[name].columns
    }
    return [field for field in _DATA_COLUMNS if field.lower() not in used_fields]


def place_bucket_id(n_buckets: int) -> Column:
    """Return the bucket ID that Spark's ``bucketBy`` assigns to a ``place``."""
    return pmod(F.hash("place"), lit(n_buckets)).alias("bucket")


def place_join_condition(lookup_column: str) -> Column:
    """Build the condition to join ``place`` to a column holding only sub-blocks and the service codes' place.

    Integer join keys are faster to look up in a broadcast table than strings. The expression also keeps Spark from
    inferring a not-null filter, which would compute every record's place a second time.
    """
    return _encode_place("place").otherwise(-2) == _encode_place(lookup_column)


def build_place_lookup(
    spark: SparkSession, places: Collection[str], **columns: pa.Array
) -> DataFrame:
    """Build a broadcast lookup table of sub-blocks. They have six digits, so there are at most a million rows.

    The rows are packed into a single array value, because Spark traverses a local relation's rows at each planning step.
    """
    fields = {"place": pa.array(list(places), pa.string()), **columns}
    packed_rows = pa.ListArray.from_arrays(
        [0, len(places)], pa.StructArray.from_arrays(fields.values(), list(fields))
    )
    return broadcast(
        spark.createDataFrame(pa.table({"places": packed_rows})).selectExpr(
            "inline(places)"
        )
    )


@dataclass(frozen=True)
class Version:
    """A snapshot of all 14 tables, and the ``change`` that produced it.

    The ``parts`` are stored under ``data``. ``replaced`` maps each place to the version number that last replaced it.
    ``areas`` is set only on a version filtered with ``at``, and maps each area to a bitmask of its selected slots.
    """

    spark: SparkSession
    data: str
    number: int
    change: str
    n_buckets: int
    parts: frozenset[Part]
    replaced: Mapping[str, int]
    areas: Mapping[str, int] | None = None

    @classmethod
    def from_manifest(
        cls, spark: SparkSession, data_path: str, manifest: str
    ) -> Version:
        metadata = json.loads(manifest)
        return cls(
            spark,
            data_path,
            **metadata
            | {"parts": frozenset(Part(*entry) for entry in metadata["parts"])},
        )

    def manifest(self) -> str:
        metadata = {
            name: getattr(self, name)
            for name in ("number", "change", "n_buckets", "replaced")
        }
        return json.dumps(metadata | {"parts": sorted(self.parts)})

    def records(self) -> DataFrame:
        """Read the current records of all tables in the unified schema."""
        return self.unreplaced(self.rows_of(self.parts))

    def table(self, name: str) -> DataFrame:
        """Read one of the 14 tables. ``delivery_id`` is null for records that did not come from a delivery."""
        return extract_table(
            self.unreplaced(
                self.rows_of([part for part in self.parts if part.table == name])
            ),
            name,
        )

    def rows_of(self, parts: Collection[Part]) -> DataFrame:
        """Read all rows of the given parts, including superseded ones. Only their folders are listed."""
        folders = sorted(map(self.folder_of, parts))
        return (
            self.spark.read.schema(_PART_SCHEMA).parquet(*folders)
            if folders
            else empty_dataframe(self.spark, _PART_SCHEMA)
        )

    def around(self, places: DataFrame) -> Version:
        """Prune this version to the buckets that contain the given places."""
        return self.within(
            {
                bucket
                for (bucket,) in places.select(place_bucket_id(self.n_buckets))
                .distinct()
                .collect()
            }
        )

    def within(self, buckets: Collection[int]) -> Version:
        return replace(
            self, parts=frozenset(part for part in self.parts if part.bucket in buckets)
        )

    def at(self, places: DataFrame) -> Version:
        """Filter this version to the service codes and the records of the given places, pruning other buckets.

        The number of malformed handles is unbounded, so those in a bucket form one area, included or excluded as a
        whole. This limits the areas collected to the driver to a million sub-blocks plus one per bucket.

        A row that also has a ``Handle`` selects only that parcel and any others that share its slot.
        """
        places = union_by_name(
            [empty_dataframe(self.spark, "place string, Handle string"), places]
        )
        is_whole_area = "Handle IS NULL OR startswith(place, 'handle ')"
        slot_aggs = named_columns(
            slots=f"bit_or(if({is_whole_area}, {_ALL_SLOTS}, shiftleft(1L, {_PARCEL_NO_EXPR} % {_SLOTS})))"
        )
        selection = (
            places.groupBy(
                _area_column(self.n_buckets), place_bucket_id(self.n_buckets)
            )
            .agg(*slot_aggs)
            .toArrow()
            .to_pydict()
        )
        parts = self.within(set(selection["bucket"])).parts | {
            part for part in self.parts if part.table == CODES_TABLE
        }
        return replace(
            self,
            parts=parts,
            areas=dict(zip(selection["area"], selection["slots"]))
            | {CODES_TABLE: _ALL_SLOTS},
        )

    def covered(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``place`` and parcel pass this version's area filter, if it has one."""
        return df if self.areas is None else self._in_areas(df, _PARCEL_NO_EXPR)

    def unreplaced(self, df: DataFrame) -> DataFrame:
        """Filter out the superseded rows of this version's parts, based on ``place`` and ``written_in``."""
        if self.areas is not None:
            df = self._in_areas(
                df, f"coalesce(Parcel, {_PARCEL_NO_EXPR})", "written_in >= replaced_in"
            )
            return df.drop("written_in")
        oldest_version = min(
            (part.written_in for part in self.parts), default=self.number
        )
        if replacements := {
            place: number
            for place, number in self.replaced.items()
            if number > oldest_version
        }:
            replaced_df = build_place_lookup(
                self.spark, replacements, replaced_in=pa.array(replacements.values())
            ).toDF("gone", "replaced_in")
            df = df.join(
                replaced_df,
                place_join_condition("gone") & expr("written_in < replaced_in"),
                "left_anti",
            )
        return df.drop("written_in")

    def replaced_since(self, other_replaced: Mapping[str, int]) -> set[str]:
        """Return the places whose records may differ from another version's, given its ``replaced`` mapping."""
        return {place for place, _ in self.replaced.items() ^ other_replaced.items()}

    def changes_since(self, baseline: Version) -> DataFrame:
        """Return each record whose count changed, with its ``source_table`` and the signed delta in ``gained``.

        Records are compared on the columns supplied by the offices, ignoring lineage. Null equals null, and NaN equals
        NaN. Only the sub-blocks replaced between the two versions are compared.
        """
        # A rollback is the inverse of the updates it reverts, so a query with both computes the diff only once.
        if max(self.replaced.values(), default=0) < max(
            baseline.replaced.values(), default=0
        ):
            return baseline.changes_since(self).withColumn("gained", -col("gained"))

        replaced_places = sorted(self.replaced_since(baseline.replaced))
        new_df, old_df = (
            version._records_of(replaced_places) for version in (self, baseline)
        )
        signed_df = union_by_name(
            [new_df.withColumn("sign", lit(1)), old_df.withColumn("sign", lit(-1))]
        )
        return (
            signed_df.groupBy("source_table", *COMPARED_COLUMNS)
            .agg(*named_columns(gained="sum(sign)"))
            .where("gained <> 0")
        )

    def bucket_sizes(self) -> Counter[int]:
        """Return the row count of each bucket, including superseded rows."""
        sizes = Counter()
        for part in self.parts:
            sizes[part.bucket] += part.n_rows
        return sizes

    @contextmanager
    def bucketed(self, max_rows: int) -> Iterator[list[Tables]]:
        """Yield the parcel tables in one or two splits, with all records of a handle in the same split.

        The first split is bucketed by ``BUCKET_COLUMN``, so Spark groups it without a shuffle, one task per bucket.
        Skewed buckets with more than ``max_rows`` rows would be stragglers, so they form a second, unbucketed split.

        Spark gets bucketing metadata only from its catalog, so the version is registered there for the ``with`` block.
        """
        skewed = self.within(
            {bucket for bucket, size in self.bucket_sizes().items() if size > max_rows}
        )
        with storage.catalog_entry(self.spark, "city") as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_PART_SCHEMA}, held string, bucket int, version int) USING parquet "
                f"PARTITIONED BY (held, bucket, version) CLUSTERED BY (place) INTO {self.n_buckets} BUCKETS "
                f"LOCATION {literal(storage.qualify_path(self.spark, self.data))}"
            )
            for batch in batched(
                sorted(self.parts - skewed.parts), _PARTS_PER_STATEMENT
            ):
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD {' '.join(map(_partition_clause, batch))}"
                )
            bucketed_df = self.unreplaced(
                self.spark.table(table_name)
            ).withColumnRenamed("place", BUCKET_COLUMN)
            splits = [
                {
                    name: extract_table(
                        bucketed_df.where(col("held") == name), name, BUCKET_COLUMN
                    )
                    for name in PARCEL_TABLES
                }
            ]
            if skewed.parts:
                splits.append({name: skewed.table(name) for name in PARCEL_TABLES})
            yield splits

    def folder_of(self, part: Part) -> str:
        return f"{self.data}/{part.write}/{part.name}"

    def _records_of(self, places: Collection[str]) -> DataFrame:
        """Read the unified records of the given sub-blocks, scanning only the parts that can contain them.

        They are in the write that last replaced them, or in the bucket's oldest write if it has been rewritten since.
        """
        places_df = build_place_lookup(self.spark, places)
        candidate_parts = self.around(places_df).parts
        replaced = {place: self.replaced.get(place, 0) for place in places}
        write_versions = set(replaced.values())
        earliest_version = min(replaced.values(), default=0)
        oldest_by_bucket = {
            part.bucket: part.written_in
            for part in sorted(candidate_parts, key=lambda part: -part.written_in)
        }
        rewritten_parts = {
            part
            for part in candidate_parts
            if earliest_version < part.written_in == oldest_by_bucket[part.bucket]
        }
        parts = (
            frozenset(
                part for part in candidate_parts if part.written_in in write_versions
            )
            | rewritten_parts
        )
        records = replace(self, parts=parts, replaced=replaced).records()
        return records.join(
            places_df.toDF("listed"), place_join_condition("listed"), "left_semi"
        )

    def _in_areas(
        self, df: DataFrame, parcel_expr: str, condition: str = "true"
    ) -> DataFrame:
        """Keep the rows whose area and parcel are selected and that meet ``condition`` on the area's ``replaced_in``."""
        replaced_in = pa.array([self.replaced.get(area, 0) for area in self.areas])
        areas_df = build_place_lookup(
            self.spark,
            self.areas,
            slots=pa.array(self.areas.values()),
            replaced_in=replaced_in,
        )
        is_selected = expr(
            f"{condition} AND (slots = {_ALL_SLOTS} OR getbit(slots, pmod({parcel_expr}, {_SLOTS})) = 1)"
        )
        area_key = _encode_place("kept_area").otherwise(
            -2 - substring_index("kept_area", " ", -1).cast("int")
        )
        in_area = (
            _encode_place("place").otherwise(-2 - place_bucket_id(self.n_buckets))
            == area_key
        )
        return df.join(
            areas_df.withColumnRenamed("place", "kept_area"),
            in_area & is_selected,
            "left_semi",
        )


def read_version_records(versions: Mapping[str, Version]) -> DataFrame:
    """Read the unified records of a few versions of one store, scanning shared parts only once.

    Each version gets an indicator column named after its key: 1 if the row belongs to that version, otherwise 0.
    """
    if any(version.areas is not None for version in versions.values()):
        raise ValueError(
            "a version that was narrowed to some places cannot share its parts"
        )

    first_version = next(iter(versions.values()))
    parts = {part for version in versions.values() for part in version.parts}
    parts_by_versions = defaultdict(list)
    for part in sorted(parts):
        parts_by_versions[
            frozenset(
                name for name, version in versions.items() if part in version.parts
            )
        ].append(part)
    df = union_by_name(
        first_version.rows_of(group_parts).selectExpr(
            "*", *(f"{name in version_names:d} AS {name}" for name in versions)
        )
        for version_names, group_parts in (parts_by_versions or {(): []}).items()
    )
    oldest_version = min((part.written_in for part in parts), default=0)
    if replaced_places := {
        place
        for version in versions.values()
        for place, n in version.replaced.items()
        if n > oldest_version
    }:
        since_columns = {
            f"{name}_since": pa.array(
                [version.replaced.get(place, 0) for place in replaced_places],
                pa.int32(),
            )
            for name, version in versions.items()
        }
        replaced_df = build_place_lookup(
            first_version.spark, replaced_places, **since_columns
        ).withColumnRenamed("place", "gone")
        indicators = {
            name: expr(f"if(written_in < {name}_since, 0, {name})") for name in versions
        }
        df = (
            df.join(replaced_df, place_join_condition("gone"), "left")
            .withColumns(indicators)
            .where(f"{' + '.join(versions)} > 0")
        )
    return df.selectExpr(*RECORD_COLUMNS, *versions)


def _encode_place(column: str) -> Column:
    """Encode a sub-block as its number and the service codes as -1. Chain ``otherwise`` to encode other places."""
    return when(octet_length(column) == 6, col(column).try_cast("int")).when(
        col(column) == CODES_TABLE, -1
    )


def _area_column(n_buckets: int) -> Column:
    fallback_area = concat(lit("bucket "), place_bucket_id(n_buckets))
    return (
        when(~col("place").startswith("handle "), col("place"))
        .otherwise(fallback_area)
        .alias("area")
    )


def _align_to_record_schema(df: DataFrame, name: str) -> DataFrame:
    unused_fields = get_unused_fields([name])
    fields = (
        f"{dtype}({'NULL' if field in unused_fields else field}) AS {field}"
        for field, dtype in _DATA_COLUMNS.items()
    )
    return df.selectExpr(f"'{name}' AS source_table", *_LINEAGE_COLUMNS, *fields)


def _partition_clause(part: Part) -> str:
    """Build a part's ``PARTITION`` clause, with a location relative to the table's."""
    partition_spec = f"held = '{part.table}', bucket = {part.bucket:d}, version = {part.written_in:d}"
    return f"PARTITION ({partition_spec}) LOCATION '{part.write}/{part.name}'"
