"""Tables of numeric values per n-gram, partitioned by n-gram length and by ranges of a 64-bit key.

One Spark row per token would make shuffles ten times the size of the text. Instead, each block of texts emits every
distinct n-gram once and sends all its data for a shard as a single row of compressed arrays, called a *packet*.
Frequent words then cost no more than rare ones, which avoids skew across shards.

With very many shards, a block would have only one or two keys per shard. The shuffle then runs in several stages
through relays: each relay merges packets from many blocks for a wide key range and splits them into narrower ranges.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lotline import storage
from lotline.llm.arrays import distinct, configure_malloc
from lotline.llm.corpus import freeing_shuffles
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

PARTITION_KEYS = ("length", "shard")

# ``values`` holds one number per key for each field. A table stores each partition's keys once, in the field 0 row.
# Other rows reference those keys by index and add their values to the fields starting at index ``field``.
# The field 0 row also stores the responses (``replies``) to the packets it was built from.
PACKET_SCHEMA = "length int, shard int, block bigint, keys binary, values array<binary>"
RESPONSE_SCHEMA = "length int, shard int, block bigint, values array<binary>"
TABLE_SCHEMA = """length int, shard int, field int, keys binary, values array<binary>,
    replies array<struct<block: bigint, values: array<binary>>>"""

_FIELDS_TYPE = pa.list_(pa.binary())
_RESPONSE_LIST_TYPE = pa.list_(pa.struct({"block": pa.int64(), "values": _FIELDS_TYPE}))
_HEADER_FORMAT = "<IBI"


@dataclass(frozen=True)
class ShuffleRoute:
    """The remaining shuffle route from ``n_blocks`` blocks to ``n_shards`` shards, after ``n_relays`` relay stages."""

    n_blocks: int
    n_shards: int
    fan_out: int
    n_relays: int = 0

    @property
    def n_ranges(self) -> int:
        """The number of key ranges in the next stage."""
        return min(self.fan_out ** (self.n_relays + 1), self.n_shards)

    def onward(self) -> ShuffleRoute:
        return replace(self, n_relays=self.n_relays + 1)


def build_packets(
    length: int, keys: np.ndarray, values: np.ndarray, n_shards: int, block: int = 0
) -> pa.RecordBatch:
    """Split ascending ``keys``, each with a column of ``values``, into one packet per non-empty shard."""
    boundaries = _shard_boundaries(keys, n_shards)
    shards = np.flatnonzero(np.diff(boundaries)).astype(np.int32)
    key_ranges = [slice(boundaries[shard], boundaries[shard + 1]) for shard in shards]
    return pa.record_batch(
        {
            "length": np.full(len(shards), length, np.int32),
            "shard": shards,
            "block": np.full(len(shards), block, np.int64),
            "keys": pa.array(
                [_pack_keys(keys[key_range]) for key_range in key_ranges], pa.binary()
            ),
            "values": pa.array(
                [_pack_fields(values[:, key_range]) for key_range in key_ranges],
                _FIELDS_TYPE,
            ),
        }
    )


def build_requests(
    length: int, keys: np.ndarray, n_shards: int, block: int
) -> pa.RecordBatch:
    """Build the lookup request packets for a block's ascending ``keys``."""
    return build_packets(length, keys, np.empty((0, len(keys))), n_shards, block)


def sum_packets(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in one partition's packets and their values summed by key."""
    configure_malloc()
    keys, values = zip(*map(contents, part.to_pylist()))
    keys, inverse = distinct(np.concatenate(keys))
    sums = [np.bincount(inverse, field) for field in np.concatenate(values, axis=1)]
    return keys, np.reshape(sums, (len(sums), len(keys)))


def contents(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode a packet into its keys and values."""
    keys = _unpack_keys(row["keys"])
    return keys, np.reshape(
        [unpack_field(field) for field in row["values"]], (-1, len(keys))
    )


def look_up(
    table: DataFrame, asked: DataFrame, route: ShuffleRoute, n_fields: int
) -> DataFrame:
    """Return one response per request in ``asked``. Values are in request order, so responses omit the keys."""

    def query_shards(requests: DataFrame) -> DataFrame:
        shards, group_keys = table, list(PARTITION_KEYS)
        # When blocks far outnumber shards, replicate each shard and salt the requests to spread the load.
        if (n_replicas := route.n_blocks // route.n_shards) > 1:
            shards = table.withColumn(
                "copy", expr(f"explode(sequence(0L, {n_replicas - 1}L))")
            )
            requests = requests.withColumn(
                "copy", expr(f"pmod(xxhash64(block), {n_replicas})")
            )
            group_keys.append("copy")
        return (
            requests.groupBy(*group_keys)
            .cogroup(shards.groupBy(*group_keys))
            .applyInArrow(_serve_requests, RESPONSE_SCHEMA)
        )

    return _exchange_packets(asked, route, n_fields, query_shards)


def decode_responses(
    responses: pa.Table, length: int, keys: np.ndarray, n_shards: int, n_fields: int
) -> list[np.ndarray]:
    """Decode the fields for a block's requested ``keys``, each in the narrowest dtype. Missing values are 0."""
    matching = responses.filter(pc.equal(responses["length"], length)).sort_by("shard")
    sizes = np.diff(_shard_boundaries(keys, n_shards))[matching["shard"].to_numpy()]
    fields_by_shard = [
        [*map(unpack_field, values), *[np.zeros(size, np.uint8)] * n_fields][:n_fields]
        for values, size in zip(matching["values"].to_pylist(), sizes)
    ]
    return [np.concatenate(chunks) for chunks in zip(*fields_by_shard)]


class BucketedTable:
    """A table in the shared folder, bucketed by ``PARTITION_KEYS`` so that lookups never shuffle it.

    Spark reads bucketing metadata only from its catalog, so the table stays registered there until the ``with`` block
    exits. DataFrames returned by its methods remain readable afterwards.
    """

    def __init__(self, spark: SparkSession, n_buckets: int):
        self.spark = spark
        self.folder = storage.create_temp_folder(spark, "ngrams")
        self.n_buckets = min(
            n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        self.name = self.folder.rpartition("/")[2].replace("-", "_")

    def __enter__(self) -> BucketedTable:
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def table(self) -> DataFrame:
        return self.spark.table(self.name).drop("replies")

    def create(
        self, packets: DataFrame, route: ShuffleRoute, lengths: Sequence[int]
    ) -> DataFrame:
        """Write the packets' keys for new n-gram ``lengths``, with their summed values as field 0.

        Returns the responses that ``look_up`` would give for these packets, so senders need not resend their keys.
        """

        def write_shards(shard_packets: DataFrame) -> DataFrame:
            self._append(
                shard_packets.repartition(self.n_buckets, *PARTITION_KEYS)
                .groupBy(*PARTITION_KEYS)
                .applyInArrow(_build_first_row, TABLE_SCHEMA)
            )
            written = (
                self.spark.table(self.name)
                .where("field = 0")
                .where(col("length").isin(*lengths))
            )
            return written.selectExpr(*PARTITION_KEYS, "inline(replies)")

        return _exchange_packets(packets, route, 1, write_shards)

    def add(
        self, packets: DataFrame, route: ShuffleRoute, field: int, max_length: int
    ) -> DataFrame:
        """Add the packets' values to the fields starting at ``field``, for stored n-grams up to ``max_length``."""

        def build_delta_row(part: pa.Table, stored: pa.Table) -> pa.Table:
            if not len(part):
                return _build_table_row(stored, field, b"", [])[:0]
            keys, sums = sum_packets(part)
            indices = np.searchsorted(_unpack_keys(stored["keys"][0].as_buffer()), keys)
            return _build_table_row(
                stored, field, _pack_integers(np.diff(indices, prepend=0)), sums
            )

        stored_keys = (
            self.spark.table(self.name)
            .where(f"field = 0 AND length <= {max_length:d}")
            .select(*PARTITION_KEYS, "keys")
        )
        cogrouped = (
            _route_through_relays(packets, route)
            .groupBy(*PARTITION_KEYS)
            .cogroup(stored_keys.groupBy(*PARTITION_KEYS))
        )
        return self._append(cogrouped.applyInArrow(build_delta_row, TABLE_SCHEMA))

    def _append(self, df: DataFrame) -> DataFrame:
        writer = df.write.options(
            compression="none", **storage.LARGE_ROW_PARQUET_OPTIONS
        ).bucketBy(self.n_buckets, *PARTITION_KEYS)
        with freeing_shuffles(self.spark):
            writer.saveAsTable(self.name, "parquet", "append", path=self.folder)
        return self.table()


def _build_first_row(part: pa.Table) -> pa.Table:
    keys, sums = sum_packets(part)
    return _build_table_row(
        part,
        0,
        _pack_keys(keys),
        sums,
        _build_responses(part, keys, sums)
        .drop_columns(list(PARTITION_KEYS))
        .to_pylist(),
    )


def _build_table_row(
    part: pa.Table,
    field: int,
    keys: bytes,
    values: Iterable[np.ndarray],
    responses: Sequence[dict] = (),
) -> pa.Table:
    data_columns = {
        "field": pa.array([field], pa.int32()),
        "keys": pa.array([keys], pa.binary()),
        "values": pa.array([_pack_fields(values)], _FIELDS_TYPE),
        "replies": pa.array([responses], _RESPONSE_LIST_TYPE),
    }
    return pa.table({name: part[name][:1] for name in PARTITION_KEYS} | data_columns)


def _exchange_packets(
    packets: DataFrame,
    route: ShuffleRoute,
    n_fields: int,
    shard_handler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route packets through any relays to ``shard_handler``, and route its responses back to the senders."""
    if route.n_ranges == route.n_shards:
        return shard_handler(packets)
    relayed = _assign_relays(packets, route)
    next_route = route.onward()

    def split_responses(relay_packets: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _ = sum_packets(relay_packets)
        values = decode_responses(
            responses,
            relay_packets["length"][0].as_py(),
            keys,
            next_route.n_ranges,
            n_fields,
        )
        return _build_responses(relay_packets, keys, values)

    relay_responses = _exchange_packets(
        _merge_and_forward(relayed, next_route), next_route, n_fields, shard_handler
    )
    return (
        relayed.groupBy("relay")
        .cogroup(relay_responses.groupBy("block"))
        .applyInArrow(split_responses, RESPONSE_SCHEMA)
    )


def _route_through_relays(packets: DataFrame, route: ShuffleRoute) -> DataFrame:
    while route.n_ranges < route.n_shards:
        packets = _merge_and_forward(_assign_relays(packets, route), route.onward())
        route = route.onward()
    return packets


def _assign_relays(packets: DataFrame, route: ShuffleRoute) -> DataFrame:
    """Hash-partition each key range's packets across enough relays that each gets about one block's worth of keys."""
    relays_per_range = -(-route.n_blocks // route.n_ranges)
    relay_expr = f"(bigint(length) * {route.n_ranges} + shard) * {relays_per_range} + pmod(xxhash64(block), {relays_per_range})"
    return packets.withColumn("relay", expr(relay_expr)).repartition("relay")


def _merge_and_forward(relayed: DataFrame, next_route: ShuffleRoute) -> DataFrame:
    def merge(relay_packets: pa.Table) -> pa.Table:
        length, relay = (relay_packets[name][0].as_py() for name in ("length", "relay"))
        return pa.table(
            build_packets(
                length, *sum_packets(relay_packets), next_route.n_ranges, relay
            )
        )

    return relayed.groupBy("relay").applyInArrow(merge, PACKET_SCHEMA)


def _serve_requests(asked: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(asked) or not len(stored):
        return _build_responses(asked, np.zeros(1, np.uint64), [])
    configure_malloc()
    base_row, *delta_rows = sorted(stored.to_pylist(), key=lambda row: row["field"])
    keys = _unpack_keys(base_row["keys"])
    fields = defaultdict(
        lambda: np.zeros(len(keys)), enumerate(map(unpack_field, base_row["values"]))
    )
    for row in delta_rows:
        indices = np.cumsum(_unpack_integers(row["keys"])[0], dtype=np.intp)
        for field_index, packed in enumerate(row["values"], row["field"]):
            fields[field_index][indices] += unpack_field(packed)
    return _build_responses(
        asked, keys, [fields[field_index] for field_index in sorted(fields)]
    )


def _build_responses(
    asked: pa.Table, keys: np.ndarray, fields: Sequence[np.ndarray]
) -> pa.Table:
    responses = []
    for request in asked["keys"].to_pylist():
        requested_keys = _unpack_keys(request)
        indices = np.searchsorted(keys[:-1], requested_keys)
        is_found = keys[indices] == requested_keys
        responses.append(_pack_fields(field[indices] * is_found for field in fields))
    return asked.select([*PARTITION_KEYS, "block"]).append_column(
        "values", pa.array(responses, _FIELDS_TYPE)
    )


def _shard_boundaries(keys: np.ndarray, n_shards: int) -> np.ndarray:
    lower_bounds = np.arange(n_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_shards
    )
    return np.append(np.searchsorted(keys, lower_bounds), len(keys))


def _pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress the high 32 bits of ascending keys. The low 32 bits are random, so are stored raw."""
    return (
        _pack_integers(np.diff(keys >> 32, prepend=np.uint64(0)))
        + keys.astype("<u4").tobytes()
    )


def _unpack_keys(packed: bytes) -> np.ndarray:
    deltas, low_halves = _unpack_integers(packed)
    halves = np.empty((len(deltas), 2), "<u4")
    halves[:, 0] = np.frombuffer(low_halves, "<u4")
    np.cumsum(deltas, dtype="<u4", out=halves[:, 1])
    return halves.view("<u8").ravel()


def _pack_fields(fields: Iterable[np.ndarray]) -> list[bytes]:
    return [
        (
            _pack_integers(values)
            if values.dtype.kind != "f" or (np.floor(values) == values).all()
            else dictionary_encode(values)
        )
        for values in fields
    ]


def dictionary_encode(values: np.ndarray) -> bytes:
    """Encode low-cardinality values as packed indices followed by a dictionary of the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return (
        _pack_integers(encoded.indices.to_numpy())
        + encoded.dictionary.to_numpy().tobytes()
    )


def unpack_field(packed: bytes, dtype: type = np.float64) -> np.ndarray:
    """Decode either packed integers or the output of ``dictionary_encode``, whose values are read as ``dtype``."""
    integers, dictionary = _unpack_integers(packed)
    return (
        np.frombuffer(bytes(dictionary), dtype).take(integers)
        if dictionary
        else integers
    )


def _pack_integers(integers: np.ndarray) -> bytes:
    """Downcast integers to the narrowest unsigned type, split them into byte planes and compress with zstd."""
    width = np.min_scalar_type(int(integers.max())).itemsize
    planes = integers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.copy()
    compressed = pa.compress(planes.ravel(), "zstd", asbytes=True)
    return (
        struct.pack(_HEADER_FORMAT, len(integers), width, len(compressed)) + compressed
    )


def _unpack_integers(packed: bytes) -> tuple[np.ndarray, memoryview]:
    """Return the decoded integers and any trailing bytes."""
    (count, width, size), payload = (
        struct.unpack_from(_HEADER_FORMAT, packed),
        memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :],
    )
    planes = np.frombuffer(
        pa.decompress(payload[:size], count * width, "zstd", asbytes=True), np.uint8
    )
    return (
        np.stack(list(planes.reshape(width, -1)), axis=1).ravel().view(f"<u{width}"),
        payload[size:],
    )
