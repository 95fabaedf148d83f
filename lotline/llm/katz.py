"""Score texts with a Katz backoff n-gram model trained on the corpus.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context's total. An unseen n-gram
gets the context's backoff weight times its probability under the next shorter context. The weight redistributes exactly
the discounted mass, so each context's probabilities sum to 1. The discounted unigram mass goes to one unknown word.

The model is stored in partitioned tables and is never broadcast. Each block of texts looks up its own n-grams, keyed by
64-bit hashes, and then evaluates the backoff recursion for each token. These lookups shuffle several times the size of
the text, so a large corpus is processed in waves, with shuffle files cleaned up after each one.

Training needs no separate lookup: each shard responds to a block's partial counts with the corpus-wide counts.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    xxhash64,
)

from lotline import storage
from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    blocks,
    distinct,
    hash_words,
    mix64,
    counts_to_offsets,
    chunk_ranges,
    configure_malloc,
    run_lengths,
    run_start_mask,
)
from lotline.llm.corpus import (
    Workspace,
    freeing_shuffles,
    ensure_unique_ids,
    stored,
    select_texts,
)
from lotline.llm.ngram_tables import (
    PACKET_SCHEMA,
    ShuffleRoute,
    BucketedTable,
    decode_responses,
    look_up,
    dictionary_encode,
    build_packets,
    build_requests,
    unpack_field,
)
from lotline.operators.frames import union_by_name
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Per-n-gram fields: its count, and the two terms of its backoff weight as a context. Both are sums over the tokens
# seen after it: of their discounts, and of their discounted counts in the next shorter context.
_COUNT, _FREED, _COVERED = _FIELDS = range(3)

_START, _END = mix64(np.array([1, 2], np.uint64))
_TOKENS_PER_STEP = 1 << 15
_N_WAVES = 3
_MIN_BLOCKS_PER_WAVE = 4


@dataclass(frozen=True)
class SmoothingParams:
    """Global model parameters sent to every task. ``freed[n][c]`` is the discount for an n-gram with count c."""

    n_texts: int
    n_tokens: int
    n_types: int
    unknown: float
    total: float
    freed: dict[int, np.ndarray]

    def discount(self, length: int, counts: np.ndarray) -> np.ndarray:
        return self.freed[length].take(counts, mode="clip")


@dataclass(frozen=True)
class ModelLayout:
    """A model's n-gram order and the partitioning of its n-grams and input texts."""

    order: int
    block_bytes: int
    route: ShuffleRoute


@dataclass(frozen=True)
class KatzModel:
    layout: ModelLayout
    smoothing: SmoothingParams
    table: DataFrame


def train(
    docs: DataFrame,
    order: int = 2,
    max_discounted: int = 5,
    block_bytes: int = 8 << 20,
    fan_out: int = 4096,
) -> KatzModel:
    """Train a model on all n-grams of up to ``order`` tokens, without pruning.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text. Counts above
    ``max_discounted`` are not discounted. Tasks process blocks of ``block_bytes`` of text, and shards are sized to
    match. A block sends at most about ``fan_out`` packets per n-gram length. Neither setting affects the results.

    Null texts are treated as empty. With no documents, every token is the unknown word and has probability 1.
    See ``corpus.ensure_unique_ids`` for the handling of null and duplicate ids.
    """
    if order < 1 or max_discounted < 1 or fan_out < 2:
        raise ValueError(
            "order and max_discounted must be at least 1, and fan_out at least 2"
        )
    spark = docs.sparkSession
    texts = select_texts(ensure_unique_ids(docs))
    n_texts, n_blocks, waves = _divide(texts, block_bytes)
    layout = ModelLayout(order, block_bytes, ShuffleRoute(n_blocks, n_blocks, fan_out))
    lengths = range(1, order + 1)
    wave_col = pmod(xxhash64("block"), lit(len(waves)))
    with BucketedTable(spark, n_blocks) as ngram_table, Workspace() as workspace:
        if order == 1:
            bundles = _bundle_texts(_sort_texts(texts), layout)
        else:
            bundles = workspace.enter_context(
                _bucket_by_block(
                    _bundle_texts(texts, layout).withColumn("wave", wave_col),
                    ngram_table.n_buckets,
                )
            )
        # The longest n-grams produce the largest shuffle. For a large corpus, clean it up before counting the rest.
        length_groups = (
            [lengths[-1:], lengths[:-1]] if order > 1 and len(waves) > 1 else [lengths]
        )
        replies = union_by_name(
            ngram_table.create(
                bundles.mapInArrow(
                    partial(_count_ngrams, layout=layout, lengths=group), PACKET_SCHEMA
                ),
                layout.route,
                group,
            )
            for group in length_groups
        )
        model = KatzModel(
            layout,
            _estimate_smoothing(ngram_table.table(), n_texts, order, max_discounted),
            ngram_table.table(),
        )
        if order == 1:
            return model
        # Materialize the responses, or every wave would shuffle all of them through the relay stage again.
        if layout.route.n_ranges < layout.route.n_shards:
            replies = workspace.stored(replies, "replies")
        for wave_id in range(len(waves)):
            wave_bundles, wave_replies = bundles.where(
                col("wave") == wave_id
            ), replies.where(wave_col == wave_id)
            ngram_table.add(
                _map_blocks_with_responses(
                    wave_bundles,
                    wave_replies,
                    model,
                    1,
                    _compute_context_sums,
                    PACKET_SCHEMA,
                ),
                layout.route,
                _FREED,
                order - 1,
            )
        return replace(model, table=ngram_table.table())


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return each document's log10 probability (``score``), token count (``n_tokens``) and in-vocabulary count (``n_known``).

    ``base_score`` is a baseline from a unigram model with add-one smoothing. A null or empty text has only its end
    token. An empty input returns no rows. See ``corpus.ensure_unique_ids`` for the handling of null and duplicate ids.
    """
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    texts = select_texts(ensure_unique_ids(docs))
    layout = model.layout
    _, n_blocks, waves = _divide(texts, layout.block_bytes)
    model = replace(
        model, layout=replace(layout, route=replace(layout.route, n_blocks=n_blocks))
    )
    return union_by_name(
        stored(
            _map_blocks_with_model(wave, model, len(_FIELDS), _score_block, schema),
            "scores",
        )
        for wave in waves
    )


def good_turing_discounts(frequencies: Sequence[int]) -> np.ndarray:
    """Return the discounts for counts 0 to k + 1, given the numbers of n-grams seen 1 to k + 1 times.

    A count is not discounted if the frequencies are too irregular for Katz's formula to give a ratio in (0, 1].
    """
    k = len(frequencies) - 1
    count_of_counts = np.array(frequencies, float)
    counts = np.arange(1, k + 1)
    with np.errstate(all="ignore"):
        correction = (k + 1) * count_of_counts[k] / count_of_counts[0]
        ratios = (
            (counts + 1) * count_of_counts[1:] / (counts * count_of_counts[:-1])
            - correction
        ) / (1 - correction)
    return np.pad(counts * (1 - np.where((ratios > 0) & (ratios <= 1), ratios, 1)), 1)


class _TokenBlock:
    """The concatenated tokens of a block of texts. Each text is padded with start tokens that serve only as context.

    ``ngrams`` maps each length to the keys of the n-grams ending at each position. ``targets`` holds the positions
    of the tokens to predict.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        n_words: np.ndarray,
        word_hashes: np.ndarray,
        layout: ModelLayout,
    ):
        configure_malloc()
        self.doc_ids = doc_ids
        self.n_tokens = n_words + 1
        self.layout = layout
        padding = np.array([_END] + [_START] * (layout.order - 1))
        tokens = np.insert(
            word_hashes,
            np.repeat(counts_to_offsets(n_words), len(padding)),
            np.tile(padding, len(n_words) + 1),
        )[1:]
        self.targets = np.flatnonzero(tokens != _START)
        self.ngrams = dict(
            enumerate([tokens, *(np.zeros_like(tokens) for _ in padding[1:])], 1)
        )
        for start in range(1, len(tokens), _TOKENS_PER_STEP):
            stop = min(start + _TOKENS_PER_STEP, len(tokens))
            for shorter, longer in pairwise(self.ngrams.values()):
                longer[start:stop] = mix64(
                    shorter[start - 1 : stop - 1] * GOLDEN_GAMMA + tokens[start:stop]
                )


class _LocalModel:
    """The first ``n_fields`` model fields for one block's n-grams. Construction empties the block's ``ngrams``."""

    def __init__(
        self,
        block: _TokenBlock,
        replies: pa.Table,
        smoothing: SmoothingParams,
        n_fields: int,
    ):
        self.block, self.smoothing = block, smoothing
        self.keys, self.places, self.fields = {}, {}, {}
        for length in list(block.ngrams):
            self.keys[length], self.places[length] = distinct(block.ngrams.pop(length))
            n_decoded_fields = n_fields if length < block.layout.order else 1
            self.fields[length] = decode_responses(
                replies,
                length,
                self.keys[length],
                block.layout.route.n_ranges,
                n_decoded_fields,
            )
            # A context's total equals its own count, and the all-start-token context occurs once per text.
            if length < block.layout.order:
                counts = self.fields[length][_COUNT]
                counts = counts.astype(
                    np.promote_types(
                        counts.dtype, np.min_scalar_type(smoothing.n_texts)
                    )
                )
                counts[self.places[length][block.targets[0] - 1]] = smoothing.n_texts
                self.fields[length][_COUNT] = counts

    def counts(
        self, length: int, end_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts and discounts of the n-grams ending at ``end_positions``."""
        counts = (
            self.fields[length][_COUNT]
            .take(self.places[length][end_positions])
            .astype(np.int64)
        )
        return counts, self.smoothing.discount(length, counts)

    def probability(
        self, length: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | float]:
        """Return each token's probability given the previous ``length - 1`` tokens, and the context totals."""
        counts, discounts = self.counts(length, positions)
        if length == 1:
            total = self.smoothing.total
            return (
                np.where(counts > 0, counts - discounts, self.smoothing.unknown)
                / total,
                total,
            )
        contexts = self.places[length - 1][positions - 1]
        fields = self.fields[length - 1]
        totals = fields[_COUNT].take(contexts).astype(float)
        # A context can have zero discounted mass only where the token's own discount is zero.
        undiscounted = np.flatnonzero(discounts == 0)
        unseen_mass, totals[undiscounted] = _reserve_unseen_mass(
            fields[_FREED].take(contexts[undiscounted]), totals[undiscounted]
        )
        unseen = np.flatnonzero(counts == 0)
        backoff_probs, backoff_totals = self.probability(length - 1, positions[unseen])
        covered_mass = fields[_COVERED].take(contexts[unseen]) / backoff_totals
        probabilities = (counts - discounts) / totals
        probabilities[unseen] = (
            unseen_mass[counts[undiscounted] == 0]
            / totals[unseen]
            / (1 - covered_mass)
            * backoff_probs
        )
        return probabilities, totals


def _sort_texts(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task builds the same blocks. A block's id is its first ``doc_id``."""
    return texts.sortWithinPartitions("doc_id")


def _read_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, word counts and word hashes of each block of texts."""
    for chunks in blocks(batches, block_bytes):
        hashed_chunks = (
            (
                *hash_words(chunk["text"], string.whitespace.encode()),
                chunk["doc_id"].to_numpy(),
            )
            for chunk in chunks
        )
        yield [np.concatenate(column) for column in zip(*hashed_chunks)][::-1]


def _divide(texts: DataFrame, block_bytes: int) -> tuple[int, int, list[DataFrame]]:
    """Return the number of texts, the number of blocks (at least one per core), and one DataFrame per wave.

    Each wave is an id range, so it can skip the other waves' files when the table is stored in id order.
    """
    split_points = percentile_approx(
        "doc_id", [i / _N_WAVES for i in range(1, _N_WAVES)], 1000
    )
    n_texts, n_bytes, split_points = texts.agg(
        F.count("*"), F.sum(octet_length("text") + 1), split_points
    ).first()
    n_blocks = -(-(n_bytes or 0) // block_bytes)
    waves = [texts]
    for split_point in (
        split_points if n_blocks >= _N_WAVES * _MIN_BLOCKS_PER_WAVE else []
    ):
        waves[-1:] = waves[-1].where(col("doc_id") <= split_point), waves[-1].where(
            col("doc_id") > split_point
        )
    return (
        n_texts,
        max(texts.sparkSession.sparkContext.defaultParallelism, n_blocks),
        waves,
    )


def _bundle_texts(texts: DataFrame, layout: ModelLayout) -> DataFrame:
    """Return one row per ``block``, with its hashed words serialized in the ``texts`` column."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, n_words, word_hashes in _read_blocks(batches, layout.block_bytes):
            packed = [
                doc_ids.tobytes(),
                n_words.tobytes(),
                dictionary_encode(np.append(word_hashes, _END)),
            ]
            yield pa.record_batch({"block": doc_ids[:1], "texts": [packed]})

    return texts.mapInArrow(pack_blocks, "block bigint, texts array<binary>")


def _unpack_bundle(bundle: pa.Scalar, layout: ModelLayout) -> _TokenBlock:
    *int_buffers, encoded_words = bundle.as_py()
    return _TokenBlock(
        *(np.frombuffer(buffer, np.int64) for buffer in int_buffers),
        unpack_field(encoded_words, np.uint64)[:-1],
        layout,
    )


@contextmanager
def _bucket_by_block(bundles: DataFrame, n_buckets: int) -> Iterator[DataFrame]:
    """Write bundles to a temporary table bucketed by block.

    Every pass then reads the same bundles, and they can be cogrouped with their responses without being shuffled.
    """
    spark = bundles.sparkSession
    writer = bundles.write.options(
        compression="none", **storage.LARGE_ROW_PARQUET_OPTIONS
    )
    with storage.scratch_folder(spark, "blocks") as temp_dir, storage.catalog_entry(
        spark, "blocks"
    ) as table_name:
        with freeing_shuffles(spark):
            writer.bucketBy(n_buckets, "block").saveAsTable(
                table_name, "parquet", path=storage.qualify_path(spark, temp_dir)
            )
        yield spark.table(table_name)


def _map_blocks_with_model(
    texts: DataFrame,
    model: KatzModel,
    n_fields: int,
    block_fn: Callable[[_LocalModel], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Look up the first ``n_fields`` model fields for each block's n-grams and apply ``block_fn`` to the result."""
    layout = model.layout

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            _unpack_bundle(bundle, layout)
            for batch in batches
            for bundle in batch["texts"]
        ):
            for length, keys in block.ngrams.items():
                keys.sort()
                yield build_requests(
                    length,
                    keys[run_start_mask(keys)],
                    layout.route.n_ranges,
                    block.doc_ids[0],
                )

    bundles = _bundle_texts(_sort_texts(texts), layout).repartition("block")
    replies = look_up(
        model.table,
        bundles.mapInArrow(generate_requests, PACKET_SCHEMA),
        layout.route,
        n_fields,
    )
    return _map_blocks_with_responses(
        bundles, replies, model, n_fields, block_fn, schema
    )


def _map_blocks_with_responses(
    bundles: DataFrame,
    replies: DataFrame,
    model: KatzModel,
    n_fields: int,
    block_fn: Callable[[_LocalModel], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like ``_map_blocks_with_model``, for blocks whose lookup responses are already available."""
    layout, smoothing = model.layout, model.smoothing

    def evaluate_block(block_bundle: pa.Table, block_replies: pa.Table) -> pa.Table:
        return pa.table(
            block_fn(
                _LocalModel(
                    _unpack_bundle(block_bundle["texts"][0], layout),
                    block_replies,
                    smoothing,
                    n_fields,
                )
            )
        )

    return (
        bundles.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(evaluate_block, schema)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], layout: ModelLayout, lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for block in (
        _unpack_bundle(bundle, layout) for batch in batches for bundle in batch["texts"]
    ):
        for length in lengths:
            # N-grams ending in a start token are not counted, but still need a key for their response and context fields.
            keys = block.ngrams[length]
            padding_keys = np.delete(keys, block.targets)
            keys.sort()
            keys, counts = keys[run_start_mask(keys)], run_lengths(keys)
            np.subtract.at(counts, np.searchsorted(keys, padding_keys), 1)
            yield build_packets(
                length, keys, counts[None], layout.route.n_ranges, block.doc_ids[0]
            )


def _estimate_smoothing(
    counts: DataFrame, n_texts: int, order: int, max_discounted: int
) -> SmoothingParams:
    """Estimate smoothing from the table's count-of-counts. Only one row per length and capped count is collected."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ngram_counts = unpack_field(row["values"][_COUNT])
            capped_counts = np.minimum(ngram_counts, max_discounted + 2).astype(
                np.int64
            )
            types = np.bincount(capped_counts)
            tokens = np.bincount(capped_counts, ngram_counts).astype(np.int64)
            columns = [
                np.full(len(types), row["length"]),
                np.arange(len(types)),
                types,
                tokens,
            ]
            yield pa.record_batch(columns, ["length", "times", "types", "tokens"])

    histograms = counts.drop("keys").mapInArrow(
        compute_histograms, "length bigint, times bigint, types bigint, tokens bigint"
    )
    types, tokens = np.zeros((2, order + 1, max_discounted + 3), np.int64)
    for length, count, *sums in (
        histograms.groupBy("length", "times").sum("types", "tokens").collect()
    ):
        types[length, count], tokens[length, count] = sums
    discounts = {
        length: good_turing_discounts(types[length, 1:-1])
        for length in range(1, order + 1)
    }
    unknown_mass, total = _reserve_unseen_mass(
        types[1, :-1] @ discounts[1], tokens[1].sum()
    )
    return SmoothingParams(
        n_texts,
        int(tokens[1].sum()),
        int(types[1, 1:].sum()),
        float(unknown_mass),
        float(total),
        discounts,
    )


def _reserve_unseen_mass(
    discounted_mass: np.ndarray, total: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount to contexts with no discounted mass, so that unseen tokens have nonzero probability."""
    return discounted_mass + (discounted_mass == 0), total + (discounted_mass == 0)


def _compute_context_sums(local: _LocalModel) -> pa.RecordBatch:
    """Compute a block's partial sums of the backoff weight terms, for contexts of every length.

    An n-gram that occurs c times in the corpus contributes 1/c of its terms per occurrence.
    """
    block, packets = local.block, []
    # Pack each context's two sums into one complex number to keep them adjacent in memory.
    sums = {
        length: np.zeros(len(local.keys[length]), complex)
        for length in range(1, block.layout.order)
    }
    for start in range(0, len(block.targets), _TOKENS_PER_STEP):
        positions = block.targets[start : start + _TOKENS_PER_STEP]
        counts_and_discounts = (
            local.counts(length, positions) for length in local.keys
        )
        for length, (lower_order, (counts, discounts)) in enumerate(
            pairwise(counts_and_discounts), 1
        ):
            terms = (
                np.column_stack(
                    [discounts / counts, np.subtract(*lower_order) / counts]
                )
                .view(complex)
                .ravel()
            )
            np.add.at(
                sums[length], local.places[length][positions - 1].astype(np.intp), terms
            )
    for length, context_sums in sums.items():
        is_used = context_sums.imag > 0
        values = context_sums[is_used].view(float).reshape(-1, 2).T
        packets.append(
            build_packets(
                length,
                local.keys[length][is_used],
                values,
                block.layout.route.n_ranges,
                block.doc_ids[0],
            )
        )
    return pa.concat_batches(packets)


def _score_block(local: _LocalModel) -> pa.RecordBatch:
    block, smoothing = local.block, local.smoothing
    offsets = counts_to_offsets(block.n_tokens)
    sums = []
    for start, stop in chunk_ranges(block.n_tokens, _TOKENS_PER_STEP):
        positions = block.targets[offsets[start] : offsets[stop]]
        (counts, _), (probabilities, _) = local.counts(1, positions), local.probability(
            block.layout.order, positions
        )
        base_probs = (counts + 1) / (smoothing.n_tokens + smoothing.n_types + 1)
        terms = [counts > 0, np.log10(base_probs), np.log10(probabilities)]
        sums.append(
            np.add.reduceat(terms, offsets[start:stop] - offsets[start], axis=1)
        )
    n_known, base_scores, scores = np.concatenate(sums, axis=1)
    columns = [
        block.doc_ids,
        block.n_tokens,
        n_known.astype(np.int64),
        base_scores,
        scores,
    ]
    return pa.record_batch(
        columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    )
