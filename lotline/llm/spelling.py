"""Grouping of spelling variants, using Bloom filters to search each word's edit neighbourhood.

A word has hundreds of possible edits, few of which are in the vocabulary. Each task therefore generates edits as 64-bit
hash keys, without building the strings, and probes broadcast Bloom filters of the vocabulary. Only the positives are
shuffled. A join with the vocabulary removes false positives, and the actual words are then compared, so neither the
filters nor hash collisions can affect the result.

Each pair is generated in one direction only: by a deletion from the longer word, or by substituting a higher code point
in the word that sorts first. Occurrences are pre-aggregated within tasks, so frequent words do not become hot keys, and
a word's join fan-out is bounded by its number of edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, regexp_extract_all

from lotline.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    expand_counts,
    mix64,
    counts_to_offsets,
    run_start_mask,
    slice_batches,
)
from lotline.llm.bloom import BloomFilterPart, build_filter_parts, shard_for_length
from lotline.llm.corpus import (
    Workspace,
    ascii_lower,
    broadcast,
    ensure_unique_ids,
    stored,
    select_texts,
)
from lotline.operators.frames import named_columns, repartition_if_small, union_by_name
from lotline.operators.keyed import skew_safe_join
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Regex character class matching ASCII letters and the upper quarter of Latin-1.
LATIN_LETTER = "[A-Za-zÀ-ÿ]"

_PROBE_SLICE_BYTES = 1 << 15


def extract_words(
    docs: DataFrame, letter_pattern: str = LATIN_LETTER, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, with ASCII lowercased.

    Null and empty texts produce no words. See ``corpus.ensure_unique_ids`` for the handling of null and duplicate ids.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    words = select_texts(ensure_unique_ids(docs)).select(
        "doc_id", explode(matches).alias("word")
    )
    return words.withColumn("word", ascii_lower(col("word")))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Build a vocabulary from a table with one ``word`` per row, and map each word to its canonical spelling.

    The vocabulary contains words of at least ``min_length`` code points whose count ``n`` is at least ``min_count``.
    Two words are neighbours if their Levenshtein distance is 1; ``n_near`` counts a word's neighbours. Its ``form`` is
    the most frequent neighbour, with ties broken by code-point order, provided that neighbour's count ``form_n`` is at
    least ``ratio`` times ``n``. Otherwise both are null. ``root`` is the canonical spelling at the end of the ``form`` chain.

    At most ``filter_bytes`` of Bloom filters are broadcast at a time, at four bytes per word. A larger vocabulary takes
    several passes and gives the same result. Runtime scales with the vocabulary's total length times its alphabet size.

    Null and empty words are ignored, words are compared in full regardless of length, and extra columns are ignored.
    Empty input returns no rows.
    """
    if ratio < 2:
        raise ValueError(
            "the ratio must be at least 2, so that forms lead to ever more frequent words"
        )
    eligible_words = occurrences.select("word").where(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = (
        eligible_words.groupBy("word")
        .agg(*named_columns(n="count(*)"))
        .where(col("n") >= min_count)
    )
    with Workspace() as workspace:
        key_columns = named_columns(
            length="length(word)", key=arrow_udf(_hash_word_keys, "bigint")("word")
        )
        vocabulary = workspace.stored(
            word_counts.select("*", *key_columns), "vocabulary"
        )
        neighbours = (
            _find_similar_word_pairs(vocabulary, filter_bytes, workspace)
            .selectExpr(
                "inline(array(struct(a.word, b AS other), struct(b.word, a AS other)))"
            )
            .groupBy("word")
            .agg(
                *named_columns(
                    n_near="count(*)", best="min(struct(-other.n AS rank, other.word))"
                )
            )
        )
        has_form = f"-best.rank >= {ratio:d} * n"
        words = vocabulary.join(neighbours, "word", "left").select(
            "word",
            "n",
            *named_columns(
                form=f"if({has_form}, best.word, NULL)",
                form_n=f"if({has_form}, -best.rank, NULL)",
            ),
            *named_columns(n_near="coalesce(n_near, 0)"),
        )
        words = stored(words, "spellings")
    return words.join(_resolve_roots(words, ratio), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _find_similar_word_pairs(
    vocabulary: DataFrame, filter_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as structs ``a`` and ``b`` of ``word`` and ``n``."""
    # Safe to collect: Unicode limits the alphabet to about a million code points.
    letters = (
        vocabulary.selectExpr("explode(split(word, '')) AS letter").distinct().collect()
    )
    alphabet = np.array(sorted(ord(letter) for (letter,) in letters), np.uint64)
    candidate_dfs, length = [], col("length")
    for bloom_part in build_filter_parts(vocabulary, filter_bytes):
        shared = broadcast(vocabulary.sparkSession, (bloom_part, alphabet))
        in_range = shard_for_length(length).between(
            *bloom_part.shards
        ) | shard_for_length(length - 1).between(*bloom_part.shards)
        words = repartition_if_small(vocabulary.where(in_range).select("word"), "word")
        candidates = words.mapInArrow(
            partial(_probe_bloom_filter, shared=shared), "key_a bigint, key_b bigint"
        )
        candidate_dfs.append(workspace.stored(candidates, "positives"))
        shared.destroy()

    pairs = union_by_name(candidate_dfs).repartition("key_b").distinct()
    for side in "ba":
        pairs = pairs.join(
            vocabulary.selectExpr(f"key AS key_{side}", f"struct(word, n) AS {side}"),
            f"key_{side}",
        )
    is_ordered_pair = (
        "struct(-length(a.word), a.word) < struct(-length(b.word), b.word)"
    )
    return pairs.where(f"{is_ordered_pair} AND levenshtein(a.word, b.word, 1) = 1")


def _resolve_roots(words: DataFrame, ratio: int) -> DataFrame:
    """Resolve the ``root`` of each ``word`` with a non-null ``form``, using pointer doubling.

    Each hop multiplies the count by at least ``ratio``, so the range of counts bounds the chain length.
    """
    variants = words.where("form IS NOT NULL")
    max_count_ratio = variants.agg(F.max("form_n") / F.min("n")).first()[0] or ratio
    roots = variants.selectExpr("word", "form AS root")
    for _ in range((round(math.log(max_count_ratio, ratio)) - 1).bit_length()):
        next_hop = skew_safe_join(roots, roots.toDF("root", "next"), "root", "left")
        roots = stored(
            next_hop.selectExpr("word", "coalesce(next, root) AS root"), "roots"
        )
    return roots


class _WordCodePoints:
    """The code points of a batch of words, flattened into one array.

    A word's key is a hash of the sum of its code points, each weighted by a pseudorandom multiplier for its position.
    The sum can be updated for an edit in constant time, regardless of word length.
    """

    def __init__(self, words: pa.Array):
        text = byte_view(words)[0].tobytes().decode()
        self.values = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.word, self.place = expand_counts(self.lengths)
        self.borders = counts_to_offsets(self.lengths)
        self.factors = _position_multipliers(self.place)
        self.running = _prefix_sum(self.values * self.factors)
        self.sums = np.diff(self.running[self.borders])

    def edits(
        self, alphabet: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the word index, new length and key for each distinct deletion and each substitution by a higher code point."""
        shifted_sums = _prefix_sum(self.values * _position_multipliers(self.place - 1))
        delete_idx = np.flatnonzero(run_start_mask(self.values) | (self.place == 0))
        word_idx = self.word[delete_idx]
        prefix = self.running[delete_idx] - self.running[self.borders[word_idx]]
        yield word_idx, self.lengths[word_idx] - 1, mix64(
            prefix
            + shifted_sums[self.borders[word_idx + 1]]
            - shifted_sums[delete_idx + 1]
        )

        order = np.argsort(self.values)
        word_idx = self.word[order]
        values = self.values[order]
        multipliers = self.factors[order]
        lengths = self.lengths[word_idx]
        partial_sums = self.sums[word_idx] - values * multipliers
        for value, n_lower in zip(alphabet + 1, np.searchsorted(values, alphabet + 1)):
            yield word_idx[:n_lower], lengths[:n_lower], mix64(
                partial_sums[:n_lower] + value * multipliers[:n_lower]
            )


def _position_multipliers(positions: np.ndarray) -> np.ndarray:
    return mix64((positions + 2).view(np.uint64) * GOLDEN_GAMMA) | np.uint64(1)


def _prefix_sum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.insert(values, 0, 0))


def _hash_word_keys(words: pa.Array) -> pa.Array:
    return pa.array(mix64(_WordCodePoints(words).sums).view(np.int64))


def _probe_bloom_filter(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast[tuple[BloomFilterPart, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield (word key, edit key) pairs for the edits that pass the Bloom filter."""
    bloom_part, alphabet = shared.value
    for batch in slice_batches(batches, _PROBE_SLICE_BYTES, "word"):
        code_points = _WordCodePoints(batch["word"])
        key_pairs = []
        for word_idx, lengths, keys in code_points.edits(alphabet):
            hits = np.flatnonzero(bloom_part.may_hold(lengths, keys))
            key_pairs.append([mix64(code_points.sums[word_idx[hits]]), keys[hits]])
        yield pa.record_batch(
            list(np.concatenate(key_pairs, axis=1).view(np.int64)), ["key_a", "key_b"]
        )
