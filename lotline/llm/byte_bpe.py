"""Byte-level BPE encoding that applies each merge to many words at once.

Instead of encoding word by word, a task concatenates the distinct words of a large block of the corpus and
maintains an inverted index from each mergeable token pair to its positions. It then applies the merges in
rank order: each runs at all its positions at once, and only the adjacent pairs are reindexed.
The encoding itself needs no shuffle.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from lotline.llm.arrays import (
    to_binary_array,
    to_list_array,
    byte_view,
    expand_counts,
    gather_lists,
    counts_to_offsets,
    chunk_ranges,
    run_lengths,
    run_start_mask,
)
from lotline.llm.corpus import select_texts
from lotline.llm.tokenizing import encode_distinct, unsplit
from lotline.llm.word_splitting import SPLIT_PATTERN, spaced_chunks, split_words
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The vocabulary is serialized to every task, so its size is capped.
MAX_TOKENS = 1 << 20

_SENTINEL = -1
_CHUNK_SIZE = 1 << 18


class Vocabulary:
    """The tokens of a trained byte-level BPE, in rank order. A token's rank is also its id."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(tokens) > MAX_TOKENS or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"a vocabulary needs a token for every byte, and at most {MAX_TOKENS} in all"
            )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _SENTINEL)]
        ).T.copy()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        if set(tokens) != set(range(len(tokens))):
            raise ValueError(f"the ranks in {path} have gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _SENTINEL)

    def to_bytes(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded_chunks = [pa.array([], pa.binary())]
        for start, stop in chunk_ranges(counts, _CHUNK_SIZE):
            data, offsets = byte_view(self.tokens.take(id_lists[start:stop].flatten()))
            decoded_chunks.append(
                to_binary_array(data, offsets[counts_to_offsets(counts[start:stop])])
            )
        return pa.concat_arrays(decoded_chunks)


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including rows with a null or duplicate ``doc_id``.

    Special tokens are not supported and are encoded as ordinary text. Null and empty texts yield no tokens, and
    empty input yields no rows. ``round_trip`` adds the same column as ``decode`` without sending the ids to a second
    Python worker. Text is encoded in blocks of ``block_bytes``, which bounds memory and does not affect the result.
    """
    chunker = spaced_chunks if pattern == SPLIT_PATTERN else unsplit

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        word_lists = split_words(chunks, pattern)
        words = word_lists.flatten().dictionary_encode()
        token_ids = BpeMerger(words.dictionary, vocabulary).run()
        return gather_lists(
            words.indices, word_lists.value_lengths().to_numpy(), token_ids
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_distinct(batches, chunker, encode_chunks, block_bytes):
            yield (
                batch.append_column("decoded", vocabulary.to_bytes(batch["ids"]))
                if round_trip
                else batch
            )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return select_texts(docs_df).mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` to bytes, adding or replacing the ``decoded`` column.

    A null list is treated as empty. An out-of-vocabulary id raises an error.
    """

    @arrow_udf("binary")
    def to_bytes(id_lists: pa.Array) -> pa.Array:
        return vocabulary.to_bytes(id_lists)

    return encoded_df.withColumn("decoded", to_bytes("ids"))


class BpeMerger:
    """Applies BPE merges to many words, using doubly linked lists of tokens and an index of pending merges.

    A token is stored at the position of its first byte, and a pair at the position of its first token. A trailing
    sentinel position holds no token and is the neighbor of both ends of every word.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self.offsets = byte_view(words)
        sentinel_pos = len(data)
        self.vocabulary = vocabulary
        self.tokens = np.append(vocabulary.byte_ids[data], np.int32(_SENTINEL))
        self.left = np.arange(-1, sentinel_pos, dtype=np.int32)
        self.right = np.arange(1, sentinel_pos + 2, dtype=np.int32)
        self.left[self.offsets] = self.right[self.offsets - 1] = sentinel_pos
        self.waiting_for = np.full(sentinel_pos + 1, _SENTINEL, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        for start in range(0, sentinel_pos, _CHUNK_SIZE):
            self._index_pairs(np.arange(start, min(start + _CHUNK_SIZE, sentinel_pos)))

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            candidates = np.concatenate(self.index.pop(rank))
            # Lazy deletion: entries whose pair has changed stay in the index and are skipped here.
            valid_positions = candidates[self.waiting_for[candidates] == rank]
            if len(valid_positions):
                self._merge(rank, self._without_overlaps(np.sort(valid_positions)))
        token_positions = np.flatnonzero(self.tokens != _SENTINEL)
        return to_list_array(
            self.tokens[token_positions],
            np.diff(np.searchsorted(token_positions, self.offsets)),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs (as in "aaaaa"), starting from the left."""
        is_disjoint = self.left[positions[1:]] != positions[:-1]
        if is_disjoint.all():
            return positions
        _, index_in_run = expand_counts(run_lengths(counts_to_offsets(is_disjoint)))
        return positions[index_in_run % 2 == 0]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.right[positions]
        next_positions = self.right[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.waiting_for[right_positions] = _SENTINEL
        self.right[positions], self.left[next_positions] = next_positions, positions
        prev_positions = self.left[positions]
        self._index_pairs(
            np.concatenate(
                [positions, prev_positions[self.tokens[prev_positions] != rank]]
            )
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.merged(
            self.tokens[positions], self.tokens[self.right[positions]]
        )
        self.waiting_for[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _SENTINEL])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(run_start_mask(ranks))
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), None]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks, rank)
            self.index[rank].append(positions[start:stop])
