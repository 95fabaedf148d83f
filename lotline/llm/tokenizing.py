"""Tokenize texts into ids, encoding each distinct word only once per block of texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lotline.llm.arrays import to_list_array, blocks, gather_lists
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Maps a partition's batches of ``doc_id`` and ``text`` to batches of ``doc_id`` and ``ids``.
Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
ListTransform = Callable[[pa.Array], pa.ListArray]

# The tokenizer is shipped to every task, so its size is capped.
MAX_FILE_BYTES = 64 << 20

_WORDS_PER_CALL = 256
_PUNCTUATION = '.,;:!?")*#$%&-'


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_encoder(tokenizer_path: str, block_bytes: int = 32 << 20) -> Encoder:
    """Build an encoder from a ``tokenizers`` library file. The encoder adds no special tokens.

    If the tokenizer discards whitespace and uses an end-of-word suffix, each distinct word in a block is encoded
    once. Otherwise texts are encoded whole.
    """
    if os.path.getsize(tokenizer_path) > MAX_FILE_BYTES:
        raise ValueError(f"{tokenizer_path} is larger than {MAX_FILE_BYTES} bytes")
    definition = Path(tokenizer_path).read_text("utf-8")
    by_word = _encodes_word_by_word(Tokenizer.from_str(definition))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        split, encode = (
            (pc.ascii_split_whitespace, _encode_words_batched)
            if by_word
            else (unsplit, _encode_texts)
        )
        return encode_distinct(batches, split, partial(encode, definition), block_bytes)

    return encode_partition


def encode_distinct(
    batches: Iterable[pa.RecordBatch],
    split: ListTransform,
    encode: ListTransform,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """``split`` texts into words, ``encode`` each block's distinct words, and reassemble the token ids per text."""
    for block in blocks(batches, block_bytes):
        yield from _encode_block(block, split, encode)
        # Workers are reused across tasks, and Arrow would otherwise hold the block's memory until they exit.
        pa.default_memory_pool().release_unused()


def _encode_block(
    block: list[pa.RecordBatch], split: ListTransform, encode: ListTransform
) -> Iterator[pa.RecordBatch]:
    doc_ids, word_counts, words = [], [], []
    while block:
        batch = block.pop(0)
        word_lists = split(batch["text"])
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        word_counts.append(word_lists.value_lengths().to_numpy())
        words.append(word_lists.flatten())
    words = pa.chunked_array(words).dictionary_encode()
    encoded = encode(
        words.chunk(0).dictionary if words.num_chunks else pa.array([], pa.string())
    )
    words = pa.chunked_array(
        [chunk.indices for chunk in words.chunks], pa.int32()
    ).combine_chunks()
    for batch_doc_ids, n_words in zip(doc_ids, word_counts):
        batch_words, words = words[: n_words.sum()], words[n_words.sum() :]
        yield pa.record_batch(
            [batch_doc_ids, gather_lists(batch_words, n_words, encoded)],
            ["doc_id", "ids"],
        )


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    is_word_end = _word_end_mask(tokenizer)
    words = ["It's", "12", "École,", "end."]
    expected_ids = [token_id for word in words for token_id in _ids(tokenizer, word)]
    return (
        not (tokenizer.truncation or tokenizer.padding)
        and all(
            is_word_end[_ids(tokenizer, f"word{mark}")].sum() == 2
            for mark in _PUNCTUATION
        )
        and all(
            _ids(tokenizer, sep + sep.join(words) + sep) == expected_ids
            for sep in (*" \t\n\v\f\r", "   ")
        )
    )


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that end a word."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocab = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocab.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocab.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return is_word_end


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def unsplit(texts: pa.Array) -> pa.ListArray:
    """Wrap each text in a single-element list, so it is treated as one word."""
    return to_list_array(texts, np.ones(len(texts), int))


def _encode_texts(definition: str, texts: pa.Array) -> pa.ListArray:
    return _encode_each(Tokenizer.from_str(definition), texts.to_pylist())


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        [np.array(_ids(tokenizer, text), np.int32) for text in texts],
        pa.list_(pa.int32()),
    )


def _encode_words_batched(definition: str, words: pa.Array) -> pa.ListArray:
    """Encode words, batching simple ones to amortize call overhead and splitting their ids at end-of-word tokens.

    A simple word is letters (one end-of-word token), optionally followed by punctuation (a second one).
    """
    tokenizer = Tokenizer.from_str(definition)
    is_word_end = _word_end_mask(tokenizer)
    stripped = pc.ascii_rtrim(words, _PUNCTUATION)
    is_simple = pc.utf8_is_alpha(stripped).to_numpy(zero_copy_only=False)
    n_ends = 1 + pc.not_equal(stripped, words).to_numpy(zero_copy_only=False)
    simple_idx = np.flatnonzero(is_simple)
    other_idx = np.flatnonzero(~is_simple)
    encoded = []
    for start in range(0, len(simple_idx), _WORDS_PER_CALL):
        batch_idx = simple_idx[start : start + _WORDS_PER_CALL]
        batch_words = words.take(batch_idx).to_pylist()
        expected_ends = np.cumsum(n_ends[batch_idx])
        ids = np.array(_ids(tokenizer, " ".join(batch_words)), np.int32)
        end_positions = np.flatnonzero(is_word_end[ids])
        if len(end_positions) == expected_ends[-1]:
            encoded.append(
                to_list_array(
                    ids, np.diff(end_positions[expected_ends - 1], prepend=-1)
                )
            )
        else:
            encoded.append(_encode_each(tokenizer, batch_words))
    encoded.append(_encode_each(tokenizer, words.take(other_idx).to_pylist()))
    return pa.concat_arrays(encoded).take(
        np.argsort(np.concatenate([simple_idx, other_idx]), kind="stable")
    )
