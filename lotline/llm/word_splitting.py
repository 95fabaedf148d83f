"""Pre-tokenization for byte-level BPE: split texts into words. Tokens never cross a word boundary.

Matching the split pattern word by word is slow, so texts are first chunked with vectorized operations at positions
where the pattern is guaranteed to split. The regex then only runs on distinct chunks that are more complex than a
word with trailing punctuation.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lotline.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    byte_view,
    chunk_ranges,
)
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization pattern used by GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_MAYBE_WHITESPACE_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_SIMPLE_CHUNK_PATTERN = r"^ ?\p{L}+[[:punct:]]*$"


def spaced_chunks(texts: pa.Array) -> pa.ListArray:
    """Split before each space followed by non-whitespace, which is always a word boundary under ``SPLIT_PATTERN``."""
    data, offsets = byte_view(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_MAYBE_WHITESPACE_BYTE[data[spaces + 1]]]] = True
    # Don't split at a text's last byte: the following byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return _split_at_boundaries(data, offsets, np.flatnonzero(is_boundary))


def split_words(chunks: pa.Array, pattern: str) -> pa.ListArray:
    """Equivalent to ``matches``, with a ``SPLIT_PATTERN`` fast path that splits simple chunks after the last letter."""
    if pattern != SPLIT_PATTERN:
        return matches(chunks, pattern)
    is_simple = pc.match_substring_regex(chunks, _SIMPLE_CHUNK_PATTERN)
    simple = chunks.filter(is_simple)
    others = chunks.filter(pc.invert(is_simple))
    data, offsets = byte_view(simple)
    letter_ends = (
        offsets[:-1]
        + pc.binary_length(pc.ascii_rtrim(simple, string.punctuation)).to_numpy()
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[letter_ends] = True
    word_lists = pa.concat_arrays(
        [
            matches(others, pattern),
            _split_at_boundaries(data, offsets, np.flatnonzero(is_boundary)),
        ]
    )
    return word_lists.take(pc.sort_indices(pc.sort_indices(is_simple)))


def matches(chunks: pa.Array, pattern: str) -> pa.ListArray:
    """Return all matches of ``pattern`` in each chunk.

    ``regex`` is faster, but adopts new Unicode letters sooner than the tokenizer libraries do. Non-ASCII chunks
    therefore use the ``tokenizers`` engine, so that token ids are the same in training and serving.
    """
    find_ascii = regex.compile(pattern).findall
    find_unicode = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str

    def split_chunk(chunk: str) -> list[str]:
        return (
            find_ascii(chunk, concurrent=False)
            if chunk.isascii()
            else [word for word, _ in find_unicode(chunk)]
        )

    list_type = pa.list_(pa.string())
    ranges = chunk_ranges(np.diff(byte_view(chunks)[1]), SLICE_BYTES)
    arrays = [
        pa.array(list(map(split_chunk, chunks[start:stop].to_pylist())), list_type)
        for start, stop in ranges
    ]
    return pa.chunked_array(arrays, list_type).combine_chunks()


def _split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
) -> pa.ListArray:
    """Split each text at ``boundaries``, which must be sorted ascending and include the texts' ``offsets``."""
    return to_list_array(
        to_binary_array(data, boundaries).view(pa.string()),
        np.diff(np.searchsorted(boundaries, offsets)),
    )
