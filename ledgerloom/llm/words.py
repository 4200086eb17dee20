"""Word splitting and shingling, as Spark expressions and as vectorized functions over batches within a task.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
Words are compared after lowercasing A-Z.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_extract_all

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)
from ledgerloom.llm.batches import binary_array, flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def word_list(text: Column | str) -> Column:
    """Extract the words of a text, preserving case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


class Words(NamedTuple):
    """The words of a text batch. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return all words as a flat binary array."""
        return binary_array(
            self.data[~is_whitespace(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all its bytes, in 8-byte blocks."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64(self.data)

        def hash_blocks(
            word_idx: np.ndarray | slice, byte_offsets: np.ndarray
        ) -> np.ndarray:
            excess_bits = (
                np.maximum(byte_offsets + 8 - lengths[word_idx], 0) << 3
            ).view(np.uint64)
            values = blocks[self.starts[word_idx] + byte_offsets] << excess_bits
            return mix64(
                mix64(values) + (byte_offsets.view(np.uint64) + 1) * GOLDEN_GAMMA
            )

        sums = hash_blocks(slice(None), np.zeros(1, np.int64))
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        np.add.at(
            sums,
            word_idx,
            hash_blocks(word_idx, concat_ranges(1, extra_block_counts) << 3),
        )
        return mix64(sums + lengths.view(np.uint64))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing A-Z. A null text has no words."""
    data, offsets = flatten_bytes(texts)
    data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
    in_word = ~is_whitespace(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def shingle_sequences(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's word shingles, in order, and each text's offset into them.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words, or none if it has no words.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padded_starts = words.offsets[:-1] + shingle_size * np.arange(len(word_counts))
    padded_hashes = np.zeros(
        words.offsets[-1] + shingle_size * (len(word_counts) + 1), np.uint64
    )
    padded_hashes[concat_ranges(padded_starts, word_counts)] = words.hashes()
    shingle_hashes = padded_hashes[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += padded_hashes[shift : shift - shingle_size]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return mix64(
        shingle_hashes[concat_ranges(padded_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_sequences``, but deduplicate each text's shingles and sort them in ascending order."""
    shingles, offsets = shingle_sequences(texts, shingle_size)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = changes(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    return shingles[is_first], lengths_to_offsets(
        segment_sums(is_first, offsets, np.int64)
    )
