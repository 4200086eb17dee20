"""Wavelet matrix that stores a sequence of token ids as bit planes, supporting access, rank and select queries.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Each plane holds one bit of every symbol,
most significant first, and the symbols are stably sorted by that bit before the next plane is built.
Symbols are assigned in descending order of frequency. This uses only as many planes as the distinct ids
require, and leaves the upper planes sparse so that they compress well.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets

# Block size in 64-bit words. The rank directory stores the number of set bits before each block.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SELECTS_PER_CHUNK = 4096
_SYMBOLS_PER_CHUNK = 1 << 16


class BitPlane:
    """A packed bit vector with a rank/select directory that adds one eighth to its size."""

    def __init__(self, packed: bytes, length: int) -> None:
        self.packed, self._length = packed, length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.zeros = length - int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack booleans into whole blocks, padded so that a rank query at ``len(bits)`` stays in bounds."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(
            packed.ljust((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0"),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self._length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        shifts = np.clip(
            64 * np.arange(1, _BLOCK_WORDS + 1) - bit_offset[:, None], 0, 64
        ).astype(np.uint64)
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] << shifts
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        is_match = (
            np.unpackbits(self._blocks[block].view(np.uint8), axis=1, bitorder="little")
            == bit
        )
        precedes_target = (
            np.cumsum(is_match, axis=1, dtype=np.int16)
            <= (ranks - block_ranks[block])[:, None]
        )
        return block * _BLOCK_BITS + precedes_target.sum(axis=1)

    def below(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """An encoded sequence of ``length`` token ids. ``alphabet`` maps each symbol to its token id."""

    def __init__(
        self, alphabet: np.ndarray, planes: Sequence[BitPlane], length: int
    ) -> None:
        self.alphabet = alphabet
        self.planes = planes
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Encode a non-empty sequence of non-negative token ids."""
        counts = np.zeros(ids.max() + 1, np.int64)
        for chunk in _chunk_slices(len(ids)):
            counts += np.bincount(ids[chunk], minlength=len(counts))
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = _lookup_in_chunks(id_to_symbol, ids), []
        for level in reversed(range((len(alphabet) - 1).bit_length())):
            bits = (symbols & (1 << level)) != 0
            planes.append(BitPlane.of(bits))
            parts = (
                symbols[chunk].compress(mask[chunk])
                for mask in (~bits, bits)
                for chunk in _chunk_slices(len(ids))
            )
            symbols = np.concatenate(list(parts))
        return cls(alphabet.astype(np.int32), planes, len(ids))

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            unsorted = np.empty_like(symbols)
            symbols[plane.zeros :] |= 1 << level
            offset = 0
            for mask, chunk in product((~bits, bits), _chunk_slices(self.length)):
                indices = np.flatnonzero(mask[chunk])
                unsorted[chunk][indices] = symbols[offset : offset + len(indices)]
                offset += len(indices)
            symbols = unsorted
        return _lookup_in_chunks(self.alphabet, symbols)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = symbols << 1 | bits
            positions = plane.below(positions, bits)
        return self.alphabet[symbols]

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token_id`` before each position."""
        if token_id not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._follow(token_id, np.append(positions, 0))
        return leaf_positions[:-1] - leaf_positions[-1]

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order, using select bottom-up from its leaf range."""
        if token_id not in self.alphabet:
            return np.empty(0, np.int64)
        positions = np.arange(*self._follow(token_id, np.array([0, self.length])))
        for plane, bit in reversed(self._path(token_id)):
            for chunk in _chunk_slices(len(positions), _SELECTS_PER_CHUNK):
                positions[chunk] = plane.select(
                    bit, positions[chunk] - bit * plane.zeros
                )
        return positions

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        symbol = int(np.argmax(self.alphabet == token_id))
        return [
            (plane, symbol >> (len(self.planes) - 1 - level) & 1)
            for level, plane in enumerate(self.planes)
        ]

    def _follow(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token_id):
            positions = plane.below(positions, bit)
        return positions


def _chunk_slices(length: int, chunk_size: int = _SYMBOLS_PER_CHUNK) -> list[slice]:
    """Return consecutive slices small enough for their working arrays to fit in the CPU cache."""
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]


def _lookup_in_chunks(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [table.take(keys[chunk]) for chunk in _chunk_slices(len(keys))]
    )
