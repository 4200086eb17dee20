"""Predict text bit by bit by mixing the statistics of several hashed contexts.

The design follows context-mixing compressors (Mahoney, "Adaptive weighing of context models for
lossless data compression", 2005). Each context, from zero to five preceding bytes, hashes to a slot with
counts of the zeros and ones that followed it. A mixer computes a weighted sum of the slots' log-odds, with a gate
selecting the weights based on the counts of the longest contexts. An adaptive map refines the sum. Both learn online.

A byte's coding cost depends only on its *n-gram*: the byte and the five before it, as a little-endian integer.
All work is therefore done once per distinct n-gram.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from ledgerloom.llm.batches import flatten_bytes, list_array
from ledgerloom.llm.words import Words

CONTEXT_BYTES = 5
CONTEXTS = CONTEXT_BYTES + 1

_END_MARKER = b"\n"
_MAX_COUNT = 255
_PRIOR = 0.3
_CONFIDENCE_THRESHOLDS = [1, 3, 12, 64]
_NUM_GATES = (len(_CONFIDENCE_THRESHOLDS) + 1) ** 3
_MAX_LOG_ODDS = 12
_MAP_CELLS = 256 * (2 * _MAX_LOG_ODDS + 1)
_MIXER_RATE, _MAP_RATE = 0.05, 0.05
_GRAMS_PER_UPDATE, _GRAMS_PER_STEP = 256, 2048
_CACHE_BITS = 20


def extract_byte_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram of every byte and the per-text offsets, after space-joining words and adding an end marker."""
    joined = pc.binary_join(list_array(words.strings(), words.offsets), b" ")
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            _END_MARKER * CONTEXT_BYTES, joined, _END_MARKER, b""
        )
    )
    cross_boundary_indices = concat_ranges(
        offsets[1:] - CONTEXT_BYTES, np.full(len(joined), CONTEXT_BYTES)
    )
    ngrams = np.delete(sliding_uint64(data), cross_boundary_indices).view(np.int64)
    ngrams &= (1 << 8 * CONTEXTS) - 1
    return ngrams, lengths_to_offsets(np.diff(offsets) - CONTEXT_BYTES)


class _Decisions(NamedTuple):
    """The eight ``bits`` of each n-gram's last byte, with their per-context ``slots`` and bit prefixes (``nodes``)."""

    slots: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, table_size: int) -> "_Decisions":
        order = np.arange(CONTEXTS)
        contexts = (ngrams[:, None] >> 8 * (CONTEXT_BYTES - order)) & (
            (1 << 8 * order) - 1
        ) | (order + 1) << 56
        context_hashes = mix64(contexts.view(np.uint64)).view(np.int64)
        bit_prefixes = (ngrams[:, None] >> 8 * CONTEXT_BYTES | 256) >> np.arange(
            7, -1, -1
        )
        slots = (context_hashes[:, None, :] + (bit_prefixes >> 1)[:, :, None]) & (
            table_size - 1
        )
        return cls(
            slots.reshape(-1, CONTEXTS),
            (bit_prefixes >> 1).ravel(),
            (bit_prefixes & 1).ravel(),
        )


def update_bit_counts(
    counts: np.ndarray, ngrams: np.ndarray, occurrences: np.ndarray
) -> None:
    """Add the n-grams' bits in place to a table of zero and one counts per slot. Its length must be a power of two."""
    decisions = _Decisions.of(ngrams, len(counts))
    flat_indices = 2 * decisions.slots + decisions.bits[:, None]
    np.add.at(
        counts.ravel(),
        flat_indices.ravel(),
        np.repeat(occurrences.astype(counts.dtype), 8 * CONTEXTS),
    )


def pack_slot_states(counts: np.ndarray) -> np.ndarray:
    """Pack each slot's counts of zeros (low byte) and ones (high byte), scaling them proportionally to fit."""
    scale = np.minimum(1, _MAX_COUNT / np.maximum(counts.max(axis=1, keepdims=True), 1))
    return (
        np.ceil(counts * scale)
        .clip(max=_MAX_COUNT)
        .astype(np.uint8)
        .view("<u2")
        .ravel()
    )


class Mixer:
    """Gated weights and an adaptive map over a table of slot states. ``parameters`` holds both."""

    def __init__(
        self, states: np.ndarray, parameters: np.ndarray | None = None
    ) -> None:
        if parameters is None:
            parameters = np.concatenate(
                [np.full(_NUM_GATES * CONTEXTS, 1 / CONTEXTS), np.zeros(_MAP_CELLS)]
            )
        self.states = states
        self.parameters = parameters.astype(np.float32)
        self._weights = self.parameters[:-_MAP_CELLS].reshape(_NUM_GATES, CONTEXTS)
        self._corrections = self.parameters[-_MAP_CELLS:]
        self._squared_gradients = np.ones(len(parameters))
        ones, zeros = np.divmod(np.arange(1 << 16), 256)
        self._log_odds = np.log((ones + _PRIOR) / (zeros + _PRIOR)).astype(np.float32)
        self._confidence = np.digitize(ones + zeros, _CONFIDENCE_THRESHOLDS).astype(
            np.uint8
        )

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the coding cost, in bits, of each n-gram's last byte."""
        costs = np.empty(len(ngrams))
        for start in range(0, len(ngrams), _GRAMS_PER_STEP):
            batch_slice = slice(start, start + _GRAMS_PER_STEP)
            decisions = _Decisions.of(ngrams[batch_slice], len(self.states))
            *_, refined = self._predict(
                self.states.take(decisions.slots), decisions.nodes
            )
            error_log_odds = refined * (1 - 2 * decisions.bits)
            costs[batch_slice] = np.log1p(np.exp(error_log_odds)).reshape(-1, 8).sum(
                axis=1
            ) / np.log(2)
        return costs

    def learn(self, ngrams: np.ndarray, occurrences: np.ndarray) -> None:
        """Minimize the coding cost with mini-batch AdaGrad. The n-grams must already be counted in the table.

        Each bit is predicted from leave-one-out counts to simulate unseen text.
        """
        learning_rates = np.repeat(
            [_MIXER_RATE, _MAP_RATE], [self._weights.size, _MAP_CELLS]
        )
        for start in range(0, len(ngrams), _GRAMS_PER_UPDATE):
            batch_slice = slice(start, start + _GRAMS_PER_UPDATE)
            gradient = self._gradient(
                ngrams[batch_slice], np.minimum(occurrences[batch_slice], _MAX_COUNT)
            )
            self._squared_gradients += gradient**2
            self.parameters += (
                learning_rates * gradient / np.sqrt(self._squared_gradients)
            )

    def _gradient(self, ngrams: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        slots, nodes, bits = _Decisions.of(ngrams, len(self.states))
        inputs, gates, mixed, cells, refined = self._predict(
            self.states.take(slots) - (1 << 8 * bits)[:, None], nodes
        )
        mixer_error, map_error = (
            (bits - _sigmoid(log_odds)) * np.repeat(sample_weights, 8)
            for log_odds in (mixed, refined)
        )
        weight_indices = gates[:, None] * CONTEXTS + np.arange(CONTEXTS)
        weight_gradient = np.bincount(
            weight_indices.ravel(),
            (inputs * mixer_error[:, None]).ravel(),
            self._weights.size,
        )
        return np.concatenate(
            [weight_gradient, np.bincount(cells, map_error, _MAP_CELLS)]
        )

    def _predict(self, states: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = self._log_odds.take(states)
        gates = self._confidence.take(states[:, -3:]) @ (
            len(_CONFIDENCE_THRESHOLDS) + 1
        ) ** np.arange(3)
        mixed = np.einsum("ij,ij->i", self._weights.take(gates, 0), inputs).clip(
            -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        cells = 256 * (np.rint(mixed).astype(np.int64) + _MAX_LOG_ODDS) + nodes
        return inputs, gates, mixed, cells, mixed + self._corrections.take(cells)


class CostCache:
    """Direct-mapped cache of a trained mixer's costs, which avoids recomputing frequent n-grams."""

    def __init__(self, mixer: Mixer) -> None:
        self._mixer = mixer
        self._grams = np.full(1 << _CACHE_BITS, -1)
        self._costs = np.zeros(1 << _CACHE_BITS)

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the same costs as ``Mixer.costs``, computing only the cache misses."""
        slots = self._slots(ngrams)
        costs = self._costs.take(slots)
        misses = np.flatnonzero(self._grams.take(slots) != ngrams)
        new_ngrams, inverse = np.unique(ngrams[misses], return_inverse=True)
        new_costs = self._mixer.costs(new_ngrams)
        costs[misses] = new_costs[inverse]
        self._grams[self._slots(new_ngrams)], self._costs[self._slots(new_ngrams)] = (
            new_ngrams,
            new_costs,
        )
        return costs

    @staticmethod
    def _slots(ngrams: np.ndarray) -> np.ndarray:
        return (ngrams.view(np.uint64) * GOLDEN_GAMMA >> 64 - _CACHE_BITS).view(
            np.int64
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
