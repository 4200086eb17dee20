"""Encode batches of texts with a file of the ``tokenizers`` library, each distinct word only once.

A byte-level BPE tokenizer never lets a token run into the blank that precedes a word, nor from a letter
into punctuation. Texts are cut there, the library encodes the distinct pieces, and their ids are put
together again. The result is the library's own, at a small part of the cost. Tokenizers of other kinds
are given whole texts.
"""

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.batches import binary_array, flatten_bytes, list_array

# The first bytes of all characters in UTF-8 that may be white space or controls.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PIECES_PER_CALL = 256
_MAX_CACHE_BYTES = 16 << 20


class BatchEncoder:
    """A tokenizer from the JSON text that defines it. It neither truncates nor pads, and adds no special tokens."""

    def __init__(self, definition: str) -> None:
        # A task has one core, on which the library's further threads would only wait for work.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._begins_word = np.full(256, _is_plain_byte_level(settings))
        self._begins_word[_WHITESPACE_LEAD_BYTES] = False
        self._token_bytes = np.zeros(0, np.int64)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        if self._begins_word.any():
            added = {
                token["id"]: token["content"].encode()
                for token in settings["added_tokens"]
            }
            tokens = {
                number: token for token, number in settings["model"]["vocab"].items()
            } | added
            self._begins_word[[content[0] for content in added.values()]] = False
            self._token_bytes = np.zeros(max(tokens) + 1, np.int64)
            self._token_bytes[list(tokens)] = list(map(len, tokens.values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, which must be valid UTF-8, and the offsets of the texts in them."""
        pieces, first_pieces = self._cut(*flatten_bytes(texts))
        coded = pieces.dictionary_encode()
        ids = self._recall_or_encode(coded.dictionary).take(coded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_pieces].astype(
            np.int64
        )

    def _cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        cuts = np.zeros(len(data) + 1, bool)
        blanks = np.flatnonzero(data[:-1] <= 0x20)
        cuts[blanks] = self._opens_word(data.take(blanks), data[1:].take(blanks))
        cuts[offsets - 1] = False
        marks = (
            np.flatnonzero(
                cuts[2:-1] & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
            )
            + 1
        )
        cuts[marks[(data[marks - 1] >= ord("a")) & (data[marks - 1] <= ord("z"))]] = (
            True
        )
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        return binary_array(data, bounds), np.searchsorted(bounds, offsets)

    def _opens_word(self, byte: np.ndarray, following: np.ndarray) -> np.ndarray:
        return ((byte == 0x20) | (byte == 0x0A)) & self._begins_word[following]

    def _recall_or_encode(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces. Those of earlier batches are remembered, up to a fixed amount."""
        places = pc.index_in(self._known, pieces)
        recalled = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(pieces)), recalled)
        new_pieces = pieces.take(new)
        new_ids = self._encode_distinct(new_pieces)
        ids = pa.concat_arrays([self._known_ids.filter(places.is_valid()), new_ids])
        if self._known.nbytes + new_pieces.nbytes <= _MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([recalled, new])))

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        """Pieces that begin with a cut stay apart when joined, so the library can take many in one call."""
        data, offsets = flatten_bytes(pieces)
        starts = offsets[:-1]
        joinable = (np.diff(offsets) > 1) & self._opens_word(
            data[starts], data.take(starts + 1, mode="clip")
        )
        together = np.flatnonzero(joinable)
        alone = np.flatnonzero(~joinable)
        singles = [self._ids(piece.as_py()) for piece in pieces.take(alone)]
        ids = pa.concat_arrays(
            [
                self._encode_joined(pieces.take(together)),
                pa.array(singles, pa.list_(pa.int32())),
            ]
        )
        return ids.take(np.argsort(np.concatenate([together, alone])))

    def _encode_joined(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        calls = np.split(data, offsets[_PIECES_PER_CALL::_PIECES_PER_CALL])
        ids = np.fromiter(
            chain.from_iterable(self._ids(part.tobytes()) for part in calls), np.int32
        )
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


def _is_plain_byte_level(settings: dict) -> bool:
    """Whether the tokenizer keeps every byte and splits by the usual byte-level pattern alone."""
    splitter = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        not settings.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and "merges" in model
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in settings["added_tokens"]
        )
    )
