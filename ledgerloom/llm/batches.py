"""Rebatch a task's Arrow record batches by size or by key, and convert between Arrow and NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import changes

Batches = Iterable[pa.RecordBatch]

# Per-row overhead added to the payload size, so that batches of empty texts are bounded too.
_ROW_BYTES = 32


def rebatch_by_size(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, emitting a batch as soon as ``column`` reaches ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES,
            dtype=np.int64,
        )
        start, consumed_bytes = 0, 0
        while start < len(end_offsets):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(end_offsets),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield _flush_batches(pending)
                remaining_bytes = target_bytes
    if pending:
        yield _flush_batches(pending)


def rebatch_by_group(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. Input must be sorted by the integer columns ``keys``."""
    pending = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group_start = int(group_offsets(batch, *keys)[-2])
        if last_group_start or (
            pending and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            pending.append(batch.slice(0, last_group_start))
            yield _flush_batches(pending)
        pending.append(batch.slice(last_group_start))
    if pending:
        yield _flush_batches(pending)


def iter_groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. Input must be sorted by the integer columns ``keys``."""
    for batch in rebatch_by_group(batches, *keys):
        offsets = group_offsets(batch, *keys)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            yield batch.slice(start, stop - start)


def group_offsets(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.append(
        np.flatnonzero(changes(*columns_to_numpy(batch, *keys))), batch.num_rows
    )


def columns_to_numpy(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Convert columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all lists and the list offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _flush_batches(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the pending batches into one and clear the list."""
    batch = pending[0] if len(pending) == 1 else pa.concat_batches(pending)
    pending.clear()
    return batch
