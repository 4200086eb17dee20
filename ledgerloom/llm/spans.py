"""Remove spans from a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import changes, lengths_to_offsets, segment_sums
from ledgerloom.llm.batches import binary_array


def build_span_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of elements covered by ``spans``, which has a nullable list of (begin, end) structs per text."""
    flat_spans = spans.flatten()
    text_starts = offsets[pc.list_parent_indices(spans).to_numpy()]
    boundaries = np.concatenate(
        [flat_spans.field(name).to_numpy() + text_starts for name in ("begin", "end")]
    )
    order = np.argsort(boundaries)
    in_span = lengths_to_offsets(np.where(order < len(flat_spans), 1, -1)) > 0
    return np.repeat(in_span, np.diff(boundaries[order], prepend=0, append=offsets[-1]))


def count_removals(removed: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return each text's length, number of removed elements, and number of contiguous removed runs."""
    is_run_start = changes(removed)
    is_run_start[offsets[offsets < len(removed)]] = True
    return [
        np.diff(offsets),
        *(
            segment_sums(mask, offsets, np.int64)
            for mask in (removed, removed & is_run_start)
        ),
    ]


def strip_removed_bytes(
    data: np.ndarray, offsets: np.ndarray, removed: np.ndarray
) -> pa.Array:
    """Return each text without the bytes flagged in the ``removed`` mask."""
    return binary_array(
        data[~removed], lengths_to_offsets(segment_sums(~removed, offsets, np.int64))
    )
