"""Deduplicate long byte substrings, keeping the first occurrence of each.

A single suffix array over a whole corpus would be too large, and only suffixes with the same first
``length`` bytes matter. Suffixes are therefore partitioned by anchor (see ``suffixes``), and each task sorts
its partition and finds earlier matches with the longest-previous-factor array.

1. Shuffle anchors without their text and drop those that occur once. This eliminates most of a corpus.
2. Deduplicate segments by digest, keeping the earliest, so that only one copy has to be sorted.
3. Suffix-sort the anchors that still have multiple segments. For a hot anchor too large for one task, such as
   that of a line in every third document, shuffle the individual windows instead.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    struct,
    substring,
)

from ledgerloom.llm.arrays import changes, parent_indices, concat_ranges
from ledgerloom.llm.batches import (
    Batches,
    flatten_bytes,
    columns_to_numpy,
    rebatch_by_size,
    rebatch_by_group,
)
from ledgerloom.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    store,
    stored,
    total_bytes,
)
from ledgerloom.llm.parcels import build_records
from ledgerloom.llm.shared_keys import TEXT_CHUNK_BYTES, find_shared_key_records
from ledgerloom.llm.spans import build_span_mask, strip_removed_bytes, count_removals
from ledgerloom.llm.suffixes import (
    MAX_LENGTH,
    MIN_LENGTH,
    iter_anchored_segments,
    longest_previous_factors,
)
from ledgerloom.operators.skew import lookup, spread

MAX_WINDOWS_PER_ANCHOR = 250_000

_POSITION_KEY = [*DOCUMENT_KEY, "start"]
_RUN_COLUMNS = [*_POSITION_KEY, "windows"]
_FINGERPRINT_DTYPE = np.dtype(
    {
        "names": ["key", "digest", *_RUN_COLUMNS],
        "formats": ["i8", "i8", "i8", "i4", "i4", "i4"],
    }
)
_SORT_BATCH_BYTES = 1 << 17


def remove_duplicate_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a substring of ``length`` bytes that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings may overlap
    but never cross documents. For each input row the result has ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and the ``kept`` bytes. A removal may split a multi-byte character.

    Null text is treated as empty. Rows with a null id are neither changed nor matched. Duplicate rows count as one
    document and get the same result; different texts sharing an id are ordered by a hash. Other columns
    are ignored, and empty input gives an empty result.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from {MIN_LENGTH} to {MAX_LENGTH}")
    texts = select_keyed_texts(docs)
    texts_with_spans = lookup(
        texts,
        _find_duplicate_spans(texts.filter("doc_id IS NOT NULL"), length),
        DOCUMENT_KEY,
    )
    return texts_with_spans.mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


@stored("repeated_spans")
def _find_duplicate_spans(texts: DataFrame, length: int) -> DataFrame:
    fingerprints = find_shared_key_records(
        texts,
        lambda batch: _fingerprint_segments(batch, length),
        _FINGERPRINT_DTYPE,
        3 * total_bytes(texts) // length,
    )
    distinct_segments = store(
        _get_earliest_segments(fingerprints, "digest"), "distinct_segments"
    )
    anchor_stats = distinct_segments.groupBy("key").agg(
        count("*").alias("segments"), F.sum("windows").alias("load")
    )
    candidates = lookup(
        distinct_segments, anchor_stats.filter("segments > 1"), "key", "inner"
    )
    candidates = candidates.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("key", "load", "start", "windows")).alias("all")
    )
    segments = (
        texts.dropDuplicates(DOCUMENT_KEY)
        .join(candidates, DOCUMENT_KEY)
        .select("*", inline("all"))
    )
    candidate_segments = store(
        _with_bytes(segments, "text", "start", length), "contested_segments"
    )

    fits_in_task = col("load") <= MAX_WINDOWS_PER_ANCHOR
    duplicate_runs = (
        _copies(fingerprints, distinct_segments)
        .unionByName(
            _find_duplicates_by_suffix_order(
                candidate_segments.filter(fits_in_task), length
            )
        )
        .unionByName(
            _find_duplicates_by_window(candidate_segments.filter(~fits_in_task), length)
        )
    )
    span = struct(
        col("start").alias("begin"),
        (col("start") + col("windows") + length - 1).alias("end"),
    )
    return duplicate_runs.groupBy(*DOCUMENT_KEY).agg(collect_set(span).alias("spans"))


def _fingerprint_segments(batch: pa.RecordBatch, length: int) -> np.ndarray:
    doc_id, variant = columns_to_numpy(batch, *DOCUMENT_KEY)
    data, offsets = flatten_bytes(batch["text"])
    content = data.tobytes()
    fingerprints = [np.empty(0, _FINGERPRINT_DTYPE)]
    for text_indices, start, window_counts, key in iter_anchored_segments(
        data, offsets, length
    ):
        byte_ranges = zip(
            (offsets[text_indices] + start).tolist(),
            (offsets[text_indices] + start + window_counts + length - 1).tolist(),
        )
        digest = np.array(
            [
                xxhash.xxh3_64_intdigest(content[begin:end])
                for begin, end in byte_ranges
            ],
            np.uint64,
        )
        position_fields = {
            "doc_id": doc_id[text_indices],
            "variant": variant[text_indices],
            "start": start,
        }
        fingerprints.append(
            build_records(
                _FINGERPRINT_DTYPE,
                key=key,
                digest=digest,
                windows=window_counts,
                **position_fields,
            )
        )
    return np.concatenate(fingerprints)


def _with_bytes(
    segments: DataFrame, source: str, offset_column: str, length: int
) -> DataFrame:
    content = substring(source, col(offset_column) + 1, col("windows") + length - 1)
    return segments.select("key", "load", *_RUN_COLUMNS, content.alias("bytes"))


def _get_earliest_segments(segments: DataFrame, content: str) -> DataFrame:
    """Deduplicate segments on the ``content`` column, keeping the earliest occurrence."""
    earliest = segments.groupBy("key", "windows", content).agg(
        F.min(struct(*_POSITION_KEY)).alias("first")
    )
    return earliest.select("key", "first.*", "windows")


def _copies(segments: DataFrame, earliest: DataFrame) -> DataFrame:
    return segments.select(*_RUN_COLUMNS).join(earliest, _RUN_COLUMNS, "left_anti")


def _find_duplicates_by_suffix_order(segments: DataFrame, length: int) -> DataFrame:
    def find_partition_duplicates(batches: Batches) -> Batches:
        for batch in rebatch_by_group(
            rebatch_by_size(batches, "bytes", _SORT_BATCH_BYTES), "key"
        ):
            yield _find_duplicate_runs(
                batch.sort_by([(name, "ascending") for name in _POSITION_KEY]), length
            )

    partitioned = spread(
        segments.select("key", *_RUN_COLUMNS, "bytes"), "key"
    ).sortWithinPartitions("key")
    return partitioned.mapInArrow(
        find_partition_duplicates, segments.select(*_RUN_COLUMNS).schema
    )


def _find_duplicate_runs(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of consecutive windows that have an earlier match. ``segments`` must be in corpus order."""
    doc_id, variant, start, window_counts = columns_to_numpy(segments, *_RUN_COLUMNS)
    data, offsets = flatten_bytes(segments["bytes"])
    positions = concat_ranges(
        (np.cumsum(changes(doc_id, variant)) << 32) + start, window_counts
    )
    # Segments of a duplicate row may overlap, so deduplicate positions to keep a window from matching itself.
    positions, unique_indices = np.unique(positions, return_index=True)
    is_duplicate = (
        longest_previous_factors(
            data, concat_ranges(offsets[:-1], window_counts)[unique_indices], length
        )
        == length
    )
    positions = positions[is_duplicate]
    segment_indices = parent_indices(window_counts)[unique_indices[is_duplicate]]
    run_offsets = np.flatnonzero(changes(positions - np.arange(len(positions))))
    run_start = positions[run_offsets].astype(np.int32)
    run_windows = np.diff(run_offsets, append=len(positions)).astype(np.int32)
    return pa.record_batch(
        [
            doc_id[segment_indices[run_offsets]],
            variant[segment_indices[run_offsets]],
            run_start,
            run_windows,
        ],
        _RUN_COLUMNS,
    )


def _find_duplicates_by_window(segments: DataFrame, length: int) -> DataFrame:
    windows = segments.withColumn("offset", expr("explode(sequence(0, windows - 1))"))
    windows = windows.withColumns(
        {"start": col("start") + col("offset"), "windows": lit(1)}
    )
    return _copies(
        windows,
        _get_earliest_segments(
            _with_bytes(windows, "bytes", "offset", length), "bytes"
        ),
    )


def _cut(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", TEXT_CHUNK_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        removed_bytes = build_span_mask(batch["spans"], offsets)
        columns = [
            batch["doc_id"],
            *count_removals(removed_bytes, offsets),
            strip_removed_bytes(data, offsets, removed_bytes),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )
