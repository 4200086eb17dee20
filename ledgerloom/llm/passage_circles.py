"""Identify which other runs contain each shingle of each run.

The ``circle`` column fingerprints a shingle's posting list (the runs that contain it) as the XOR of their
``run`` hashes. A shingle is ``seen`` if one of those runs belongs to an earlier document. Consecutive
shingles usually have the same posting list, so they are run-length encoded as segments.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.arrays import changes, first_occurrences, parent_indices
from ledgerloom.llm.batches import (
    Batches,
    flatten_bytes,
    group_offsets,
    list_array,
    columns_to_numpy,
    rebatch_by_size,
)
from ledgerloom.llm.frames import store, stored
from ledgerloom.llm.parcels import (
    BucketedRecords,
    bucket_count,
    assign_buckets,
    reduce_buckets,
    coalesce_records,
    pack_buckets,
    build_records,
)
from ledgerloom.llm.shared_keys import (
    TEXT_CHUNK_BYTES,
    unpack_blocks,
    group_shared_key_records,
)
from ledgerloom.llm.words import shingle_sequences
from ledgerloom.operators.skew import lookup

# Longer posting lists are split into chunks across tasks, and their partial counts are then summed.
HOLDERS_PER_GROUP = 1024

_TOKEN_DTYPE = np.dtype(
    [("key", "i8"), ("run", "i8"), ("doc_id", "i8"), ("place", "i4")]
)
_POSTING_DTYPE = np.dtype(
    [
        ("run", "i8"),
        ("circle", "i8"),
        ("holders", "i8"),
        ("place", "i4"),
        ("seen", "i4"),
    ]
)
_COUNTS_SCHEMA = "key long, circle long, first_id long, holders long"


@stored("holdings")
def holdings_of(runs: DataFrame, shingle_words: int) -> DataFrame:
    """Summarise the shared shingles of each ``run`` that has any.

    ``held`` lists the posting list fingerprints, and ``seen`` the segments found in earlier documents.
    A shingle repeated within a run is recorded only at its first position.
    """
    expected_records = runs.agg(F.sum("n_words")).first()[0] or 0
    texts = runs.selectExpr("run", "doc_id", "passage AS text")
    shared = group_shared_key_records(
        texts,
        lambda batch: _build_token_records(batch, shingle_words),
        _TOKEN_DTYPE,
        expected_records,
        HOLDERS_PER_GROUP,
    )
    num_buckets = bucket_count(runs.sparkSession, shared.records)

    def bucket_by_run(posting_arrays: Iterable[np.ndarray]) -> BucketedRecords:
        for postings in coalesce_records(posting_arrays):
            yield postings, assign_buckets(postings["run"], num_buckets)

    chunks = store(shared.pieces, "frequent")
    partial_counts = chunks.mapInArrow(
        lambda batches: map(
            _aggregate_shingle_counts, unpack_blocks(batches, _TOKEN_DTYPE)
        ),
        _COUNTS_SCHEMA,
    )
    totals = partial_counts.groupBy("key").agg(
        bit_xor("circle").alias("circle"),
        F.min("first_id").alias("first_id"),
        F.sum("holders").alias("holders"),
    )
    packed = pack_buckets(
        shared.parcels, lambda batches: bucket_by_run(_postings_from_buckets(batches))
    )
    packed = packed.union(
        pack_buckets(
            lookup(chunks, totals, "key"),
            lambda batches: bucket_by_run(_postings_from_chunks(batches)),
        )
    )
    schema = from_arrow_schema(_group_by_run(np.empty(0, _POSTING_DTYPE)).schema)
    return reduce_buckets(
        packed, lambda postings, _: _group_by_run(postings), _POSTING_DTYPE, schema
    )


def _build_token_records(runs: pa.RecordBatch, shingle_words: int) -> np.ndarray:
    tokens, offsets = shingle_sequences(runs["text"], shingle_words)
    row, (run, doc_id) = parent_indices(np.diff(offsets)), columns_to_numpy(
        runs, "run", "doc_id"
    )
    positions = np.flatnonzero(first_occurrences(tokens, row) == np.arange(len(tokens)))
    row = row[positions]
    return build_records(
        _TOKEN_DTYPE,
        key=tokens[positions],
        run=run[row],
        doc_id=doc_id[row],
        place=positions - offsets[row],
    )


def _aggregate_shingle_counts(tokens: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the posting list fingerprint, earliest document and run count for each contiguous shingle group."""
    (key, run, doc_id), offsets = columns_to_numpy(
        tokens, "key", "run", "doc_id"
    ), group_offsets(tokens, "key")
    starts = offsets[:-1]
    fingerprint = np.bitwise_xor.reduceat(run, starts)
    first_id = np.minimum.reduceat(doc_id, starts)
    return pa.record_batch(
        {
            "key": key[starts],
            "circle": fingerprint,
            "first_id": first_id,
            "holders": np.diff(offsets),
        }
    )


def _postings_from_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Yield postings from blocks that contain complete posting lists and can be aggregated locally."""
    for tokens in unpack_blocks(batches, _TOKEN_DTYPE):
        counts = _aggregate_shingle_counts(tokens)
        yield _build_postings(
            *columns_to_numpy(tokens, "run", "doc_id", "place"),
            counts,
            counts["holders"].to_numpy()
        )


def _postings_from_chunks(batches: Batches) -> Iterator[np.ndarray]:
    """Yield postings from partial posting lists, each already joined to its shingle's global counts."""
    for chunks in rebatch_by_size(batches, "parcel", TEXT_CHUNK_BYTES):
        data, offsets = flatten_bytes(chunks["parcel"])
        tokens = data.view(_TOKEN_DTYPE)
        sizes = np.diff(offsets) // _TOKEN_DTYPE.itemsize
        yield _build_postings(
            tokens["run"], tokens["doc_id"], tokens["place"], chunks, sizes
        )


def _build_postings(
    run: np.ndarray,
    doc_id: np.ndarray,
    place: np.ndarray,
    counts: pa.RecordBatch,
    sizes: np.ndarray,
) -> np.ndarray:
    """Build posting records, applying row ``i`` of ``counts`` to the next ``sizes[i]`` tokens."""
    fingerprint, first_id, run_count = (
        np.repeat(column, sizes)
        for column in columns_to_numpy(counts, "circle", "first_id", "holders")
    )
    return build_records(
        _POSTING_DTYPE,
        run=run,
        circle=fingerprint,
        holders=run_count,
        place=place,
        seen=doc_id > first_id,
    )


def _group_by_run(postings: np.ndarray) -> pa.RecordBatch:
    runs, row = np.unique(postings["run"], return_inverse=True)
    order = np.argsort((row << 32) + postings["place"])
    shift = postings["place"][order] - np.arange(len(order))
    starts = np.flatnonzero(changes(row[order], shift, postings["circle"][order]))
    row, segments = row[order[starts]], {
        name: postings[name][order[starts]] for name in _POSTING_DTYPE.names
    }
    segments["length"] = np.diff(starts, append=len(order))

    def collect_segments(indices: np.ndarray, names: Iterable[str]) -> pa.Array:
        fields = pa.record_batch(
            {name: segments[name][indices] for name in names}
        ).to_struct_array()
        return list_array(
            fields, np.searchsorted(row[indices], np.arange(len(runs) + 1))
        )

    by_fingerprint = np.lexsort((segments["circle"], row))
    fingerprints = collect_segments(
        by_fingerprint[
            changes(row[by_fingerprint], segments["circle"][by_fingerprint])
        ],
        ["circle", "holders"],
    )
    seen_segments = collect_segments(
        np.flatnonzero(segments["seen"]), ["place", "length", "circle", "holders"]
    )
    return pa.record_batch({"run": runs, "held": fingerprints, "seen": seen_segments})
