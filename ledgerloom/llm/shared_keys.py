"""Find records that share a hash key within a very large set of small records.

Duplicate detection generates tens of records per kilobyte of text, and most have no match. Records are
shuffled in packed binary blocks, and only those with a shared key are materialized as rows. To avoid
skew from hot keys, a task sends just two representatives to the key's bucket and routes the remaining
records, which it already knows are shared, separately.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.arrays import changes, positions_in_runs
from ledgerloom.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    rebatch_by_size,
)
from ledgerloom.llm.frames import DOCUMENT_KEY, store
from ledgerloom.llm.parcels import (
    BucketedRecords,
    bucket_count,
    assign_buckets,
    shuffle_records,
    coalesce_records,
)

TEXT_CHUNK_BYTES = 1 << 19
# A key is considered hot if it has more than this many records in a single flush.
MAX_RECORDS_PER_KEY_PER_FLUSH = 32

# Keep stored blocks small, because Spark reads thousands of rows at a time.
_RECORDS_PER_BLOCK = 64
_UNPACKED_BATCH_BYTES = 1 << 20
_BLOCK_SCHEMA = "whole boolean, key long, records long, parcel binary"


class SharedKeyGroups(NamedTuple):
    """Stored blocks of complete key groups (``parcels``) and partial groups (``pieces``), and the record count."""

    parcels: DataFrame
    pieces: DataFrame
    records: int


def find_shared_key_records(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    n_expected: int,
) -> DataFrame:
    """Return a materialized table of the records that share their key with a different record.

    ``extract`` converts a batch from ``select_keyed_texts`` into records of the given ``dtype``: signed
    integer fields, including a uniformly distributed 64-bit ``key``. ``n_expected`` is the estimated record
    count, used only to size the buckets. Exact duplicates alone do not make a key shared; if a different
    record also has that key, at least one of the duplicates is returned.
    """
    n_buckets = bucket_count(texts.sparkSession, n_expected)

    def map_partition(batches: Batches) -> BucketedRecords:
        for records in coalesce_records(
            map(extract, rebatch_by_size(batches, "text", TEXT_CHUNK_BYTES))
        ):
            yield from _address(records, n_buckets)

    def reduce_bucket(records: np.ndarray, bucket: int) -> pa.RecordBatch:
        return _to_record_batch(records if bucket < 0 else _filter_shared_keys(records))

    # The choice of representatives depends on input order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY)
    schema = from_arrow_schema(_to_record_batch(np.empty(0, dtype)).schema)
    return store(
        shuffle_records(sorted_texts, map_partition, reduce_bucket, dtype, schema),
        "shared",
    )


def group_shared_key_records(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    n_expected: int,
    max_size: int,
) -> SharedKeyGroups:
    """Find records like ``find_shared_key_records``, but group them by key to avoid a downstream shuffle.

    Only hot keys and keys with more than ``max_size`` records are split into partial groups. Exact duplicates are
    all kept and make their key shared. The lowest key bit is reserved to flag that other records bypassed the bucket.
    """
    n_buckets = bucket_count(texts.sparkSession, n_expected)

    def map_partition(batches: Batches) -> BucketedRecords:
        for records in coalesce_records(
            map(extract, rebatch_by_size(batches, "text", TEXT_CHUNK_BYTES))
        ):
            yield from _assign_group_buckets(records, n_buckets)

    def reduce_bucket(records: np.ndarray, bucket: int) -> pa.RecordBatch:
        records, starts, sizes = _group_by_key(records)
        if bucket < 0:
            return _pack_blocks(records, whole=False)
        is_hot = (records["key"][starts + sizes - 1] & 1 == 1) | (sizes > max_size)
        records["key"] &= -2
        complete, partial = (
            records.compress(np.repeat(mask, sizes))
            for mask in (~is_hot & (sizes > 1), is_hot)
        )
        return pa.concat_batches(
            [_pack_blocks(complete, whole=True), _pack_blocks(partial, whole=False)]
        )

    # Hot key detection depends on input order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions(*texts.drop("text").columns)
    blocks = store(
        shuffle_records(
            sorted_texts, map_partition, reduce_bucket, dtype, _BLOCK_SCHEMA
        ),
        "shared",
    )
    complete = blocks.where("whole").select("parcel")
    partial = blocks.where("NOT whole").select("key", "parcel")
    return SharedKeyGroups(
        complete, partial, blocks.agg(F.sum("records")).first()[0] or 0
    )


def unpack_blocks(batches: Batches, dtype: np.dtype) -> Batches:
    """Unpack blocks from ``group_shared_key_records``, keeping each block's records in order and in one batch."""
    for batch in rebatch_by_size(batches, "parcel", _UNPACKED_BATCH_BYTES):
        yield _to_record_batch(flatten_bytes(batch["parcel"])[0].view(dtype))


def unpack_partial_groups(partial_groups: DataFrame, dtype: np.dtype) -> DataFrame:
    """Unpack partial groups from ``group_shared_key_records`` into ``key`` and a ``records`` list of other fields."""

    def unpack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(batch["parcel"])
        fields = (
            _to_record_batch(data.view(dtype)).drop_columns("key").to_struct_array()
        )
        return pa.record_batch(
            {
                "key": batch["key"],
                "records": list_array(fields, offsets // dtype.itemsize),
            }
        )

    struct = from_arrow_schema(
        _to_record_batch(np.empty(0, dtype)).drop_columns("key").schema
    ).simpleString()
    return partial_groups.mapInArrow(
        lambda batches: map(unpack_batch, batches), f"key long, records array<{struct}>"
    )


def _group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records sorted by key, flagged ones last in each group, and each group's start and size."""
    records = records.take(np.argsort(records["key"].astype(np.uint64)))
    starts = np.flatnonzero(changes(records["key"] >> 1))
    return records, starts, np.diff(starts, append=len(records))


def _assign_group_buckets(records: np.ndarray, n_buckets: int) -> BucketedRecords:
    """Bucket records by key. For a hot key, send one flagged record to its bucket and the rest to negative buckets."""
    records["key"] &= -2
    records, starts, sizes = _group_by_key(records)
    is_hot = sizes > MAX_RECORDS_PER_KEY_PER_FLUSH
    is_overflow = np.repeat(is_hot, sizes)
    is_overflow[starts[is_hot]] = False
    records["key"][starts[is_hot]] |= 1
    overflow = records.compress(is_overflow)
    records = records.compress(~is_overflow)
    yield records, assign_buckets(records["key"], n_buckets)
    if len(overflow):
        yield overflow, -1 - (
            np.arange(len(overflow)) * n_buckets // len(overflow) + len(records)
        ) % n_buckets


def _pack_blocks(records: np.ndarray, whole: bool) -> pa.RecordBatch:
    """Pack key-sorted records into blocks of complete groups if ``whole``, otherwise into single-key blocks."""
    is_first = changes(records["key"])
    if whole:
        starts = np.flatnonzero(is_first)
        starts = starts[changes(starts // _RECORDS_PER_BLOCK)]
    else:
        starts = np.flatnonzero(positions_in_runs(is_first) % _RECORDS_PER_BLOCK == 0)
    offsets = np.append(starts, len(records))
    blocks = binary_array(records.view(np.uint8), records.itemsize * offsets)
    columns = [
        np.full(len(blocks), whole),
        records["key"][starts],
        np.diff(offsets),
        blocks,
    ]
    return pa.record_batch(columns, ["whole", "key", "records", "parcel"])


def _sort_and_compare_by_key(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return key-sorted records, a group-start mask, and indices of records that differ from their group's first."""
    records = records.take(np.argsort(records["key"].astype(np.uint64)))
    is_first = changes(records["key"])
    rest = np.flatnonzero(~is_first)
    return (
        records,
        is_first,
        rest[
            records.take(rest) != records.take(rest - positions_in_runs(is_first)[rest])
        ],
    )


def _filter_shared_keys(records: np.ndarray) -> np.ndarray:
    records, is_first, differing = _sort_and_compare_by_key(records)
    group_ids = np.cumsum(is_first)
    is_shared = np.zeros(len(records) + 1, bool)
    is_shared[group_ids[differing]] = True
    return records.compress(is_shared[group_ids])


def _address(records: np.ndarray, n_buckets: int) -> BucketedRecords:
    """Route at most two records per key to its bucket, and others known to be shared to negative buckets."""
    records, is_representative, differing = _sort_and_compare_by_key(records)
    is_first_differing = changes(records["key"][differing])
    is_representative[differing[is_first_differing]] = True
    overflow = records.take(differing[~is_first_differing])
    records = records.compress(is_representative)
    yield records, assign_buckets(records["key"], n_buckets)
    if len(overflow):
        yield overflow, -1 - (
            np.arange(len(overflow)) * n_buckets // len(overflow) + len(records)
        ) % n_buckets


def _to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )
