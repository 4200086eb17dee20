"""Shuffle large numbers of small records as packed binary blocks instead of individual rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import changes
from ledgerloom.llm.batches import Batches, binary_array, flatten_bytes, iter_groups
from ledgerloom.operators.skew import spread, get_shuffle_parallelism

RECORDS_PER_BUCKET = 250_000
RECORDS_PER_SEND = 1_000_000

# Pairs of (records, bucket ids), with one bucket id per record.
BucketedRecords = Iterable[tuple[np.ndarray, np.ndarray]]


def shuffle_records(
    df: DataFrame,
    map_fn: Callable[[Batches], BucketedRecords],
    reduce_fn: Callable[[np.ndarray, int], pa.RecordBatch],
    dtype: np.dtype,
    schema: StructType | str,
) -> DataFrame:
    """Shuffle the ``dtype`` records emitted by ``map_fn`` and apply ``reduce_fn`` to each complete bucket."""
    return reduce_buckets(pack_buckets(df, map_fn), reduce_fn, dtype, schema)


def pack_buckets(
    df: DataFrame, map_fn: Callable[[Batches], BucketedRecords]
) -> DataFrame:
    """Run the map side of ``shuffle_records``: pack each emitted array into one binary ``parcel`` per ``bucket``."""

    def pack(batches: Batches) -> Batches:
        for records, bucket_ids in map_fn(batches):
            order = np.argsort(bucket_ids, kind="stable")
            starts = np.flatnonzero(changes(bucket_ids[order]))
            offsets = np.append(starts, len(order))
            blocks = binary_array(
                records.take(order).view(np.uint8), records.itemsize * offsets
            )
            yield pa.record_batch(
                {"bucket": bucket_ids[order[starts]], "parcel": blocks}
            )

    return df.mapInArrow(pack, "bucket long, parcel binary")


def reduce_buckets(
    packed: DataFrame,
    reduce_fn: Callable[[np.ndarray, int], pa.RecordBatch],
    dtype: np.dtype,
    schema: StructType | str,
) -> DataFrame:
    """Run the reduce side of ``shuffle_records``. The packed blocks may come from several DataFrames."""

    def unpack(batches: Batches) -> Batches:
        for blocks in iter_groups(batches, "bucket"):
            yield reduce_fn(
                flatten_bytes(blocks["parcel"])[0].view(dtype),
                blocks["bucket"][0].as_py(),
            )

    return (
        spread(packed, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(unpack, schema)
    )


def bucket_count(spark: SparkSession, expected_records: int) -> int:
    """Return enough buckets for each to fit comfortably in a task, and at least one per shuffle task."""
    return max(get_shuffle_parallelism(spark), expected_records // RECORDS_PER_BUCKET)


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition uniformly distributed 64-bit hashes into buckets by their unsigned value."""
    return ((hashes.astype(np.uint64) >> 32) * np.uint64(num_buckets) >> 32).view(
        np.int64
    )


def coalesce_records(record_arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine small record arrays into larger ones that are efficient to shuffle."""
    buffer, num_buffered = [], 0
    for records in record_arrays:
        buffer.append(records)
        num_buffered += len(records)
        if num_buffered >= RECORDS_PER_SEND:
            records = _concat_records(buffer)
            buffer = []
            num_buffered = 0
            yield records
    if num_buffered:
        yield _concat_records(buffer)


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def _concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate records as raw bytes, which is much faster in NumPy than copying field by field."""
    return np.concatenate([records.view(np.uint8) for records in arrays]).view(
        arrays[0].dtype
    )
