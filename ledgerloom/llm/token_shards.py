"""Store a corpus as token ids that can be accessed, counted and located without decoding whole shards.

Each shard is a zstd-compressed Parquet file with a single row holding the wavelet matrix, ids and lengths
of a run of consecutive documents. Files are written by Spark's native writer, so any storage that Spark
supports can be used and failed tasks leave no partial output.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    make_valid_utf8,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.batches import Batches, binary_array, list_array, rebatch_by_size
from ledgerloom.llm.frames import select_keyed_texts
from ledgerloom.llm.tokenizing import BatchEncoder
from ledgerloom.llm.wavelet import BitPlane, WaveletMatrix
from ledgerloom.sources.storage import read_parquet

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# ``part`` is the writer task's partition id. ``part_offset`` counts the tokens in that partition's earlier shards.
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "part_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "alphabet": pa.list_(pa.int32()),
        "planes": pa.list_(pa.binary()),
    }
)


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """A directory of token shards. Positions are 0-based, corpus-wide token offsets in ascending ``doc_id`` order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = read_parquet(spark, from_arrow_schema(_SHARD_SCHEMA), path)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str | None = None,
        end_id: int = END_ID,
        shard_bytes: int = 24 << 20,
    ) -> "TokenShards":
        """Tokenize each full text, append ``end_id``, and write shards of ``shard_bytes`` of text to a new directory.

        The tokenizer defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory; only the driver
        needs the file. Every row is written, including duplicates. A null or empty text encodes to just
        the end id. Null ids sort first, and rows with the same id are ordered by text hash. Other columns
        are ignored, and empty input produces a directory with no shards.
        """
        spark = docs.sparkSession
        tokenizer_path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer_bc = spark.sparkContext.broadcast(
            {"definition": tokenizer_path.read_text(encoding="utf-8")}
        )

        def encode_partition(batches: Batches) -> Batches:
            part_offset = 0
            for batch in rebatch_by_size(batches, "text", shard_bytes):
                # Workers reuse broadcast values across tasks, so this preserves the encoder and its word cache.
                if "encoder" not in tokenizer_bc.value:
                    tokenizer_bc.value["encoder"] = BatchEncoder(
                        tokenizer_bc.value["definition"]
                    )
                shard = _encode_shard(
                    batch, tokenizer_bc.value["encoder"], end_id, part_offset
                )
                part_offset += shard["n_tokens"][0].as_py()
                yield shard
                _release_memory()

        texts = select_keyed_texts(
            docs.select(
                "doc_id", make_valid_utf8(col("text").cast("string")).alias("text")
            )
        )
        sorted_texts = texts.orderBy("doc_id", "variant").withColumn(
            "part", spark_partition_id()
        )
        shards = sorted_texts.mapInArrow(
            encode_partition, from_arrow_schema(_SHARD_SCHEMA)
        )
        shards.write.option("maxRecordsPerFile", 1).parquet(path, compression="zstd")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_documents(shard: _Shard) -> list:
            ids = binary_array(
                shard.matrix.decode().astype("<i4", copy=False), 4 * shard.offsets
            )
            return [
                shard.doc_ids,
                shard.start + shard.offsets[:-1],
                np.diff(shard.offsets),
                ids,
            ]

        return _map_shards(
            self._placed(),
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position`` and ``token`` for the given positions, skipping any that are out of range."""
        targets = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: _Shard) -> list:
            in_shard = targets[
                slice(
                    *np.searchsorted(
                        targets, [shard.start, shard.start + shard.matrix.length]
                    )
                )
            ]
            return [in_shard, shard.matrix.access(in_shard - shard.start)]

        return _map_shards(self._placed(), lookup_tokens, "position long, token int")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token`` and its corpus-wide ``count`` for the given token ids."""
        targets = np.unique(np.array(tokens, np.int32))

        def count_tokens(shard: _Shard) -> list:
            return [
                targets,
                np.array(
                    [
                        shard.matrix.rank(token, shard.offsets[-1:])[0]
                        for token in targets
                    ],
                    np.int64,
                ),
            ]

        shard_counts = _map_shards(
            self._placed(), count_tokens, "token int, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token id, with the ``doc_id`` and the ``offset`` within that document."""

        def find_occurrences(shard: _Shard) -> list:
            positions = shard.matrix.occurrences(token)
            doc_idx = np.searchsorted(shard.offsets, positions, side="right") - 1
            return [
                shard.start + positions,
                shard.doc_ids.take(doc_idx),
                positions - shard.offsets[doc_idx],
            ]

        return _map_shards(
            self._placed(), find_occurrences, "position long, doc_id long, offset long"
        )

    def _placed(self) -> DataFrame:
        """Add each shard's global ``start`` offset. The broadcast table has only one row per writer task."""
        parts = self._files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        starts = parts.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("before"),
        )
        return self._files.join(broadcast(starts), "part").withColumn(
            "start", expr("before + part_offset")
        )


def _encode_shard(
    batch: pa.RecordBatch, encoder: BatchEncoder, end_id: int, part_offset: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    _release_memory()
    matrix = WaveletMatrix.of(ids)
    planes = pa.array([plane.packed for plane in matrix.planes], pa.binary())
    lists = (batch["doc_id"], np.diff(offsets) + 1, matrix.alphabet, planes)
    columns = [
        batch["part"][:1],
        [part_offset],
        [len(ids)],
        *(list_array(x, np.array([0, len(x)])) for x in lists),
    ]
    return pa.record_batch(columns, _SHARD_SCHEMA)


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], list], schema: str
) -> DataFrame:
    names = [field.split()[0] for field in schema.split(",")]

    def map_partition(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            length = row["n_tokens"].as_py()
            planes = [BitPlane(packed, length) for packed in row["planes"].as_py()]
            matrix = WaveletMatrix(row["alphabet"].values.to_numpy(), planes, length)
            offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
            yield pa.record_batch(
                func(
                    _Shard(row["start"].as_py(), row["doc_ids"].values, offsets, matrix)
                ),
                names,
            )
            _release_memory()

    return shards.mapInArrow(map_partition, schema)


def _release_memory() -> None:
    """Release a shard's temporary buffers to the OS. Long-lived workers would otherwise retain the memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
