"""Exact top-k maximum inner product search over integer vectors.

Queries and data are hash-partitioned into blocks of bounded size. Each block pair is searched in one task
using a cover tree per side, and each query's top results are then merged across the data blocks.
Nothing is broadcast or collected to the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from ledgerloom.llm.arrays import parent_indices, concat_ranges
from ledgerloom.llm.batches import flatten_lists
from ledgerloom.llm.cover_tree import CoverTree, DualTreeSearch
from ledgerloom.operators.skew import spread

# Inner products of vectors with a squared norm below this limit cannot overflow a long.
_MAX_SQUARED_LENGTH = 9e18


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding floor(scale * x) for each component of ``embedding``.

    Rows are dropped if the id or vector is null, if a component is null or not finite, or if the
    norm is large enough that scores could overflow a long.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def find_top_k_matches(
    queries: DataFrame, data: DataFrame, k: int = 10, block_rows: int = 8192
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs must be in the format returned by ``quantize_embeddings``. Self-matches (same id) are
    excluded, ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all.
    Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded. The result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = (
        df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        for df in (queries, data)
    )
    n_query_blocks, n_data_blocks = (
        max(1, -(-df.count() // block_rows)) for df in (queries, data)
    )
    query_side = _assign_and_replicate_blocks(
        queries, "query_block", n_query_blocks, "data_block", n_data_blocks
    ).withColumn("asks", lit(True))
    data_side = _assign_and_replicate_blocks(
        data, "data_block", n_data_blocks, "query_block", n_query_blocks
    ).withColumn("asks", lit(False))

    def search_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"]))
        matches = [np.empty(0, np.int64)] * 3
        if all(side.num_rows for side in sides):
            n_dims = pc.max(pc.list_value_length(tile["vector"])).as_py()
            matches = DualTreeSearch(
                *(_build_cover_tree(side, n_dims) for side in sides), k
            ).run()
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    tiles = spread(
        query_side.unionByName(data_side), "query_block", "data_block"
    ).groupBy("query_block", "data_block")
    matches = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_and_replicate_blocks(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each vector to a block on its own side and replicate it for every block on the other side."""
    return vectors.select(
        "vec_id",
        "vector",
        pmod(F.hash("vec_id"), n_blocks).alias(block_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _build_cover_tree(vectors: pa.Table, n_dims: int) -> CoverTree:
    values, offsets = flatten_lists(vectors["vector"].combine_chunks())
    lengths = np.diff(offsets)
    points = np.zeros((vectors.num_rows, n_dims), np.int64)
    points[parent_indices(lengths), concat_ranges(0, lengths)] = values
    return CoverTree(vectors["vec_id"].to_numpy(), points)
