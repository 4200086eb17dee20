"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

Each level uses weighted rendezvous hashing: every child is scored by a hash of the document id and its own
id, scaled by its weight, and the highest score wins (the "straw" buckets of Weil et al., "CRUSH", 2006).
A child's score is independent of its siblings, so changing a subtree's weight only moves documents into,
out of or within that subtree, never between two others. Only native Spark expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.frames import order_chunk, unpack_struct
from ledgerloom.operators.ordering import row_number, with_window_columns

LEVELS = ["region", "rack", "shard"]


@dataclass(frozen=True, order=True)
class Shard:
    """A leaf of the placement tree. It receives documents in proportion to its weight."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    If all regions are full, an added shard forms its own subtree and documents move only to that
    shard. Adding a shard to a partially filled region also moves some documents within that region.
    """
    racks = [shard_id // shards_per_rack for shard_id in range(n_shards)]
    return [
        Shard(rack // racks_per_region, rack, shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def locate(docs: DataFrame, tree: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add or replace the ``region``, ``rack`` and ``shard`` columns without a shuffle.

    Placement depends only on ``doc_id``, the tree and the seed. Rows with the same id, including null,
    go to the same shard. Shards with weight 0 receive no rows.
    """
    return unpack_struct(_descend(docs, tree, seed), "row", LEVELS)


def assign_slots(
    docs: DataFrame, tree: Sequence[Shard], seed: int = 0, ties: Sequence[str] = ()
) -> DataFrame:
    """Assign shards like ``locate`` and add a contiguous, 0-based ``slot`` per shard in seeded hash order.

    The ``ties`` columns break ties between rows with the same id. To avoid sorting a whole shard in one
    task, rows are numbered in chunks and only the per-chunk counts are combined.
    """
    assigned = _descend(docs, tree, seed)
    tiebreakers = {f"tie_{index}": col("row")[name] for index, name in enumerate(ties)}
    hashed = assigned.withColumns({"draw": xxhash64(lit(seed), "key"), **tiebreakers})
    numbered = with_window_columns(
        hashed,
        ["shard"],
        ["draw", "key", *tiebreakers],
        order_chunk("draw"),
        number=row_number(),
    )
    return unpack_struct(
        numbered.withColumn("slot", col("number") - 1), "row", [*LEVELS, "slot"]
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``assign_slots`` output to a new directory, partitioned by shard, with consecutive slots in each file."""
    df.orderBy(*LEVELS, "slot").write.partitionBy(*LEVELS).parquet(path)


def _descend(docs: DataFrame, tree: Sequence[Shard], seed: int) -> DataFrame:
    leaves = sorted(leaf for leaf in tree if leaf.weight > 0)
    if (
        not leaves
        or len({leaf.shard for leaf in tree}) < len(tree)
        or any(leaf.weight < 0 for leaf in tree)
    ):
        raise ValueError(
            "A tree needs distinct shard numbers, no negative weight and at least one positive"
        )
    df = docs.select(struct("*").alias("row"), col("doc_id").cast("long").alias("key"))
    for depth, level in enumerate(LEVELS):
        df = df.withColumn(
            level, _select_child(_get_child_weights(leaves, depth, 0), depth, seed)
        )
    return df


def _get_child_weights(
    leaves: Sequence[Shard], target_depth: int, depth: int
) -> Column:
    """Return the (node, weight) pairs at ``target_depth`` under the ancestors already selected for the row."""
    subtrees = {
        node: list(subtree)
        for node, subtree in groupby(leaves, lambda leaf: getattr(leaf, LEVELS[depth]))
    }
    if depth == target_depth:
        weights = {
            node: float(sum(leaf.weight for leaf in subtree))
            for node, subtree in subtrees.items()
        }
        pairs = ", ".join(
            f"struct({node} AS node, {weight!r}D AS weight)"
            for node, weight in weights.items()
        )
        return expr(f"array({pairs})")
    (node, subtree), *rest = subtrees.items()
    case_expr = when(
        col(LEVELS[depth]) == node, _get_child_weights(subtree, target_depth, depth + 1)
    )
    for node, subtree in rest:
        case_expr = case_expr.when(
            col(LEVELS[depth]) == node,
            _get_child_weights(subtree, target_depth, depth + 1),
        )
    return case_expr


def _select_child(children: Column, depth: int, seed: int) -> Column:
    def score_child(child: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(lit(seed), "key", lit(depth), child["node"]), 11
        )
        return struct(
            (log((bits + 1) / 2.0**53) / child["weight"]).alias("length"),
            child["node"].alias("node"),
        )

    return array_max(transform(children, score_child))["node"]
