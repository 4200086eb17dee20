"""Distributed Jaccard similarity self-join on shingle sets.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. The initial
regions therefore come from an inverted index: for each of its rarest shingles, a set is assigned to
the region of that shingle's representative set. Regions too large for one task are recursively
partitioned around pivots (see ``voronoi``), in slices, until they fit; each task then continues
partitioning locally. Dense regions that pivots cannot split are tiled instead, skipping pairs in
which both sets already match the region's pivot.

The ``sets`` table has a unique ``member`` key, a representative ``doc_id``, the number of ``copies``,
the set's ``size`` and its ``shingles``. Membership tables do not carry shingles.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import Batches, flatten_lists, iter_groups, columns_to_numpy
from ledgerloom.llm.frames import store
from ledgerloom.llm.voronoi import (
    MAX_PIVOTS,
    MAX_SHARE,
    RegionJoin,
    Sets,
    choose_pivots,
    iter_regions,
)
from ledgerloom.llm.words import SHINGLE_WORDS
from ledgerloom.operators.skew import lookup, spread

# Each set counts as at least this many shingles, which bounds the number of sets per task.
_MIN_LOAD = 512
_MEMBER_COLUMNS = ["region", "member", "tags", "settled"]


@dataclass(frozen=True)
class JoinSettings:
    """Join settings: ``percent`` is the Jaccard threshold, ``region_shingles`` the approximate region size limit.

    ``count_links`` compares every candidate pair, which is quadratic in the size of a near-duplicate cluster.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    count_links: bool = False
    region_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def overlap(self, size: str) -> Column:
        """Return the minimum number of shingles a set of this size must share with any matching set."""
        return expr(f"(CAST({size} AS LONG) * {self.percent} + 99) div 100")


def join_sets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return edges with a ``member``, its ``doc_id``, a connected ``partner`` id and a partial ``links`` count.

    The edges preserve the similarity graph's connected components without listing every matching pair.
    """
    members = _assign_initial_regions(sets, settings)
    ready_dfs, edge_dfs = [], []
    for level in count():
        members = _with_region_load(members)
        fits_task = col("region_load") <= settings.region_shingles
        is_dense = coalesce(
            col("region_load") > MAX_SHARE * col("parent_load"), lit(False)
        )
        ready_dfs.append(members.filter(fits_task).select(*_MEMBER_COLUMNS))
        num_to_tile, num_to_split = (
            members.filter(~fits_task)
            .agg(count_if(is_dense), count_if(~is_dense))
            .first()
        )
        if num_to_tile:
            ready_dfs.append(_tiles(members.filter(~fits_task & is_dense), settings))
        if not num_to_split:
            break
        members = store(
            _split(members.filter(~fits_task & ~is_dense), sets, settings, level),
            "split_regions",
        )
        edge_dfs.append(
            members.filter("settled").select(
                "member", "doc_id", "partner", lit(0).alias("links")
            )
        )
    joined = _join_regions(reduce(DataFrame.unionByName, ready_dfs), sets, settings)
    return store(reduce(DataFrame.unionByName, edge_dfs, joined), "region_links")


def _assign_initial_regions(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign sets to their initial regions by prefix filtering.

    Matching sets share at least ``overlap`` shingles, so they still share one after dropping their
    ``overlap - 1`` most frequent.
    """
    postings = sets.select("member", "size", explode("shingles").alias("shingle"))
    shared = lookup(
        postings,
        postings.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    frequency_rank = row_number().over(
        Window.partitionBy("member").orderBy(desc("count"), "shingle")
    )
    rare = shared.withColumn("commonness", frequency_rank).filter(
        col("commonness") >= settings.overlap("size")
    )
    rare = store(rare.select("member", "size", "shingle"), "rare_shingles")
    shingle_regions = rare.groupBy("shingle").agg(
        F.min("member").alias("region"), F.count("*").alias("holders")
    )
    assigned = lookup(rare, shingle_regions.filter("holders > 1"), "shingle", "inner")
    member_regions = assigned.groupBy("member", "size").agg(
        array_sort(collect_set("region")).alias("regions")
    )
    return member_regions.select(
        "*", posexplode("regions").alias("earlier", "region")
    ).select(
        "region",
        "member",
        F.slice("regions", 1, "earlier").alias("tags"),
        lit(False).alias("settled"),
        greatest("size", lit(_MIN_LOAD)).cast("long").alias("load"),
        lit(None).cast("long").alias("parent_load"),
    )


def _with_region_load(members: DataFrame) -> DataFrame:
    """Add each region's total load and drop regions with no pairs left to compare."""
    members = members.select(*_MEMBER_COLUMNS, "load", "parent_load")
    first_tag = get("tags", 0)
    all_share_tag = (F.count(first_tag) == F.count("*")) & (
        F.min(first_tag) == F.max(first_tag)
    )
    is_finished = (F.count("*") < 2) | all_share_tag | bool_and("settled")
    loads = members.groupBy("region").agg(
        F.sum("load").alias("region_load"), is_finished.alias("finished")
    )
    return store(
        lookup(
            members, loads.filter("NOT finished").drop("finished"), "region", "inner"
        ),
        "regions",
    )


def _split(
    members: DataFrame, sets: DataFrame, settings: JoinSettings, level: int
) -> DataFrame:
    """Partition each region into Voronoi subregions, replicating its candidate pivots to every slice."""
    num_slices = ceil(col("region_load") / settings.region_shingles)
    rank = row_number().over(
        Window.partitionBy("region").orderBy(xxhash64("region", "member"))
    )
    candidates = members.withColumn("rank", rank).filter(col("rank") <= 2 * MAX_PIVOTS)
    sliced = members.withColumns(
        {"rank": lit(0), "slice": pmod(xxhash64("member"), num_slices)}
    )
    sliced = sliced.unionByName(
        candidates.withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
    )
    passthrough = ["region", "member", "doc_id", "tags", "load", "region_load"]
    percent = settings.percent

    def assign_subregions(batches: Batches) -> Batches:
        for rows in iter_groups(batches, "region", "slice"):
            doc_id, rank = columns_to_numpy(rows, "doc_id", "rank")
            shingle_sets = Sets.of(*flatten_lists(rows["shingles"]), percent)
            pivots = choose_pivots(shingle_sets, np.flatnonzero(rank))
            for part, (indices, is_replica) in enumerate(
                iter_regions(pivots, shingle_sets.reach, np.flatnonzero(rank == 0))
            ):
                pivot = pivots[min(part, len(pivots) - 1)]
                partner = pa.array(
                    np.full(len(indices), doc_id[pivot.row]),
                    mask=~pivot.linked[indices],
                )
                columns = [
                    *rows.select(passthrough).take(indices).columns,
                    np.full(len(indices), part),
                    is_replica,
                    partner,
                ]
                yield pa.record_batch(
                    columns, [*passthrough, "part", "guest", "partner"]
                )

    schema = "region long, member long, doc_id long, tags array<long>, load long, region_load long"
    partitioned = spread(lookup(sliced, sets, "member", "inner"), "region", "slice")
    partitioned = partitioned.sortWithinPartitions("region", "slice", "rank")
    return partitioned.mapInArrow(
        assign_subregions, f"{schema}, part long, guest boolean, partner long"
    ).withColumns(
        {
            "region": xxhash64("region", "part"),
            "tags": _append_tag_if(col("guest"), lit(-1 - level)),
            "settled": col("partner").isNotNull() & (not settings.count_links),
            "parent_load": col("region_load"),
        }
    )


def _tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Split each region into blocks, unsettled first, and pair each unsettled block with itself and all later ones."""
    block_load = settings.region_shingles / 2
    blocks = members.groupBy("region").agg(
        expr(f"ceil(sum(if(settled, 0, load)) / {block_load}D) AS open_blocks"),
        expr(f"ceil(sum(if(settled, load, 0)) / {block_load}D) AS settled_blocks"),
    )
    block_expr = "if(settled, open_blocks + pmod(hash(member), settled_blocks), pmod(hash(member), open_blocks))"
    other_expr = (
        "explode(sequence(0, open_blocks + if(settled, 0, settled_blocks) - 1))"
    )
    paired = lookup(members, blocks, "region", "inner").selectExpr(
        "*", f"{block_expr} AS block", f"{other_expr} AS other"
    )
    return paired.select(
        xxhash64("region", least("block", "other"), greatest("block", "other")).alias(
            "region"
        ),
        "member",
        _append_tag_if(col("block") != col("other"), xxhash64("region", "block")).alias(
            "tags"
        ),
        "settled",
    )


def _append_tag_if(condition: Column, tag: Column) -> Column:
    return when(condition, array_append("tags", tag.cast("long"))).otherwise(
        col("tags")
    )


def _join_regions(
    members: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    percent = settings.percent
    count_links = settings.count_links

    def join_partition(batches: Batches) -> Batches:
        for rows in iter_groups(batches, "region"):
            doc_id, copies, settled = columns_to_numpy(
                rows, "doc_id", "copies", "settled"
            )
            shingle_sets = Sets.of(*flatten_lists(rows["shingles"]), percent)
            region_join = RegionJoin(
                shingle_sets, settled, copies if count_links else None
            )
            region_join.run(rows["tags"].to_pylist())
            _, first_rows, component = np.unique(
                region_join.label, return_index=True, return_inverse=True
            )
            columns = [
                rows["member"],
                doc_id,
                doc_id[first_rows][component],
                region_join.links,
            ]
            yield pa.record_batch(columns, ["member", "doc_id", "partner", "links"])

    partitioned = spread(
        lookup(members, sets, "member", "inner"), "region"
    ).sortWithinPartitions("region", "doc_id")
    return partitioned.mapInArrow(
        join_partition, "member long, doc_id long, partner long, links long"
    )
