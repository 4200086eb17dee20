from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import pytest

from ledgerloom.llm.queries import shard_documents
from ledgerloom.llm.sharding import (
    Shard,
    assign_slots,
    build_uniform_tree,
    locate,
    write_shards,
)
from tests.comparing import to_multiset
from tests.llm.texts import runs_python, table, with_clashing_columns


def get_doc_locations(spark, tree):
    return {
        doc_id: tuple(location)
        for doc_id, *location in locate(
            spark.range(20_000).toDF("doc_id"), tree
        ).collect()
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_sample_documents_by_key(spark, sample_dir, sample_documents):
    sharded_df = shard_documents(spark, sample_dir)
    rows = sharded_df.collect()
    encoded = {row["doc_id"]: row["text"].encode() for row in sample_documents}
    assert sorted(row[:3] for row in rows) == [
        (key, len(text) + 16, crc32(text)) for key, text in encoded.items()
    ]
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)
    assert not runs_python(sharded_df)


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 3),
        Shard(0, 1, 2, 2),
        Shard(1, 0, 3, 4),
        Shard(1, 0, 4, 0),
    ]
    counts = Counter(shard for *_, shard in get_doc_locations(spark, tree).values())
    assert counts == pytest.approx({0: 2000, 1: 6000, 2: 4000, 3: 8000}, rel=0.07)


def test_rebalancing_moves_documents_only_to_subtrees_with_increased_weight(spark):
    tree = build_uniform_tree(24)
    before = get_doc_locations(spark, tree)
    after = get_doc_locations(spark, [replace(tree[0], weight=3), *tree[1:]])
    moves = [(before[key], after[key]) for key in before if before[key] != after[key]]
    assert 0 < len(moves) < 0.2 * len(before)
    for old, new in moves:
        level = next(level for level in range(3) if old[level] != new[level])
        assert new[: level + 1] == (0, 0, 0)[: level + 1]


def test_edge_case_rows_get_distinct_slots_and_are_written(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (1, "b"),
        (2, "long " * 400_000),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows), "shard", "SLOT", "draw", "_chunk", "number"
    )
    sharded_df = assign_slots(docs_df, build_uniform_tree(3), ties=["text"])
    assert to_multiset(sharded_df.select("doc_id", "text")) == Counter(rows)
    assert sharded_df.select("doc_id", "shard").distinct().count() == 3
    assert to_multiset(sharded_df.select("draw", "_chunk", "number")) == {
        ("own",) * 3: 6
    }
    assert_contiguous_slots(sharded_df.collect())
    assert to_multiset(
        assign_slots(docs_df.repartition(3), build_uniform_tree(3), ties=["text"])
    ) == to_multiset(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_contiguous_slots(spark.read.parquet(str(tmp_path / "shards")).collect())
    assert assign_slots(docs_df.limit(0), build_uniform_tree(3)).count() == 0


@pytest.mark.parametrize(
    "tree",
    [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0), Shard(1, 1, 0)], [Shard(0, 0, 0, -1)]],
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        locate(table(spark, []), tree)
