from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations, groupby, pairwise
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from ledgerloom.operators import components, similarity
from ledgerloom.operators.medians import exact_medians
from ledgerloom.operators.merging import delete_insert, keep_last, upsert
from ledgerloom.operators.ordering import (
    forward_fill,
    next_value,
    row_number,
    with_row_numbers,
    with_window_columns,
)
from tests.comparing import to_multiset


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("chunk_size", [10**6, 1, 7, 1000])
def test_window_columns_are_independent_of_chunk_size(
    spark, many_partitions, chunk_size
):
    rng = Random(1)
    rows = [
        (key, position, rng.choice([None] * 9 + [position]))
        for key in "abc"
        for position in rng.sample(range(-50, 99), 60)
    ]
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        last_non_null = None
        for row_num, (row, next_row) in enumerate(pairwise([*group, (None, None)]), 1):
            last_non_null = last_non_null if row[2] is None else row[2]
            expected.append((*row, row_num, last_non_null, next_row[1]))
    actual_df = with_window_columns(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        floor(col("place") / chunk_size),
        number=row_number(),
        known=forward_fill(col("value")),
        following=next_value(col("place")),
    )
    assert to_multiset(actual_df) == Counter(expected)


def test_row_numbers_are_consecutive_across_partitions_in_code_point_order(
    spark, many_partitions
):
    names = {
        "big": ["", "Z", "a", "Ё", "Я", "ﬁ", "😀", *map(str, range(900))],
        "small": ["b", "a"],
    }
    df = spark.createDataFrame(
        [(key, name) for key in names for name in names[key]], "key string, name string"
    )
    expected = {
        (key, name, row_num): 1
        for key in names
        for row_num, name in enumerate(sorted(names[key]), 1)
    }
    assert to_multiset(with_row_numbers(df, ["key"], ["name"], "number")) == expected


def test_upsert_keep_last_and_delete_insert_semantics(spark):
    target_df = spark.sql(
        "VALUES (1, 'old', 'then'), (2, 'old', NULL), (3, 'old', 'then') AS t(key, value, since)"
    )
    batch_df = spark.sql(
        "VALUES (1, NULL, 'now'), (2, 'new', 'now'), (4, 'new', 'now') AS t(key, value, since)"
    )
    expected = [
        (1, None, "then"),
        (2, "new", None),
        (3, "old", "then"),
        (4, "new", "now"),
    ]
    assert to_multiset(
        upsert(target_df, batch_df, ["key"], preserve=["since"])
    ) == Counter(expected)

    duplicates_df = spark.sql(
        "VALUES (1, 1, 'a'), (1, 2, NULL), (NULL, 1, 'b') AS t(key, seq, value)"
    )
    assert to_multiset(
        keep_last(duplicates_df, ["key"], ["seq"], rows=F.count("*"))
    ) == {(1, 2, None, 2): 1, (None, 1, "b", 1): 1}
    assert to_multiset(delete_insert(duplicates_df, duplicates_df, ["key"])) == {
        (1, 1, "a"): 1,
        (1, 2, None): 1,
        (None, 1, "b"): 2,
    }


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    rng = Random(2)
    nodes = [f"{i:04d}" for i in range(700)]
    edges = [
        *pairwise(nodes[:300]),
        *((node, nodes[450]) for node in nodes[300:500]),
        *((rng.choice(nodes[500:]), rng.choice(nodes[500:])) for _ in range(90)),
    ]
    labelled_df = components.with_components(
        spark.createDataFrame([(node,) for node in nodes], "name string"),
        "name",
        spark.createDataFrame(edges * 2, "one string, other string"),
    )
    assert dict(labelled_df.collect()) == {
        name: min(names)
        for names in connected_components(nodes, edges)
        for name in names
    }


def test_medians_are_exact(spark, many_partitions):
    rng = Random(3)
    groups = {
        "wide": [Decimal(rng.randrange(-(10**7), 10**7)) / 100 for _ in range(500)],
        "crowded": [Decimal(rng.randrange(99_998, 100_003)) / 100 for _ in range(201)],
        "pair": [Decimal("-0.01"), Decimal("9999999999.99")],
        "single": [Decimal(0)],
    }
    value_counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = exact_medians(
        spark.createDataFrame(
            value_counts, "key string, value decimal(12,2), copies long"
        ),
        "key",
    )
    assert to_multiset(medians_df) == {
        (key, len(values), median_low(values)): 1 for key, values in groups.items()
    }


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    def is_one_edit_apart(left, right):
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = Random(4)
    names = {"".join(rng.choices("abя", k=rng.randrange(6, 9))) for _ in range(400)} | {
        "z" * 900,
        "z" * 450 + "y" + "z" * 450,
    }
    edges = similarity.find_single_edit_edges(
        spark.createDataFrame([(name,) for name in names], "form string")
    ).collect()
    expected = connected_components(
        names, [pair for pair in combinations(names, 2) if is_one_edit_apart(*pair)]
    )
    assert connected_components(names, edges) == expected
    assert 20 < len(expected) < 380


@pytest.mark.parametrize("owners_per_tile", [3, 1024])
def test_overlapping_owners_match_brute_force(spark, monkeypatch, owners_per_tile):
    monkeypatch.setattr(similarity, "OWNERS_PER_TILE", owners_per_tile)
    rng = Random(5)
    days = [date(2024, 1, day) for day in range(1, 32)]
    days_by_owner = defaultdict(set, {f"copy {i}": set(days[:10]) for i in range(12)})
    for i in range(20):
        days_by_owner[f"other {i}"] = set(rng.sample(days[8:], 3))
    owner_days_df = spark.createDataFrame(
        [(owner, day) for owner in days_by_owner for day in days_by_owner[owner]],
        "owner string, day date",
    )
    overlaps = {
        pair: days_by_owner[pair[0]] & days_by_owner[pair[1]]
        for pair in combinations(sorted(days_by_owner), 2)
    }
    expected = {
        (
            a,
            b,
            len(items),
            min(items),
            max(items),
            len(days_by_owner[a]),
            len(days_by_owner[b]),
        ): 1
        for (a, b), items in overlaps.items()
        if items
    }
    assert (
        to_multiset(
            similarity.find_overlapping_owners(owner_days_df, "owner", ["day"], "day")
        )
        == expected
    )
