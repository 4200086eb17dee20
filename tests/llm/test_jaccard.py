from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import jaccard_regions
from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ledgerloom.llm.voronoi import RegionJoin, Sets
from ledgerloom.llm.words import shingle_sequences
from tests.comparing import to_multiset
from tests.llm.texts import (
    replace_words,
    random_text,
    shingles_of,
    table,
    with_clashing_columns,
)


def brute_force_components(sets, threshold_percent=75):
    """Return each set's connected component (its smallest index) and link count in the Jaccard similarity graph."""
    component_ids, link_counts = list(range(len(sets))), [0] * len(sets)
    for (i, left_set), (j, right_set) in combinations(enumerate(sets), 2):
        if left_set & right_set and 100 * len(
            left_set & right_set
        ) >= threshold_percent * len(left_set | right_set):
            merged_ids = {component_ids[i], component_ids[j]}
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
    return component_ids, link_counts


def make_region(sets, weights=None):
    elements = np.array([element for element_set in sets for element in element_set])
    region = RegionJoin(
        Sets.of(elements, lengths_to_offsets(list(map(len, sets))), 75),
        np.zeros(len(sets), bool),
        weights,
    )
    region.run([[]] * len(sets))
    return region


@pytest.fixture(scope="module")
def tangled_texts():
    """Generate a long near-duplicate chain, a dense cluster with outliers, boilerplate-heavy texts and singletons."""
    rng = Random(0)
    chain_words = random_text("line", 260).split()
    base_text = random_text("base", 120)
    texts = [
        " ".join(chain_words[start : start + rng.randint(60, 70)])
        for start in range(0, 190, 2)
    ]
    texts += [
        replace_words(base_text, *rng.sample(range(120), rng.randint(0, 4)))
        for _ in range(60)
    ]
    texts += [
        f"{random_text('boilerplate', 70)} {random_text(seed, rng.randint(5, 25))}"
        for seed in range(25)
    ]
    texts += [random_text(seed, 50) for seed in range(100, 120)]
    return rng.sample(texts, len(texts))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé\0 \t\r\x0b\x1c\xa0", max_size=40), max_size=6)
)
def test_hashes_are_equal_iff_shingles_are_equal(texts):
    hashes, offsets = shingle_sequences(pa.array(texts, pa.string()), 3)
    shingles = [shingle for text in texts for shingle in shingles_of(text, 3)]
    assert np.diff(offsets).tolist() == [len(shingles_of(text, 3)) for text in texts]
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))


@pytest.mark.parametrize("seed", range(6))
def test_region_join_finds_each_link_exactly_once(seed):
    rng = Random(seed)
    starts = [rng.randrange(40 * (seed + 1) ** 2) for _ in range(250)]
    sets = [
        set(rng.sample(range(start, start + 40), rng.randint(33, 40)))
        for start in starts
    ]
    expected_components, expected_link_counts = brute_force_components(sets)
    assert (
        make_region(sets, np.ones(len(sets), np.int64)).links.tolist()
        == expected_link_counts
    )
    labels = make_region(sets).label.tolist()
    assert [labels.index(label) for label in labels] == expected_components


def test_large_near_duplicate_group_uses_one_pivot(monkeypatch):
    pivot_rows, original_measure = [], Sets.measure
    monkeypatch.setattr(
        Sets,
        "measure",
        lambda sets, row: pivot_rows.append(row) or original_measure(sets, row),
    )
    assert (
        len(
            set(make_region([{*range(30), 100 + index} for index in range(2000)]).label)
        )
        == len(pivot_rows)
        == 1
    )


@pytest.mark.parametrize(
    ("count_links", "region_shingles"), [(False, 1 << 20), (False, 6000), (True, 6000)]
)
def test_groups_equal_brute_force(
    spark, monkeypatch, tangled_texts, count_links, region_shingles
):
    call_counts = Counter()
    for name in ("_split", "_tiles"):
        step = getattr(jaccard_regions, name)
        monkeypatch.setattr(
            jaccard_regions,
            name,
            lambda *args, step=step: call_counts.update([step]) or step(*args),
        )
    join_settings = JoinSettings(
        count_links=count_links, region_shingles=region_shingles
    )
    rows = (
        near_duplicate_groups(table(spark, enumerate(tangled_texts)), join_settings)
        .orderBy("doc_id")
        .collect()
    )
    shingle_sets = [set(shingles_of(text)) for text in tangled_texts]
    expected = zip(
        range(len(shingle_sets)),
        map(len, shingle_sets),
        *brute_force_components(shingle_sets)[: 1 + count_links],
    )
    assert rows == list(expected)
    assert len(call_counts) == (2 if region_shingles == 6000 else 0)


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 120_000)
    rows = [
        (None, "a b", 1, None),
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "A  b", 1, 4),
        (4, "A  b", 1, 4),
        (5, "a\tB", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, "1 2 3 4 5 6 7", 3, 8),
        (9, "1 2 3 4 5 6 7 8", 4, 8),
        (10, "1 2 3 4 5 6", 2, 10),
        (11, long_text, 119_996, 11),
        (12, replace_words(long_text, 5, 70_000), 119_996, 11),
        (12, "another text", 1, 11),
    ]
    docs_df = with_clashing_columns(table(spark, rows), "component_id", "size", "rank")
    assert to_multiset(near_duplicate_groups(docs_df)) == Counter(
        (doc_id, *expected) for doc_id, _, *expected in rows
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == {
        row[:2]: 1 for row in rows if row[0] == row[3]
    }
    assert near_duplicate_groups(docs_df.limit(0)).count() == 0
