from math import inf, nan

import numpy as np
import pytest

from ledgerloom.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from ledgerloom.llm.search import quantize_embeddings, find_top_k_matches
from tests.llm.texts import with_clashing_columns


def brute_force_top_k(query_ids, points, k):
    scores = points @ points.T
    return [
        (query_id, rank, match_id, scores[query_id, match_id])
        for query_id in query_ids
        for rank, match_id in enumerate(
            [i for i in np.argsort(-scores[query_id], kind="stable") if i != query_id][
                :k
            ],
            1,
        )
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(0).integers(-20, 20, (400, 2))
    tree = CoverTree(np.arange(400), points)
    assert sorted(tree.centre[tree.children == 0]) == list(range(400))
    for node in np.flatnonzero(tree.radius):
        children = tree.first_child[node] + np.arange(tree.children[node])
        centres = points[tree.centre[children]]
        node_points = points[tree.order[tree.begin[node] : tree.end[node]]]
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert tree.centre[children[0]] == tree.centre[node]
        assert np.linalg.norm(node_points - centres[0], axis=1).max() == pytest.approx(
            tree.radius[node]
        )
        assert (
            tree.radius[children].max()
            <= tree.radius[node] / BASE
            < centre_distances.min()
        )


def test_search_prunes_most_pairs_and_stays_exact_on_clustered_data():
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (30, 16))[
        rng.integers(0, 30, 3000)
    ] + rng.integers(-9, 9, (3000, 16))
    ids = np.arange(3000)
    search = DualTreeSearch(CoverTree(ids[::5], points[::5]), CoverTree(ids, points), 5)
    expected = [
        (query_id, match_id, score)
        for query_id, _, match_id, score in brute_force_top_k(ids[::5], points, 5)
    ]
    assert list(zip(*search.run())) == expected
    assert search.scored_pairs < 0.2 * 600 * 3000


def test_top_k_handles_ties_and_duplicates_across_blocks(spark):
    points = np.random.default_rng(2).integers(-2, 3, (300, 3))
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "vec_id long, vector array<long>"
    )
    matches_df = find_top_k_matches(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, k=7, block_rows=40
    )
    assert sorted(matches_df.collect()) == brute_force_top_k(
        range(0, 300, 4), points, 7
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [None, 1.0]),
        (12, [nan, 1.0]),
        (13, [inf, 1.0]),
        (14, [1e30]),
        (None, [1.0, 1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (2, [0.5]),
        (2, [0.75]),
        (3, []),
    ]
    embeddings_df = spark.createDataFrame(
        invalid_rows + valid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = quantize_embeddings(with_clashing_columns(embeddings_df, "vector"))
    matches_df = find_top_k_matches(vectors_df.filter("vec_id % 10 = 0"), vectors_df)
    assert sorted(matches_df.collect()) == [
        (0, 1, 2, 1024 * 512),
        (0, 2, 1, 1024 * 512 - 1024),
        (0, 3, 3, 0),
    ]
    assert (
        find_top_k_matches(vectors_df, vectors_df.limit(0)).count()
        == find_top_k_matches(vectors_df.limit(0), vectors_df).count()
        == 0
    )
