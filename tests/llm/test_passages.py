from collections import Counter, defaultdict
from functools import reduce
from operator import xor
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import alignments, frames, passage_circles, passage_teams, passages
from ledgerloom.llm.alignments import (
    align_pairs,
    find_candidate_sources,
    select_probe_tokens,
    find_similar_spans,
    compute_required_overlap,
)
from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.compact_windows import build_compact_windows, find_interval_overlaps
from ledgerloom.llm.passage_pairs import VERIFIED_SCHEMA, PassageSettings
from ledgerloom.llm.passage_sources import with_remaining_passages
from ledgerloom.llm.passages import remove_passages, repeated_passages
from tests.comparing import to_multiset
from tests.llm.texts import (
    replace_words,
    random_text,
    shingles_of,
    table,
    with_clashing_columns,
)


def words_in_similar_windows(texts):
    """Find by brute force the words of 50-word windows 75% similar to an earlier one containing both end shingles."""
    shingles = list(map(shingles_of, texts))
    shingle_counts = Counter(
        shingle for doc_shingles in shingles for shingle in doc_shingles
    )
    shingle_ids = {
        shingle: index
        for index, shingle in enumerate(
            (s for s in shingle_counts if shingle_counts[s] > 1), 1
        )
    }
    positions = np.array(
        [
            (doc_id, start)
            for doc_id, doc_shingles in enumerate(shingles)
            for start in range(len(doc_shingles) - 45)
        ]
    )
    windows = np.array(
        [
            [shingle_ids.get(s, 0) for s in shingles[doc_id][start:][:46]]
            for doc_id, start in positions
        ]
    )
    membership = np.zeros((len(positions), len(shingle_ids) + 1), np.uint8)
    np.put_along_axis(membership, windows, windows > 0, axis=1)
    covered = set()
    for (doc_id, start), window in zip(positions, windows):
        overlap = (
            membership[: np.searchsorted(positions[:, 0], doc_id), window]
            if window[0] and window[-1]
            else membership[:0]
        )
        if np.any(
            (7 * overlap.sum(axis=1) >= 3 * 92)
            & (overlap[:, 0] > 0)
            & (overlap[:, -1] > 0)
        ):
            covered.update((doc_id, pos) for pos in range(start, start + 50))
    return covered


def words_in_passages_of_any_length(text, source):
    """Find the words of similar passages by brute force over all span pairs. Neither text may repeat a shingle."""
    text_shingles = shingles_of(text)
    source_shingles = shingles_of(source)
    prefix_sums = np.pad(
        np.array([[a == b for b in source_shingles] for a in text_shingles])
        .cumsum(0)
        .cumsum(1),
        ((1, 0), (1, 0)),
    )
    lengths = (
        np.arange(len(source_shingles) + 1)
        - np.arange(len(source_shingles) + 1)[:, None]
    )
    matches = {
        pos: source_shingles.index(s)
        for pos, s in enumerate(text_shingles)
        if s in source_shingles
    }
    covered = set()
    for first, last in (
        (first, last) for first in matches for last in matches if last - first >= 45
    ):
        low, high = sorted((matches[first], matches[last]))
        overlap = prefix_sums[last + 1] - prefix_sums[first]
        if (7 * (overlap - overlap[:, None]) >= 3 * (last + 1 - first + lengths))[
            : low + 1, high + 1 :
        ].any():
            covered.update(range(first, last + 5))
    return covered


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_each_long_span_is_in_exactly_one_window_with_its_min_hash(texts, min_length):
    hashes = np.array([value << 32 for text in texts for value in text], np.uint64)
    offsets = lengths_to_offsets(list(map(len, texts)))
    span_counts = Counter(
        (first, stop, hashes[centre])
        for left, centre, right in zip(
            *build_compact_windows(hashes, offsets, min_length)
        )
        for first in range(left, centre + 1)
        for stop in range(max(centre + 1, first + min_length), right + 1)
    )
    assert span_counts == {
        (first, stop, hashes[first:stop].min()): 1
        for begin, end in zip(offsets, offsets[1:])
        for first in range(begin, end)
        for stop in range(first + min_length, end + 1)
    }


def test_repeated_token_yields_few_windows_covering_every_start():
    first, last = build_compact_windows(
        np.zeros(50_000, np.uint64), np.array([0, 50_000]), 46
    ).starts(46)
    assert len(first) < 2500
    assert sorted(
        start for low, high in zip(first, last) for start in range(low, high + 1)
    ) == list(range(49_955))


def test_interval_overlaps_require_minimum_depth():
    first, last = np.array([(0, 5), (3, 9), (9, 12), (13, 20), (30, 40), (35, 36)]).T
    assert np.array(find_interval_overlaps(first, last, 2, 1)).T.tolist() == [
        [3, 5],
        [9, 9],
        [35, 36],
    ]
    assert np.array(find_interval_overlaps(first, last, 2, 4)).T.tolist() == [
        [3, 9],
        [35, 36],
    ]
    assert not len(find_interval_overlaps(first, last, 3, 1)[0])


def test_recall_against_brute_force_and_exact_similarities(spark, monkeypatch):
    monkeypatch.setattr(passages, "WINDOWS_PER_LANE", 10)
    rng, texts, injected = Random(0), [], set()
    for doc_id in range(120):
        words = random_text(f"passage {rng.choice([0, 0, 0, *range(12)])}", 130).split()
        excerpt = " ".join(words[rng.randrange(40) : rng.randrange(70, 131)])
        excerpt = replace_words(
            excerpt,
            *rng.sample(range(130), rng.choice([0, 0, 1, 2])),
            mark=f"edit{doc_id}x",
        )
        texts.append(
            f"{random_text(f'before {doc_id}', 30)} {excerpt} {random_text(f'after {doc_id}', 30)}"
        )
        injected.update((doc_id, 30 + offset) for offset in range(len(excerpt.split())))

    actual = set()
    for row in repeated_passages(
        table(spark, enumerate(texts)).repartition(4)
    ).collect():
        doc_shingles = set(
            shingles_of(texts[row.doc_id])[row.first_word :][: row.n_words - 4]
        )
        source_shingles = set(
            shingles_of(texts[row.source_id])[row.source_first_word :][
                : row.source_n_words - 4
            ]
        )
        assert row.source_id < row.doc_id and row.n_words >= 50
        assert (
            row.similarity
            == len(doc_shingles & source_shingles) / len(doc_shingles | source_shingles)
            >= 0.75
        )
        actual.update(
            (row.doc_id, row.first_word + offset) for offset in range(row.n_words)
        )
    expected = words_in_similar_windows(texts)
    assert actual <= injected
    assert len(actual & expected) >= 0.97 * len(expected), len(actual & expected) / len(
        expected
    )


def test_alignment_coverage_matches_brute_force_with_repeated_tokens():
    def enumerate_spans(text, min_size):
        return [
            (a, b, set(text[a:b]))
            for a in range(len(text))
            for b in range(a + min_size, len(text) + 1)
        ]

    rng = Random(0)
    for _ in range(1500):
        vocab_size, min_length, threshold_pct = map(
            rng.choice, ([3, 8, 99], [2, 4, 7], [50, 75, 90])
        )
        source = rng.choices(range(vocab_size), k=rng.randint(1, 18))
        tokens = source[:]
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(tokens))
            tokens[pos : pos + rng.randrange(3)] = rng.choices(
                range(vocab_size + 3), k=rng.randrange(4)
            )
        source_spans, expected, actual = (
            enumerate_spans(source, min_length * threshold_pct // 100),
            set(),
            set(),
        )
        for first, stop, token_set in enumerate_spans(tokens, min_length):
            end_tokens = {tokens[first], tokens[stop - 1]}
            if any(
                end_tokens <= s
                and 100 * len(token_set & s) >= threshold_pct * len(token_set | s)
                for *_, s in source_spans
            ):
                expected.update(range(first, stop))
        target_mask = np.array([rng.random() for _ in tokens]) < rng.choice([0.2, 1, 1])
        for span in find_similar_spans(
            np.uint64(tokens), np.uint64(source), target_mask, min_length, threshold_pct
        ):
            token_set, source_set = set(tokens[span.first :][: span.length]), set(
                source[span.source_first :][: span.source_length]
            )
            assert (
                span.length >= min_length
                and span.similarity
                == len(token_set & source_set) / len(token_set | source_set)
                >= threshold_pct / 100
            )
            actual.update(range(span.first, span.first + span.length))
        assert (
            expected.intersection(np.flatnonzero(target_mask)) <= actual <= expected
        ), (tokens, source, min_length, threshold_pct)


def test_recall_against_brute_force_over_all_lengths(spark):
    # Synthetic data: copies with edits so close together that no 50-word window around them meets the threshold.
    rng, pairs = Random(1), []
    for length, positions in [(100, (49, 50, 51)), (80, (35, 45))]:
        pairs.append(
            (
                random_text(length, length),
                replace_words(random_text(length, length), *positions),
            )
        )
    words = random_text(90, 90).split()
    pairs.append(
        (" ".join(words), " ".join([*words[:45], "one", "two", "three", *words[45:]]))
    )
    pairs.append(
        (
            random_text("late", 100),
            f"{random_text('early', 1000)} {replace_words(random_text('late', 100), 49, 50, 51)}",
        )
    )
    for seed in range(30):
        words = random_text(f"original {seed}", rng.randrange(60, 160)).split()
        source = " ".join([random_text(f"opening {seed}", 10), *words])
        for edit in range(rng.randint(1, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(6)] = random_text(
                f"edit {seed} {edit}", rng.randrange(6)
            ).split()
        pairs.append(
            (
                source,
                " ".join(
                    [
                        random_text(f"before {seed}", 30),
                        *words,
                        random_text(f"after {seed}", 30),
                    ]
                ),
            )
        )

    actual = [set() for _ in pairs]
    for row in repeated_passages(
        table(spark, enumerate(text for pair in pairs for text in pair))
    ).collect():
        assert row.source_id == row.doc_id - 1 and row.doc_id % 2
        actual[row.doc_id // 2].update(
            range(row.first_word, row.first_word + row.n_words)
        )
    expected = [words_in_passages_of_any_length(text, source) for source, text in pairs]
    assert all(
        actual_words <= expected_words
        for actual_words, expected_words in zip(actual, expected)
    )
    assert sum(map(len, actual)) == sum(map(len, expected))
    assert list(map(len, actual[:4])) == [100, 80, 93, 100]


def test_finds_source_among_many_partial_copies(spark):
    words = random_text("passage", 55).split()
    excerpts = [
        words if doc_id in (13, 38) else words[:42] if doc_id % 2 else words[13:]
        for doc_id in range(40)
    ]
    texts = [
        " ".join([random_text(seed, 60), *excerpt, random_text(f"after {seed}", 60)])
        for seed, excerpt in enumerate(excerpts)
    ]
    matches_df = repeated_passages(table(spark, enumerate(texts)))
    assert to_multiset(
        matches_df, ["doc_id", "first_word", "n_words", "source_id", "similarity"]
    ) == {(38, 60, 55, 13, 1): 1}


def test_removed_passage_can_still_be_a_source(spark):
    # Synthetic data: the last document in each group is similar only to a much earlier edited copy.
    texts = []
    for group in range(6):
        original = random_text(f"group {group}", 60)
        texts += (
            [original] * 10
            + [replace_words(original, 25)]
            + [original] * 10
            + [replace_words(original, 25, 35)]
        )
    removed = to_multiset(
        remove_passages(table(spark, enumerate(texts))), ["doc_id", "n_removed"]
    )
    assert removed == {
        (doc_id, 60 if doc_id % 22 else 0): 1 for doc_id in range(len(texts))
    }


def test_partially_removed_span_is_still_searched(spark):
    words = random_text("passage", 61).split()
    texts = [
        " ".join(words if doc_id in (10, 21) else words[:60]) for doc_id in range(22)
    ]
    removed = to_multiset(
        remove_passages(table(spark, enumerate(texts))), ["doc_id", "n_removed"]
    )
    assert removed == {
        (doc_id, {0: 0, 21: 61}.get(doc_id, 60)): 1 for doc_id in range(22)
    }


def test_repeated_common_tokens_yield_no_probe_tokens():
    tokens = np.array([1] * 100 + [2, 3, 4, 5] + [6] * 100)
    is_common = np.isin(tokens, [1, 6])
    assert not len(select_probe_tokens(tokens, 1000 * is_common, ~is_common, 46, 75))


def test_pruning_bounds_have_no_false_negatives():
    rng, n_pruned = Random(2), 0
    for _ in range(3000):
        vocab_size, min_length, threshold_pct = map(
            rng.choice, ([3, 8, 999], [2, 4, 7], [50, 75, 90])
        )
        source = rng.choices(range(vocab_size), k=rng.randint(7, 24))
        tokens = np.array(
            [
                token if rng.random() < 0.8 else rng.randrange(vocab_size + 3)
                for token in source
            ]
        )
        source_positions = np.array(
            [[source.index(token) if token in source else -1 for token in tokens]]
        )
        criteria = (
            np.array([rng.random() < 0.2 for _ in tokens]),
            min_length,
            threshold_pct,
        )
        candidates = find_candidate_sources(
            tokens,
            source_positions,
            np.array([len(set(source)) < len(source)]),
            *criteria,
        )
        n_pruned += not len(candidates)
        if any(
            criteria[0][span.first :][: span.length].any()
            for span in find_similar_spans(tokens, np.array(source), *criteria)
        ):
            frequencies = (source_positions[0] >= 0) * (1 + tokens % 9)
            overlap_tokens, min_overlap = compute_required_overlap(
                tokens, frequencies, *criteria
            )
            assert (
                len(candidates)
                and len(select_probe_tokens(tokens, frequencies, *criteria))
                and len(overlap_tokens) >= min_overlap
            )
    assert n_pruned > 300


def test_heavily_edited_copies_are_searched_exhaustively_without_a_row_per_pair(
    spark, monkeypatch
):
    # Synthetic data: copies with so many edits that most retain words that match no source.
    rng = Random(3)
    original = random_text("loose", 100)
    shuffle_counts = []
    texts = [
        replace_words(original, *rng.sample(range(100), 3), mark=f"edit{doc_id}x")
        for doc_id in range(160)
    ]
    original_spread = passage_teams.spread
    monkeypatch.setattr(passage_teams, "WORDS_PER_SIDE", 6000)
    monkeypatch.setattr(
        passage_teams,
        "spread",
        lambda df, key: shuffle_counts.append(df.count()) or original_spread(df, key),
    )
    removed = to_multiset(
        remove_passages(table(spark, enumerate(texts))), ["doc_id", "n_removed"]
    )

    tokens = [np.array(list(map(hash, shingles_of(text)))) for text in texts]
    expected = {}
    for doc_id, doc_tokens in enumerate(tokens):
        spans = (
            span
            for source in tokens[:doc_id]
            for span in find_similar_spans(
                doc_tokens, source, np.ones(96, bool), 46, 75
            )
        )
        expected[
            doc_id,
            len(
                {
                    pos
                    for span in spans
                    for pos in range(span.first, span.first + span.length + 4)
                }
            ),
        ] = 1
    assert removed == expected
    assert 0 < sum(shuffle_counts) < 20 * len(texts)


def test_batch_alignment_coverage_matches_per_pair_alignment():
    rng = Random(4)
    for min_length, threshold_pct in [(2, 50), (4, 75), (7, 75), (7, 90)]:
        pairs = []
        for _ in range(400):
            vocab_size = rng.choice([3, 30, 9999])
            source = rng.choices(range(vocab_size), k=rng.randint(1, 30))
            tokens = source[:]
            for _ in range(rng.randrange(6)):
                pos = rng.randint(0, len(tokens))
                tokens[pos : pos + rng.randrange(4)] = rng.choices(
                    range(vocab_size), k=rng.randrange(4)
                )
            pairs.append((np.uint64(tokens), np.uint64(source)))
        batch_arrays = [
            array
            for side in zip(*pairs)
            for array in (
                np.concatenate(side),
                lengths_to_offsets(list(map(len, side))),
            )
        ]
        actual = set()
        for *int_fields, similarity in align_pairs(
            *batch_arrays, min_length, threshold_pct
        ):
            pair_index, first, length, source_first, source_length = map(
                int, int_fields
            )
            token_set = set(pairs[pair_index][0][first:][:length])
            source_set = set(pairs[pair_index][1][source_first:][:source_length])
            assert (
                length >= min_length
                and similarity
                == len(token_set & source_set) / len(token_set | source_set)
                >= threshold_pct / 100
            )
            actual.update((pair_index, pos) for pos in range(first, first + length))
        assert actual == {
            (pair_index, pos)
            for pair_index, (tokens, source) in enumerate(pairs)
            for span in find_similar_spans(
                tokens, source, np.ones(len(tokens), bool), min_length, threshold_pct
            )
            for pos in range(span.first, span.first + span.length)
        }


def test_one_repeated_token_in_long_copy_does_not_trigger_exhaustive_boundary_search(
    monkeypatch,
):
    source = np.arange(4000, dtype=np.uint64)
    calls = []
    original_sources = alignments._sources
    source[2010] = source[2000]
    tokens = source.copy()
    for pos in Random(5).sample(range(3995), 130):
        tokens[pos : pos + 5] += 4000
    monkeypatch.setattr(
        alignments,
        "_sources",
        lambda *args: calls.append(args) or original_sources(*args),
    )
    assert (
        sum(
            span.length
            for span in find_similar_spans(tokens, source, np.ones(4000, bool), 46, 75)
        )
        > 2000
    )
    assert len(calls) < 5


def test_materializes_only_frequent_signatures_and_shingles(spark, monkeypatch):
    texts = [
        text
        for seed in range(5)
        for text in (
            random_text(seed, 4000),
            replace_words(random_text(seed, 4000), 2000),
        )
    ]
    row_counts = []
    original_materialize = frames.materialize

    def materialize_and_count(df, purpose):
        materialized_df = original_materialize(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(frames, "materialize", materialize_and_count)
    removed = to_multiset(
        remove_passages(table(spark, enumerate(texts))), ["doc_id", "n_removed"]
    )
    assert removed == {(doc_id, 4000 * (doc_id % 2)): 1 for doc_id in range(10)}
    assert 0 < max(row_counts) < 1000


def test_shingle_frequent_in_only_one_partition_is_counted_globally(spark):
    rows = [
        (run, run, 8, f"word{run} {random_text('common', 7)}".encode())
        for run in range(101)
    ]
    schema = "run long, doc_id long, n_words int, passage binary"
    small_df, large_df = (
        spark.createDataFrame(partition, schema).coalesce(1)
        for partition in (rows[:1], rows[1:])
    )
    memberships_df = passage_circles.holdings_of(small_df.union(large_df), 5)
    assert to_multiset(memberships_df.selectExpr("run", "inline(held)")) == {
        (run, 100, 101): 1 for run in range(101)
    }
    assert to_multiset(memberships_df.selectExpr("run", "inline(seen)")) == {
        (run, 1, 3, 100, 101): 1 for run in range(1, 101)
    }


@pytest.mark.parametrize("tasks", [1, 16])
def test_groups_near_duplicate_shingles_without_a_row_per_posting(
    spark, monkeypatch, tasks
):
    # Synthetic data: near duplicates. With 16 tasks, their shingles are frequent only after global aggregation.
    texts = [
        replace_words(random_text("common", 100), run % 100, mark=f"edit{run}x")
        for run in range(400)
    ]
    rows = [(run, run, 100, text.encode()) for run, text in enumerate(texts)]
    runs_df = spark.createDataFrame(
        rows, "run long, doc_id long, n_words int, passage binary"
    )
    join_counts = []
    original_lookup = passage_circles.lookup
    monkeypatch.setattr(passage_circles, "HOLDERS_PER_GROUP", 100)
    monkeypatch.setattr(
        passage_circles,
        "lookup",
        lambda *args: join_counts.append(args[0].count()) or original_lookup(*args),
    )
    memberships = passage_circles.holdings_of(
        runs_df.coalesce(1).repartition(tasks), 5
    ).collect()

    postings = defaultdict(list)
    for run, text in enumerate(texts):
        for shingle in shingles_of(text):
            postings[shingle].append(run)
    groups = {
        shingle: (reduce(xor, run_ids), len(run_ids))
        for shingle, run_ids in postings.items()
        if len(run_ids) > 1
    }
    assert sorted(row.run for row in memberships) == list(range(len(texts)))
    for run, run_groups, seen_spans in memberships:
        shingles = shingles_of(texts[run])
        assert sorted(run_groups) == sorted(
            {groups[s] for s in shingles if s in groups}
        )
        positions = [
            (span.place + offset, span.circle, span.holders)
            for span in seen_spans
            for offset in range(span.length)
        ]
        assert positions == [
            (pos, *groups[s]) for pos, s in enumerate(shingles) if postings[s][0] < run
        ]
    assert 0 < sum(join_counts) < 3 * len(texts)


def test_links_many_duplicates_without_a_row_per_window(spark, monkeypatch):
    docs_df = table(spark, enumerate([random_text("common", 200)] * 400)).coalesce(1)
    join_counts, original_lookup = [], passages.lookup
    monkeypatch.setattr(passages, "WINDOWS_PER_LANE", 100)
    monkeypatch.setattr(
        passages,
        "lookup",
        lambda *args: join_counts.append(args[0].count()) or original_lookup(*args),
    )
    first_doc_matches = to_multiset(
        repeated_passages(docs_df).filter("source_id = 0").distinct(),
        ["doc_id", "first_word", "n_words"],
    )
    assert first_doc_matches == {(doc_id, 0, 200): 1 for doc_id in range(1, 400)}
    assert 0 < sum(join_counts) < 3 * 400


def test_passage_repeated_within_run_is_searched_after_first_copy_is_removed(spark):
    passage = random_text("passage", 60)
    rows = [
        (0, 0, 0, 60, passage.encode()),
        (1, 0, 0, 120, f"{passage} {passage}".encode()),
    ]
    runs_df = spark.createDataFrame(
        rows, "doc_id long, variant int, first_word int, n_words int, passage binary"
    )
    matches = spark.createDataFrame([(1, 0, 0, 60, 0, 0, 0, 60, 1.0)], VERIFIED_SCHEMA)
    matches = with_remaining_passages(
        matches.coalesce(1), runs_df.coalesce(1), PassageSettings()
    ).collect()
    assert {
        row.first_word + offset for row in matches for offset in range(row.n_words)
    } == set(range(120))


def test_remove_passages_handles_edge_case_rows(spark):
    passage = random_text("passage", 50)
    long_text = random_text("long", 100_000)
    short_text = " ".join(passage.split()[:49])
    rows = [
        (None, passage, 0, 0, passage),
        (0, None, 0, 0, ""),
        (1, " ", 0, 0, " "),
        (2, f"First {passage}", 0, 0, f"First {passage}"),
        (2, f"First {passage}", 0, 0, f"First {passage}"),
        (3, f"\tÉ {passage}\n and {passage.replace('a', 'A')} end", 101, 1, "\tÉ end"),
        (3, short_text, 0, 0, short_text),
        (4, long_text, 0, 0, long_text),
        (5, replace_words(long_text, 500, 80_000), 100_000, 1, ""),
        (6, "la " * 3000, 0, 0, "la " * 3000),
    ]
    docs_df = with_clashing_columns(table(spark, rows), "spans", "first", "source_id")
    expected = Counter(
        (doc_id, len((text or "").split()), *result) for doc_id, text, *result in rows
    )
    assert to_multiset(remove_passages(docs_df)) == expected
    assert remove_passages(docs_df.limit(0)).count() == 0
