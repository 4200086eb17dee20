import re
from collections import Counter
from math import ceil, sqrt
from random import Random

import pytest

from ledgerloom.llm import frames
from ledgerloom.llm.contamination import (
    FULL_WEIGHT,
    MatchSettings,
    benchmark_matches,
    build_contamination_report,
    drop_contaminated,
    join_by_hamming_distance,
)
from tests.comparing import to_multiset
from tests.llm.texts import (
    replace_words,
    random_text,
    runs_python,
    shingles_of,
    table,
    with_clashing_columns,
)

ITEM_COLUMNS = ("item_id", "text")


def brute_force_similarities(texts, items):
    """Return the best sliding-window weighted Jaccard similarity for each (text, item) pair scoring at least 0.75."""
    item_shingles = [shingles_of(item) for item in items]
    item_frequency = Counter(
        shingle for shingles in item_shingles for shingle in set(shingles)
    )

    def sum_weights(shingle_counts):
        return sum(
            count * ceil(FULL_WEIGHT / sqrt(item_frequency[shingle] or 1))
            for shingle, count in shingle_counts.items()
        )

    max_similarities = {}
    for doc_id, shingles in enumerate(map(shingles_of, texts)):
        for item_id, item in enumerate(map(Counter, item_shingles)):
            starts = (
                range(max(len(shingles) - item.total(), 0) + 1)
                if item.keys() & shingles
                else [0]
            )
            windows = (
                Counter(shingles[start : start + item.total()]) for start in starts
            )
            max_similarities[doc_id, item_id] = max(
                sum_weights(window & item) / sum_weights(window | item)
                for window in windows
            )
    return {
        pair: similarity
        for pair, similarity in max_similarities.items()
        if similarity >= 0.75
    }


def test_hamming_join_finds_all_fingerprints_within_radius(spark):
    rng = Random(0)
    items = [rng.getrandbits(63) for _ in range(5)]
    random_masks = [
        sum(1 << bit for bit in rng.sample(range(63), count))
        for count in range(25)
        for _ in range(12)
    ]
    evenly_spread_masks = [
        sum(1 << bit for bit in range(0, 63) if bit % 13 < 4 and bit != skipped_bit)
        for skipped_bit in range(63)
    ]
    windows = {
        item ^ mask for item in items for mask in random_masks + evenly_spread_masks
    }
    matches_df = join_by_hamming_distance(
        spark.createDataFrame(
            [(-1 - fingerprint,) for fingerprint in windows], "window_print long"
        ),
        spark.createDataFrame(
            [(-1 - fingerprint,) for fingerprint in items], "item_print long"
        ),
        [],
        MatchSettings(),
    )
    pairs = [
        (-1 - window, -1 - item, (window ^ item).bit_count())
        for window in windows
        for item in items
    ]
    assert sorted(matches_df.collect()) == sorted(
        pair for pair in pairs if pair[2] <= 19
    )


@pytest.mark.parametrize("broadcast_rows", [0, frames.BROADCAST_ROWS])
def test_matches_equal_brute_force_without_python_udfs(
    spark, monkeypatch, broadcast_rows
):
    materialized_dfs = []
    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df, name: materialized_dfs.append(df) or original_materialize(df, name),
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    template = random_text("template", 25)
    items = [random_text(f"item {size}", size) for size in (5, 9, 20, 45, 70, 130)] + [
        f"{random_text('loop', 6)} " * 5
    ]
    items += [
        f"{template} {random_text(f'question {index}', 14)}" for index in range(6)
    ]
    variants = [
        variant
        for item in items
        for variant in (
            item,
            replace_words(item, 1),
            replace_words(item, 17),
            replace_words(item, 9, 30),
        )
    ]
    texts = [
        f"{random_text(seed, seed % 3 * 20)} {variant} {random_text(-seed, seed % 5 * 9)}"
        for seed, variant in enumerate(variants)
    ]
    texts += [
        " ".join(items[4].split()[:60]),
        " ".join(items[4].split()[:40]),
        f"{template} {random_text('clean', 14)}",
    ]

    matches = benchmark_matches(
        table(spark, enumerate(texts)), table(spark, enumerate(items), ITEM_COLUMNS)
    ).collect()
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches
    } == pytest.approx(brute_force_similarities(texts, items))
    assert [(row.first_word, row.distance) for row in matches if row.doc_id == 8] == [
        (40, 0)
    ]
    assert materialized_dfs and not any(map(runs_python, materialized_dfs))


def test_handles_edge_case_rows(spark):
    item = random_text("item", 30)
    benchmark_df = table(
        spark,
        [(1, item), (1, item), (None, "Two words"), (3, None), (4, "?!")],
        ITEM_COLUMNS,
    )
    rows = [
        (None, item, 1),
        (None, "clean", 0),
        (1, None, 0),
        (2, "", 0),
        (3, "two", 0),
        (4, f"«{re.sub(' ', ', ', item.upper())}» in two\nwords", 2),
        (5, item, 1),
        (5, item, 1),
        (5, "two more words", 0),
        (6, f"{random_text('long', 150_000)} {item}", 1),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows), "words", "size", "text_key", "item_id"
    )
    report_df = build_contamination_report(
        docs_df, with_clashing_columns(benchmark_df, "doc_id", "width")
    )
    assert to_multiset(
        report_df.select("doc_id", "contaminated", "n_items")
    ) == Counter((doc_id, n_items > 0, n_items) for doc_id, _, n_items in rows)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == Counter(
        row[:2] for row in rows if not row[2]
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert build_contamination_report(docs_df.limit(0), benchmark_df).count() == 0
