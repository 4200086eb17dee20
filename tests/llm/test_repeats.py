from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import repeats
from ledgerloom.llm.repeats import remove_duplicate_substrings
from ledgerloom.llm.suffixes import longest_previous_factors
from tests.llm.texts import replace_words, random_text, table, with_clashing_columns


def brute_force_repeats(rows, min_length):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        retained_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                removed.sum(),
                sum(is_removed for is_removed, _ in groupby(removed)),
                retained_bytes,
            )
        )
    return results


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=70).map(bytes))
def test_longest_previous_factors_match_brute_force(data):
    starts = range(len(data) - 5)
    expected = [
        max(
            [
                0,
                *(
                    len(commonprefix([data[pos : pos + 6], data[prev:]]))
                    for prev in range(pos)
                ),
            ]
        )
        for pos in starts
    ]
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), np.array(starts), 6
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("windows_per_anchor", [300, repeats.MAX_WINDOWS_PER_ANCHOR])
def test_matches_brute_force_on_duplicates_passages_and_periodic_text(
    spark, monkeypatch, sample_documents, windows_per_anchor
):
    monkeypatch.setattr(repeats, "MAX_WINDOWS_PER_ANCHOR", windows_per_anchor)
    passage = random_text("passage", 60, "abcdefg")
    long_text = random_text("long", 40_000)
    texts = [
        None,
        "",
        "z" * 100,
        "y" * 101,
        "ab" * 30_000,
        "жук " * 500,
        long_text,
        replace_words(long_text, 7, 9000),
        long_text,
    ]
    texts += [
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        f"({passage[:100]})",
        passage[150:210],
        passage[210:270],
    ]
    texts += [
        f"{random_text(seed, seed)} {passage[seed:]} {random_text(-seed, 9)}"
        for seed in range(40)
    ]
    rows = list(enumerate(texts + [row["text"] for row in sample_documents[:300]], -3))
    assert sorted(
        remove_duplicate_substrings(table(spark, rows[::-1]).repartition(5)).collect()
    ) == brute_force_repeats(rows, 100)


def test_matches_brute_force_on_short_strings_over_binary_alphabet(spark):
    rng = Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    assert sorted(
        remove_duplicate_substrings(table(spark, rows), 13).collect()
    ) == brute_force_repeats(rows, 13)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    text = random_text(1, 9000, "abcdefg")
    other_text = random_text(2, 40, "abcdefg")
    rows = [
        (None, text),
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows).coalesce(1), "spans", "start", "bytes"
    )
    result_df = (
        remove_duplicate_substrings(docs_df)
        .select("doc_id", "n_removed")
        .orderBy("doc_id", "n_removed")
    )
    assert result_df.collect() == [
        (None, 0),
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, len(text)),
    ]
    assert remove_duplicate_substrings(docs_df.limit(0)).count() == 0
