from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.apportionment import allocate_capped_shares, sainte_lague
from ledgerloom.llm.mixing import MixSettings, SizedCorpus
from ledgerloom.llm.queries import mix_sources, build_standard_mix
from tests.comparing import to_multiset
from tests.llm.texts import random_text, table, with_clashing_columns, split_words

SOURCE_COLUMNS = ("doc_id", "text", "source")


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), min_size=1, max_size=7),
    st.integers(0, 150),
)
def test_sainte_lague_matches_sequential_allocation(parties, total_seats):
    expected_seats = [0] * len(parties)
    for _ in range(total_seats):
        eligible = [
            party
            for party, (votes, limit) in enumerate(parties)
            if votes and expected_seats[party] < limit
        ]
        if eligible:
            expected_seats[
                max(
                    eligible,
                    key=lambda party: Fraction(
                        parties[party][0], 2 * expected_seats[party] + 1
                    ),
                )
            ] += 1
    votes, limits = map(np.array, zip(*parties))
    assert (
        sainte_lague(votes.astype(float), limits, total_seats).tolist()
        == expected_seats
    )


def test_excess_over_cap_is_redistributed():
    weights = [Fraction(weight) for weight in (5, 2, 1, 0)]
    assert allocate_capped_shares(Fraction(100), weights, [10, 55, 300, 50]) == [
        10,
        55,
        35,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), weights, [1, 2, 3, 50]) == [1, 2, 3, 0]


def test_sample_mix_is_within_tolerance_of_source_targets(
    spark, sample_dir, sample_documents
):
    rows = mix_sources(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (row["doc_id"], len(split_words(row["text"]))) for row in sample_documents
    ]
    sources = sorted({row.source for row in rows})
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    for source in sources:
        source_rows = [row for row in rows if row.source == source]
        target = sum(row.size for row in rows) * weights[source] / sum(weights.values())
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=128)
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
    assert all(row.taken <= 3 * row.size for row in rows)


def test_each_shard_gets_its_quota_of_fixed_size_blocks(spark):
    rows = [
        (doc_id, random_text(doc_id, 3 + doc_id % 40), "big" if doc_id % 9 else "small")
        for doc_id in range(180)
    ]
    corpus = SizedCorpus(table(spark, rows, SOURCE_COLUMNS))
    mix = corpus.mix(
        {"big": 3, "small": 1}, MixSettings(block_words=10, blocks_per_shard=20)
    )
    quotas = {(row.shard, row.source): row.quota for row in mix.quotas().collect()}
    last_shard = max(shard for shard, _ in quotas)
    assert {
        (source, quota)
        for (shard, source), quota in quotas.items()
        if shard < last_shard
    } == {("big", 15), ("small", 5)}

    segments = mix.blocks().collect()
    block_sizes = defaultdict(int)
    for segment in segments:
        block_sizes[segment.shard, segment.source, segment.block] += segment.words
    assert set(block_sizes.values()) == {10}
    assert Counter(key[:2] for key in block_sizes) == quotas
    usage_counts = Counter(
        (segment.doc_id, segment.epoch, segment.first_word + offset)
        for segment in segments
        for offset in range(segment.words)
    )
    assert set(usage_counts.values()) == {1} and all(
        word_index < 3 + doc_id % 40 for doc_id, _, word_index in usage_counts
    )

    reseeded_mix = corpus.mix(
        {"big": 3, "small": 1}, MixSettings(block_words=10, blocks_per_shard=20, seed=1)
    )
    assert to_multiset(reseeded_mix.blocks()) != to_multiset(mix.blocks())


def test_handles_edge_case_rows(spark):
    duplicate_row = (1, random_text(1, 128), "a")
    rows = [
        duplicate_row,
        duplicate_row,
        (None, random_text(2, 128), "a"),
        (3, None, "a"),
        (4, " ", "b"),
        (5, random_text(5, 128_000), None),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows, SOURCE_COLUMNS), "size", "taken", "uses", "id"
    )
    mix = build_standard_mix(docs_df)
    usage = to_multiset(mix.usage().select("doc_id", "size", "target", "taken"))
    assert usage == {
        (1, 128, 1152, 384): 2,
        (None, 128, 1152, 384): 1,
        (3, 0, 1152, 0): 1,
        (4, 0, 0, 0): 1,
        (5, 128_000, 127_232, 127_232): 1,
    }
    assert to_multiset(
        build_standard_mix(docs_df.repartition(3)).usage()
    ) == to_multiset(mix.usage())
    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df.select(*SOURCE_COLUMNS)) == {
        duplicate_row: 6,
        rows[2]: 3,
        rows[5]: 1,
    }
    assert build_standard_mix(docs_df.limit(0)).documents().count() == 0
