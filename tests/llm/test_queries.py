"""Test the queries on a full sample dataset against SQL or brute-force reference implementations."""

from collections import Counter
from hashlib import sha256
from math import log10
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries, sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.test_repeats import brute_force_repeats
from tests.llm.texts import shingles_of, split_words


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, sql.HIGHEST_INNER_PRODUCTS),
        (queries.group_near_duplicates, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["embeddings", "near duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result_df = query(spark, sample_dir)
    expected = run_sql(sample_dir, statement)
    assert result_df.toArrow().schema.types == expected.schema.types
    assert_same_rows(result_df, expected)


def test_byte_string_deduplication_matches_brute_force(
    spark, sample_dir, sample_documents
):
    expected = brute_force_repeats(
        [(row["doc_id"], row["text"]) for row in sample_documents], 100
    )
    expected_hashed = [
        (*fields, sha256(retained_bytes).hexdigest())
        for *fields, retained_bytes in expected
    ]
    assert (
        sorted(queries.dedupe_byte_strings(spark, sample_dir).collect())
        == expected_hashed
    )


def test_removes_all_verbatim_passages_and_preserves_original_documents(
    spark, sample_dir, sample_documents
):
    removed = {
        row.doc_id: row.n_removed
        for row in queries.dedupe_passages(spark, sample_dir).collect()
    }
    seen = set()
    for row in sample_documents:
        passages, shingles = (
            [*map(hash, shingles_of(row["text"], width))] for width in (50, 5)
        )
        repeated = {
            start + offset
            for start, passage in enumerate(passages)
            if passage in seen
            for offset in range(50)
        }
        assert removed[row["doc_id"]] >= len(repeated) * (len(shingles) >= 46)
        assert (
            not removed[row["doc_id"]]
            or sum(shingle in seen for shingle in shingles) >= 0.75 * 46
        )
        seen.update(passages, shingles)


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, sample_documents
):
    items = [
        set(shingles_of(text))
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    flagged = {
        row.doc_id: row.contaminated
        for row in queries.find_contamination(spark, sample_dir).collect()
    }
    assert any(flagged.values())
    for row in sample_documents:
        shingles = set(shingles_of(row["text"]))
        containment = max(len(item & shingles) / len(item) for item in items)
        assert containment >= 0.75 if flagged[row["doc_id"]] else containment < 1


def test_scores_use_only_training_set_counts(spark, sample_dir, sample_documents):
    tokens = {
        row["doc_id"]: [*split_words(row["text"]), None] for row in sample_documents
    }
    held_out = {doc_id for doc_id in tokens if crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    rows = sorted(queries.score_documents(spark, sample_dir).collect())
    for row, (doc_id, doc_tokens) in zip(rows, tokens.items(), strict=True):
        base_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert row[:6] == (
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
