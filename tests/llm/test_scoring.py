from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from ledgerloom.llm import scoring
from ledgerloom.llm.context_mixing import Mixer
from ledgerloom.llm.scoring import CorpusModel
from tests.llm.texts import random_text, table, with_clashing_columns, split_words


@pytest.fixture(scope="module")
def model(spark, sample_documents):
    return CorpusModel.fit(
        table(spark, [(row["doc_id"], row["text"]) for row in sample_documents[:800]])
    )


def extract_ngrams(text):
    padded = b"\n" * 5 + " ".join(split_words(text)).encode() + b"\n"
    return np.array(
        [
            int.from_bytes(padded[start : start + 6], "little")
            for start in range(len(padded) - 5)
        ]
    )


@pytest.mark.parametrize("context", [b" the ", b"\n\n\n\n\n", b"\x00q\xffzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context, "little") + (np.arange(256) << 40)
    assert (
        0.5 ** Mixer(model.states.value, model.parameters).costs(ngrams)
    ).sum() == pytest.approx(1, rel=1e-4)


def test_training_reduces_bits_per_byte_on_held_out_text(model, sample_documents):
    ngrams = np.concatenate(
        [extract_ngrams(row["text"]) for row in sample_documents[900:]]
    )
    trained_cost, untrained_cost = (
        Mixer(model.states.value, params).costs(ngrams).mean()
        for params in (model.parameters, None)
    )
    assert trained_cost < 0.95 * untrained_cost and trained_cost < 2.6


def test_prose_scores_higher_than_scrambled_text_and_all_bytes_are_scored(
    spark, model, sample_documents
):
    texts = [row["text"] for row in sample_documents[900:920] if len(row["text"]) > 300]
    texts += ["".join(Random(0).sample(text, len(text))) for text in texts]
    rows = model.score(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert all(
        prose.bits_per_byte + 1 < scrambled.bits_per_byte
        for prose, scrambled in zip(rows, rows[len(rows) // 2 :])
    )
    mixer = Mixer(model.states.value, model.parameters)
    expected = [-log10(2) * mixer.costs(extract_ngrams(text)).sum() for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected)


def test_baseline_score_is_exact_for_edge_case_rows_and_rare_words(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_FREQUENT_WORDS", 100)
    train_rows = [
        (1, None),
        (2, ""),
        (3, " A\ta\x0bÉ é\xa0x "),
        (3, " A\ta\x0bÉ é\xa0x "),
        (None, f"{'w' * 99} " * 5000),
    ]
    train_rows.append((4, random_text("long", 150_000, "ab")))
    rows = [*train_rows, (5, "never seen É aa"), (6, "\n")]
    model = CorpusModel.fit(
        with_clashing_columns(table(spark, train_rows), "word", "n")
    )
    scored = (
        model.score(with_clashing_columns(table(spark, rows), "score", "rare"))
        .orderBy("doc_id")
        .collect()
    )

    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for row, (doc_id, text) in zip(
        scored, sorted(rows, key=lambda row: row[0] or 0), strict=True
    ):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row[:4] == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )
        assert -np.inf < row.score < 0


def test_model_fit_on_empty_corpus_predicts_uniform_distribution(spark):
    model = CorpusModel.fit(table(spark, []))
    [row] = model.score(table(spark, [(1, "some words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.bits_per_byte) == (
        3,
        0,
        0,
        pytest.approx(8),
    )
    assert model.score(table(spark, [])).count() == 0
