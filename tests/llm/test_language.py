from zlib import crc32

import pytest

from ledgerloom.llm.language import LanguageModel
from ledgerloom.llm.queries import identify_languages
from tests.llm.texts import random_text, table, with_clashing_columns

LETTERS = {"aa": "abc", "bb": "xyé"}
LABELLED_COLUMNS = ("doc_id", "text", "lang")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, random_text(doc_id, 80, LETTERS[lang]), lang)
        for lang in LETTERS
        for doc_id in range(30)
    ]
    invalid_rows = [
        (100, None, "cc"),
        (101, "123 !?", "dd"),
        (None, random_text(0, 80), None),
    ]
    return LanguageModel.fit(table(spark, rows + invalid_rows, LABELLED_COLUMNS))


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = identify_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    held_out_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(held_out_correct) / len(held_out_correct) >= 0.96
    assert all(
        0 <= row.score <= 1 and row.rejected == (row.score < 0.5) for row in rows
    )
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)


def test_training_sample_is_bounded_and_excludes_invalid_rows(spark, model):
    assert model.dictionaries.keys() == LETTERS.keys()
    train_df = table(
        spark,
        [(doc_id, random_text(doc_id, 500, "ab"), "aa") for doc_id in range(50)],
        LABELLED_COLUMNS,
    )
    assert (
        len(
            LanguageModel.fit(
                train_df, sample_documents=3, excerpt_chars=100
            ).dictionaries["aa"]
        )
        == 302
    )


def test_predict_handles_edge_case_texts(spark, model):
    aa_text, bb_text = (
        random_text("new", 3000, letters) for letters in LETTERS.values()
    )
    rows = [
        (1, None, "und", True),
        (2, "", "und", True),
        (3, "12 + 3 = 15", "und", True),
        (4, "ж", "aa", True),
        (None, aa_text.upper(), "aa", False),
        (5, bb_text, "bb", False),
        (5, bb_text, "bb", False),
        (6, f"{aa_text} {random_text('long', 200_000, LETTERS['bb'])}", "bb", False),
        (7, random_text("foreign", 300, "жщюяцф"), "aa", True),
    ]
    predictions = model.predict(
        with_clashing_columns(table(spark, rows), "Score", "sizes")
    ).collect()
    assert [
        (row.doc_id, row.text, row.lang_pred, row.rejected) for row in predictions
    ] == rows
    assert [row.score for row in predictions[:4]] == [0, 0, 0, 0]
    assert predictions[0].sizes == "own" and "Score" not in predictions[0]


def test_drop_rejected_preserves_accepted_rows(spark, model):
    docs_df = with_clashing_columns(
        table(spark, [(1, random_text(9, 50, "abc")), (2, None)]), "rejected", "score"
    )
    assert (
        model.drop_rejected(docs_df).collect() == docs_df.filter("doc_id = 1").collect()
    )


def test_predict_with_single_language_and_empty_models(spark):
    train_df = table(
        spark,
        [(doc_id, random_text(doc_id, 80, "abc"), "aa") for doc_id in range(30)],
        LABELLED_COLUMNS,
    )
    test_df = table(
        spark, [(1, random_text("new", 40, "abc")), (2, random_text("new", 40, "xyz"))]
    )
    single_language_model = LanguageModel.fit(train_df)
    empty_model = LanguageModel.fit(train_df.limit(0))
    assert single_language_model.predict(test_df).select(
        "lang_pred", "rejected"
    ).collect() == [("aa", False), ("aa", True)]
    assert (
        empty_model.predict(test_df).select("lang_pred", "score", "rejected").collect()
        == [("und", 0, True)] * 2
    )
    assert single_language_model.predict(test_df.limit(0)).count() == 0
