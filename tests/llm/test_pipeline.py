import pytest

import corpus_pipeline
from ledgerloom.llm.frames import store
from tests.comparing import to_multiset
from tests.llm.texts import replace_words, random_text, table, with_clashing_columns

COLUMNS = ("doc_id", "text", "lang", "source")
LETTERS = {"aa": "abc", "bb": "xyé"}
ITEM_TEXT = random_text("item", 20, "abc")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, [(0, ITEM_TEXT)], ("item_id", "text")).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    table(spark, [], COLUMNS).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rows = [
        (
            doc_id,
            random_text(doc_id, 128, LETTERS[lang]),
            lang,
            "first" if doc_id < 20 else None,
        )
        for doc_id, lang in enumerate([*LETTERS] * 30)
    ]
    rows += [
        rows[0],
        (None, random_text("no id", 128, "abc"), None, None),
        (70, None, "aa", "first"),
        (71, "", None, None),
        (72, random_text("foreign", 128, "жщюяцф"), None, "first"),
        (73, replace_words(rows[1][1], 60), "bb", "first"),
        (74, f"{random_text('leak', 60_000, 'abc')} {ITEM_TEXT}", "aa", "first"),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows, COLUMNS), "score", "size", "component_id", "uses"
    )
    columns = docs_df.columns
    stage_ids = [to_multiset(docs_df.select("doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, data_dir), name)
        stage_ids.append(to_multiset(docs_df.select("doc_id")))

    dropped = [
        sorted(before - after) for before, after in zip(stage_ids[:3], stage_ids[1:])
    ]
    assert dropped == [[(70,), (71,), (72,)], [(0,), (73,)], [(74,)]]
    assert stage_ids[4].keys() <= stage_ids[3].keys() and stage_ids[4].total() == 61
    assert sum(stage_ids[4][doc_id,] for doc_id in range(20)) == 44
    assert stage_ids[5] == stage_ids[4]


def test_empty_corpus_produces_empty_manifest(spark, data_dir):
    manifest_df = corpus_pipeline.run(spark, data_dir)
    assert (manifest_df.columns, manifest_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
