import pyarrow.parquet as pq
import pytest

from ledgerloom.cli import main
from ledgerloom.plans.ingest import ingest_folder
from ledgerloom.plans.load import read_ledgers
from ledgerloom.plans.refresh import refresh_all
from ledgerloom.queries.modelling import refresh_warehouse
from ledgerloom.schemas import (
    LEDGERS,
    REJECTED_ROWS,
    STATEMENT_FILES,
    STATEMENT_WORDS,
    UNREADABLE_FILES,
)
from ledgerloom.sources.decoders import decode_word_dump
from ledgerloom.sources.warehouse import Warehouse
from tests.awkward import write_dataset
from tests.building import (
    HEADER,
    at,
    entry,
    populate_ledgers,
    make_df,
    make_page_words,
    write_file,
    make_word_dump,
)
from tests.comparing import assert_same_rows, to_multiset, run_sql
from tests.one_by_one import load_files_sequentially


def statement(expense: list[str], income: list[str] = ()) -> dict[float, str]:
    """Build a synthetic statement page with one row per amount string."""
    lines = {}
    for y_offset, title, amounts in ((0, "Расход", expense), (400, "Доход", income)):
        lines |= {y_offset + 40: f"{title}@40", y_offset + 70: HEADER}
        lines |= {
            y_offset + 100 + 30 * index: f"01.01.2024@40 Еда@220 Карта@440 {text}@540"
            for index, text in enumerate(amounts)
        }
    return lines


def get_source_files(warehouse):
    return {
        (row.kind, row.amount): row.source_file
        for row in read_ledgers(warehouse).collect()
    }


def test_only_latest_file_is_decoded_and_loaded(warehouse, tmp_path):
    def decode_latest_only(content, wanted):
        assert content != b"not chosen"
        return decode_word_dump(content, wanted)

    inbox = tmp_path / "inbox"
    write_file(inbox, "a/older", b"not chosen", at(1))
    write_file(
        inbox, "b/_new", make_word_dump(statement(["1", "1", "2"], ["3"])), at(2)
    )
    write_file(inbox, "c/as new", b"not chosen", at(2))
    populate_ledgers(warehouse, [entry(9, source_file="b/_new"), entry(2), entry(8)])
    report = ingest_folder(warehouse, str(inbox), newest=1, decoder=decode_latest_only)
    assert report.objects_listed == 3
    assert to_multiset(report.loads, ["kind", "rows_sent"]) == {
        ("expense", 2): 1,
        ("income", 1): 1,
    }
    expected_sources = dict.fromkeys(
        [("expense", 1), ("expense", 2), ("income", 3)], "b/_new"
    )
    assert get_source_files(warehouse) == expected_sources | {("expense", 8): "old.pdf"}


def test_unreadable_latest_file_leaves_ledgers_unchanged(warehouse, tmp_path):
    write_file(tmp_path / "inbox", "good.pdf", make_word_dump(statement(["1"])), at(1))
    write_file(tmp_path / "inbox", "old.pdf", b"", at(2))
    populate_ledgers(warehouse, [entry(8)])
    quarantined = [
        {"source_file": key, "reason": "earlier"} for key in ("old.pdf", "other.pdf")
    ]
    warehouse.store(
        UNREADABLE_FILES, make_df(warehouse.spark, UNREADABLE_FILES, quarantined)
    )
    report = ingest_folder(warehouse, str(tmp_path / "inbox"), newest=1)
    assert_same_rows(warehouse.read(UNREADABLE_FILES).drop("reason"), quarantined)
    assert to_multiset(report.unreadable, ["source_file"]) == {("old.pdf",): 1}
    assert_same_rows(read_ledgers(warehouse), [entry(8)])


def test_backfill_quarantines_invalid_input_and_is_idempotent(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    write_file(inbox, "z", make_word_dump(statement(["1", "2"])), at(1))
    write_file(inbox, "a", make_word_dump(statement(["2", "3"])), at(2))
    write_file(inbox, "b", make_word_dump(statement(["3"])), at(2))
    write_file(inbox, "half bad", make_word_dump(statement(["4", "?"], ["5"])), at(3))
    write_file(inbox, "blank", make_word_dump(), at(3))
    write_file(inbox, "broken", b"{", at(3))
    populate_ledgers(
        warehouse,
        [
            entry(amount, source_file=key)
            for amount, key in enumerate(("half bad", "blank", "broken"), 7)
        ],
    )
    expense_sources = {1: "z", 2: "a", 3: "b", 7: "half bad", 9: "broken"}
    for _ in range(2):
        report = ingest_folder(warehouse, str(inbox))
        assert get_source_files(warehouse) == {
            ("expense", amount): key for amount, key in expense_sources.items()
        } | {("income", 5): "half bad"}
        assert to_multiset(report.unreadable, ["source_file"]) == {("broken",): 1}
        assert set(
            to_multiset(warehouse.read(REJECTED_ROWS), ["source_file", "seq", "reason"])
        ) == {("half bad", 2, "null_amount")}


def test_full_pipeline_matches_reference_implementation(spark, sample_dir, tmp_path):
    files = run_sql(
        sample_dir,
        "SELECT * FROM statement_files SEMI JOIN statement_words USING (source_file)",
    )
    stored, extracted = (
        run_sql(sample_dir, f"SELECT * FROM {name}")
        for name in ("ledger_rows", "extract_transactions")
    )
    loaded = load_files_sequentially(
        stored.to_pylist(), files.to_pylist(), extracted.to_pylist()
    )
    expected_dir = write_dataset(
        tmp_path,
        {
            table: [row for row in loaded if row["kind"] == kind]
            for kind, table in LEDGERS.items()
        },
    )
    assert_same_rows(
        refresh_warehouse(spark, sample_dir),
        run_sql(expected_dir, "SELECT * FROM period_id_coverage"),
    )


def test_pipeline_can_restart_after_interruption(spark, tmp_path, monkeypatch):
    files_df = make_df(
        spark,
        STATEMENT_FILES,
        [{"source_file": key, "last_modified": at(1)} for key in ("a", "wordless")],
    )
    words_df = make_df(
        spark,
        STATEMENT_WORDS,
        make_page_words("a", 1, statement(["1", "2"], ["0"]))
        + make_page_words("unlisted", 1, statement(["7"])),
    )
    failing_warehouse = Warehouse(spark, str(tmp_path), catalog="restarted")
    original_publish = failing_warehouse.publish

    def fail_before_star_schema_publish(*changes, **kwargs):
        if any(change.parts and change.table.layer == "stage" for change in changes):
            raise InterruptedError
        original_publish(*changes, **kwargs)

    monkeypatch.setattr(failing_warehouse, "publish", fail_before_star_schema_publish)
    with pytest.raises(InterruptedError):
        refresh_all(failing_warehouse, files_df, words_df)

    report = refresh_all(
        Warehouse(spark, str(tmp_path), catalog="restarted"), files_df, words_df
    )
    assert to_multiset(spark.table(report.views["expense_by_month"])) == {
        (2024, 1, 3): 1
    }
    assert to_multiset(spark.table(report.views["income_by_month"])) == {
        (2024, 1, 0): 1
    }
    assert not report.quality.passed


def test_cli_ingests_files_builds_marts_and_runs_checks(spark, tmp_path, capsys):
    write_file(
        tmp_path / "inbox",
        "a.pdf",
        make_word_dump(statement(["1200,50", "34"], ["5"])),
        at(1),
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(
            [
                "ingest",
                *warehouse_args,
                "--catalog",
                "commands",
                "--folder",
                str(tmp_path / "inbox"),
            ]
        )
        == 0
    )
    assert [
        main([command, *warehouse_args]) for command in ("star", "marts", "check")
    ] == [0, 0, 0]
    stdout = capsys.readouterr().out
    assert (
        "Objects listed: 1" in stdout
        and "1234.50" in stdout
        and "All checks passed" in stdout
    )
    assert "commands_marts.expense_by_day" in stdout


def test_cli_reports_empty_folder(spark, tmp_path, caplog):
    assert main(["files", "--folder", str(tmp_path)]) == 2
    assert "holds no objects" in caplog.text


def test_cli_runs_streaming_query(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "follow",
                "totals",
                "--data",
                sample_dir,
                "--warehouse",
                str(tmp_path),
                "--catalog",
                "followed",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.table("followed_marts.period_totals"),
        run_sql(sample_dir, "SELECT * FROM stream_marts"),
    )
