from random import Random

import pytest

from ledgerloom.errors import ConstraintError, EmptyListingError
from ledgerloom.ledgers import replay
from ledgerloom.plans.load import (
    apply_loads,
    upsert_valid_rows,
    filter_by_kind,
    preview_loads,
    read_ledgers,
    retract_unlisted,
    stage_loads,
)
from ledgerloom.plans.marts import load_and_adjust_totals
from ledgerloom.queries import loading
from ledgerloom.schemas import (
    LEDGERS,
    LOAD_LOG,
    PERIOD_TOTALS,
    REJECTED_ROWS,
    ROW_KEY,
    VALUE_COLUMNS,
    STATEMENT_FILES,
)
from ledgerloom.sources.warehouse import DATA_FILE_COLUMN, Warehouse
from ledgerloom.star.marts import period_totals
from tests.awkward import random_ledgers, random_queue, random_tables, write_dataset
from tests.building import (
    at,
    entry,
    populate_ledgers,
    make_df,
    make_parsed_rows,
    make_queue,
    make_request,
    write_table,
)
from tests.comparing import assert_matches_sql, assert_same_rows, to_multiset, records
from tests.one_by_one import get_row_key, load_sequentially


def random_load(seed):
    rng = Random(seed)
    ledgers = random_ledgers(rng, 80)
    return ledgers, *random_queue(rng, ledgers, 60)


def test_sequential_loads_and_reloads(spark, warehouse):
    expected_after_b = {
        1: ("y", "A", at(2)),
        2: (None, "B", at(2)),
        3: ("w", "B", at(3)),
    }
    steps = [
        (
            "A",
            [entry(1, payee="x"), entry(1, payee="y"), entry(2, payee="z")],
            2,
            {1: ("y", "A", at(1)), 2: ("z", "A", at(1))},
        ),
        (
            "A",
            [entry(1, payee="y"), entry(2, payee="z")],
            2,
            {1: ("y", "A", at(2)), 2: ("z", "A", at(2))},
        ),
        ("B", [entry(2), entry(3, payee="w")], 2, expected_after_b),
        ("B", [entry(4), entry(None)], 0, expected_after_b),
        ("B", [], 0, {1: ("y", "A", at(2))}),
    ]
    for load_id, (source_file, rows, rows_sent, expected) in enumerate(steps, 1):
        log_df = apply_loads(
            warehouse,
            make_queue(
                spark,
                [make_request(load_id, source_file)],
                make_parsed_rows(load_id, *rows),
            ),
        )
        assert set(to_multiset(log_df, ["kind", "accepted", "rows_sent"])) == {
            ("expense", load_id != 4, rows_sent),
            ("income", True, 0),
        }
        stored = records(read_ledgers(warehouse))
        assert {
            row["amount"]: (row["payee"], row["source_file"], row["loaded_at"])
            for row in stored
        } == expected
    assert to_multiset(
        warehouse.read(REJECTED_ROWS), ["load_id", "seq", "reason", "source_file"]
    ) == {(4, 2, "null_amount", "B"): 1}


@pytest.mark.parametrize(("seed", "requests_per_chunk"), [(1, 10**6), (2, 1), (3, 16)])
def test_batch_load_matches_sequential_load(
    spark, warehouse, monkeypatch, seed, requests_per_chunk
):
    monkeypatch.setattr(replay, "REQUESTS_PER_CHUNK", requests_per_chunk)
    ledgers, requests, rows = random_load(seed)
    populate_ledgers(warehouse, ledgers)
    apply_loads(warehouse, make_queue(spark, requests, rows))
    assert_same_rows(
        read_ledgers(warehouse), load_sequentially(ledgers, requests, rows)
    )


@pytest.mark.parametrize("name", ["ledger_row_history", "rows_lost_on_reload"])
def test_chunked_replay_matches_reference_sql(
    spark, tmp_path, monkeypatch, configure, name
):
    monkeypatch.setattr(replay, "REQUESTS_PER_CHUNK", 8)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = write_dataset(tmp_path, random_tables(seed=4))
    assert_matches_sql(getattr(loading, name)(spark, data_dir), data_dir, name)


@pytest.mark.parametrize("published", [[], ["expense"], ["income"]], ids=str)
def test_interrupted_load_resumes_from_persisted_state(spark, warehouse, published):
    ledgers, requests, rows = random_load(5)
    populate_ledgers(warehouse, ledgers)
    early_requests = [
        request for request in requests if request["requested_at"] < at(-750)
    ]
    staged = stage_loads(warehouse, make_queue(spark, early_requests, rows))
    for kind in published:
        warehouse.publish(*staged[kind].changes)

    apply_loads(Warehouse(spark, warehouse.root), make_queue(spark, requests, rows))
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert apply_loads(reopened_warehouse, make_queue(spark, requests, rows)).isEmpty()
    assert_same_rows(
        read_ledgers(reopened_warehouse), load_sequentially(ledgers, requests, rows)
    )
    assert to_multiset(reopened_warehouse.read(LOAD_LOG), ["load_id", "kind"]) == {
        (request["load_id"], kind): 1 for request in requests for kind in LEDGERS
    }


def test_resumed_load_does_not_materialize_already_applied_rows(
    spark, warehouse, monkeypatch
):
    rows = [
        *make_parsed_rows(1, *map(entry, range(1, 51))),
        *make_parsed_rows(2, entry(50), entry(51)),
    ]
    row_counts = []
    apply_loads(warehouse, make_queue(spark, [make_request(1, "A")], rows))
    materialize = replay.materialize
    monkeypatch.setattr(
        replay,
        "materialize",
        lambda df, name: row_counts.append(df.count()) or materialize(df, name),
    )
    apply_loads(
        warehouse, make_queue(spark, [make_request(1, "A"), make_request(2, "B")], rows)
    )
    assert to_multiset(read_ledgers(warehouse), ["source_file"]) == {
        ("A",): 49,
        ("B",): 2,
    }
    assert max(row_counts) == 2


def test_preview_matches_load_without_modifying_ledgers(spark, warehouse):
    ledgers, requests, rows = random_load(7)
    populate_ledgers(warehouse, ledgers)
    rows_by_key = {get_row_key(row): row for row in ledgers}
    for change in records(preview_loads(warehouse, make_queue(spark, requests, rows))):
        rows_by_key[get_row_key(change)] = change | {
            name: change[f"new_{name}"] for name in VALUE_COLUMNS[:-1]
        }
    assert_same_rows(read_ledgers(Warehouse(spark, warehouse.root)), ledgers)
    remaining = [row for row in rows_by_key.values() if row["source_file"]]
    columns = [*ROW_KEY, *VALUE_COLUMNS[:-1]]
    assert to_multiset(remaining, columns) == to_multiset(
        load_sequentially(ledgers, requests, rows), columns
    )


def test_reload_rewrites_only_affected_month_partitions(spark, warehouse):
    rows = [
        *make_parsed_rows(1, entry(1, "2024-01-05")),
        *make_parsed_rows(2, entry(2, "2024-02-05")),
        *make_parsed_rows(3, entry(3, "2024-03-05")),
    ]
    apply_loads(
        warehouse, make_queue(spark, [make_request(1, "A"), make_request(2, "B")], rows)
    )
    files_before = set(read_ledgers(warehouse).inputFiles())
    apply_loads(warehouse, make_queue(spark, [make_request(3, "B")], rows))
    (unchanged_file,) = files_before & set(read_ledgers(warehouse).inputFiles())
    assert "202401" in unchanged_file
    assert to_multiset(read_ledgers(warehouse), ["amount"]) == {(1,): 1, (3,): 1}


@pytest.mark.parametrize("origin", ["adopted", "loaded"])
def test_reload_rewrites_only_files_with_matching_source_or_keys(
    spark, tmp_path, configure, origin
):
    warehouse, table = (
        Warehouse(spark, str(tmp_path / "it's #1"), catalog=f"reload_{origin}"),
        LEDGERS["expense"],
    )
    rows = [entry(amount, source_file=f"{amount // 2}.pdf") for amount in range(2, 14)]
    if origin == "adopted":
        for offset in range(0, 12, 2):
            write_table(
                tmp_path / "old 100%" / f"{offset}.parquet",
                table,
                rows[offset : offset + 2],
            )
        warehouse.publish(warehouse.adoption(table, str(tmp_path / "old 100%")))
    else:
        configure({"spark.sql.files.maxRecordsPerFile": "2"})
        queued = [
            row
            for load_id in range(1, 7)
            for row in make_parsed_rows(load_id, *rows[2 * load_id - 2 : 2 * load_id])
        ]
        apply_loads(
            warehouse,
            make_queue(
                spark,
                [make_request(load_id, f"{load_id}.pdf") for load_id in range(1, 7)],
                queued,
            ),
        )

    def reload(load_id, source_file, *amounts):
        before = to_multiset(warehouse.locate(table), ["amount", DATA_FILE_COLUMN])
        apply_loads(
            warehouse,
            make_queue(
                spark,
                [make_request(load_id, source_file)],
                make_parsed_rows(load_id, *map(entry, amounts)),
            ),
        )
        after = to_multiset(
            Warehouse(spark, warehouse.root).locate(table), ["amount", DATA_FILE_COLUMN]
        )
        return [
            sorted(amount for amount, _ in diff)
            for diff in (before - after, after - before)
        ]

    assert reload(7, "1.pdf", 2, 8, 99) == [[2, 3, 8, 9], [2, 8, 9, 99]]
    assert reload(8, "6.pdf") == [[12, 13], []]
    catalog_rows = spark.table(f"reload_{origin}_raw.raw_expense").collect()
    assert sorted(row.amount for row in catalog_rows) == [2, *range(4, 12), 99]


def test_late_arriving_requests_match_in_order_load(spark, warehouse):
    ledgers, requests, rows = random_load(8)
    populate_ledgers(warehouse, ledgers)
    shuffled_requests = Random(8).sample(requests, len(requests))
    for run in range(3):
        apply_loads(warehouse, make_queue(spark, shuffled_requests[run::3], rows))
    assert_same_rows(
        read_ledgers(warehouse).drop("loaded_at"),
        load_sequentially(ledgers, requests, rows),
    )


def test_upsert_rejects_only_invalid_rows_and_is_idempotent(spark, warehouse):
    populate_ledgers(
        warehouse, [entry(1, payee="old", source_file="A"), entry(2, source_file="A")]
    )
    rows = [
        *make_parsed_rows(
            1, entry(1), entry(3), entry(4, None), entry(5, kind="transfer")
        ),
        *make_parsed_rows(9, entry(6)),
    ]
    queue = make_queue(spark, [make_request(1, "A")], rows)
    for _ in range(2):
        rejected_df = upsert_valid_rows(warehouse, queue)
        assert to_multiset(rejected_df, ["amount", "reason"]) == {
            (4, "null_date"): 1,
            (5, "unknown_kind"): 1,
            (6, "no_source"): 1,
        }
        stored = to_multiset(read_ledgers(warehouse), ["amount", "payee", "loaded_at"])
        assert stored == {(1, None, at(0)): 1, (2, None, at(0)): 1, (3, None, at(1)): 1}


def test_upsert_into_ledger_with_duplicate_key_fails_without_changes(spark, warehouse):
    populate_ledgers(warehouse, [entry(1), entry(1)])
    with pytest.raises(ConstraintError, match="raw_expense"):
        upsert_valid_rows(
            warehouse,
            make_queue(
                spark,
                [make_request(1, "A")],
                make_parsed_rows(1, entry(2), entry(3, kind="income")),
            ),
        )
    assert_same_rows(
        read_ledgers(Warehouse(spark, warehouse.root)), [entry(1), entry(1)]
    )


def test_retraction_reports_deletions_and_rejects_empty_listing(spark, warehouse):
    retained_row = entry(1, source_file="kept")
    populate_ledgers(
        warehouse,
        [
            retained_row,
            entry(2),
            entry(3, "2024-05-01"),
            entry(4, kind="income", source_file="Kept"),
        ],
    )
    with pytest.raises(EmptyListingError):
        retract_unlisted(warehouse, make_df(spark, STATEMENT_FILES, []))
    listing_df = make_df(spark, STATEMENT_FILES, [retained_row])
    assert to_multiset(retract_unlisted(warehouse, listing_df)) == {
        ("old.pdf", "expense", 2): 1,
        ("Kept", "income", 1): 1,
    }
    assert retract_unlisted(warehouse, listing_df).isEmpty()
    assert_same_rows(read_ledgers(warehouse), [retained_row])


def test_incremental_totals_match_full_rebuild(spark, warehouse):
    ledgers, requests, rows = random_load(6)
    populate_ledgers(
        warehouse,
        [
            *ledgers,
            entry(7, "2010-01-01", source_file="emptied"),
            entry(8, "2011-01-01"),
        ],
    )
    changes_df = load_and_adjust_totals(
        warehouse, make_queue(spark, [*requests, make_request(999, "emptied")], rows)
    )
    emptied_df = changes_df.filter("year(period_start) < 2020")
    assert to_multiset(
        emptied_df, ["rows_added", "rows_removed", "old_amount", "new_amount"]
    ) == {(0, 1, 7, None): 2}
    assert_same_rows(
        warehouse.read(PERIOD_TOTALS), period_totals(read_ledgers(warehouse))
    )


def test_filter_by_kind_rejects_unknown_ledger(spark):
    with pytest.raises(ValueError, match="transfer"):
        filter_by_kind(make_queue(spark, [], []).rows, "transfer")
