"""Each stream receives its input in several out-of-order batches and is stopped and restarted between them."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.plans.load import apply_loads, read_ledgers
from ledgerloom.plans.star import read_facts
from ledgerloom.queries import streams
from ledgerloom.schemas import (
    DAILY_VOLUMES,
    DIMENSION_TABLES,
    INBOX_OBJECTS,
    LEDGERS,
    LOAD_LOG,
    LOAD_REQUESTS,
    PARSED_TXNS,
    PERIOD_TOTALS,
    REJECTED_ROWS,
    STATEMENT_WORDS,
    TRANSACTIONS,
    UNREADABLE_FILES,
)
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import loads
from ledgerloom.streaming.loads import follow_requests
from ledgerloom.streaming.monitor import follow_volumes
from ledgerloom.streaming.star import (
    read_qualified_members,
    follow_facts,
    follow_members,
    follow_totals,
)
from ledgerloom.streaming.statements import follow_inbox
from tests.awkward import random_tables, write_dataset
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
from tests.comparing import assert_matches_sql, assert_same_rows, to_multiset, run_sql
from tests.one_by_one import parse_word_dumps
from tests.plans import written_plans


class CrashAfterPublishWarehouse(Warehouse):
    """Simulates a crash after a batch is published but before Spark commits it to the checkpoint."""

    def publish(self, *changes, marks=None):
        super().publish(*changes, marks=marks)
        if marks:
            raise InterruptedError("stopped for the test")


@pytest.fixture(scope="module")
def tables():
    return random_tables(seed=7)


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("complete"), tables)


def split_into_batches(tables, *selected_tables):
    shuffled = {
        table: Random(8).sample(tables[table], len(tables[table]))
        for table in selected_tables
    }
    return [
        {table: rows[offset::3] for table, rows in shuffled.items()}
        for offset in range(3)
    ]


def run_stream_per_batch(warehouse, input_dir: Path, batches, start_query):
    """Write each batch with an older mtime than the last, restart the stream, and yield once it has caught up."""
    source = Dataset(warehouse.spark, str(input_dir))
    for batch_index, batch in enumerate(batches):
        for table, rows in batch.items():
            path = Path(source.path(table)) / f"{batch_index}.parquet"
            write_table(path, table, rows)
            os.utime(path, (0, at(-10_000 * batch_index).timestamp()))
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                start_query(
                    CrashAfterPublishWarehouse(warehouse.spark, warehouse.root), source
                ).awaitTermination()
        start_query(
            Warehouse(warehouse.spark, warehouse.root), source
        ).awaitTermination()
        warehouse.refresh()
        yield


def with_ledger_stream(start_query):
    return lambda warehouse, source: start_query(warehouse, source.ledger_stream())


def adopt_tables(warehouse, data_dir, tables):
    warehouse.publish(
        *(
            warehouse.adoption(table, Dataset(warehouse.spark, data_dir).path(table))
            for table in tables
        )
    )


def test_period_totals_match_reference_sql(warehouse, tmp_path, tables, data_dir):
    list(
        run_stream_per_batch(
            warehouse,
            tmp_path,
            split_into_batches(tables, *LEDGERS.values()),
            with_ledger_stream(follow_totals),
        )
    )
    assert_matches_sql(warehouse.read(PERIOD_TOTALS), data_dir, "stream_marts")


def test_facts_match_reference_sql(warehouse, tmp_path, tables, data_dir):
    adopt_tables(warehouse, data_dir, DIMENSION_TABLES.values())
    list(
        run_stream_per_batch(
            warehouse,
            tmp_path,
            split_into_batches(tables, *LEDGERS.values()),
            with_ledger_stream(follow_facts),
        )
    )
    assert_matches_sql(read_facts(warehouse), data_dir, "stream_resolve_facts")


def test_member_ids_are_stable_across_batches(warehouse, tmp_path, tables):
    batches = split_into_batches(tables, *LEDGERS.values())
    expense, income = LEDGERS.values()
    batches[0][expense] += [
        entry(1, payee="A far apart"),
        entry(2, payee="A once in each"),
    ]
    batches[2][expense] += [entry(3, payee="A far apart ")]
    batches[2][income] += [entry(4, payee="A once in each")]
    seen_members = set()
    for _ in run_stream_per_batch(
        warehouse, tmp_path, batches, with_ledger_stream(follow_members)
    ):
        members = set(
            to_multiset(
                read_qualified_members(warehouse),
                ["dimension", "member_id", "member_name"],
            )
        )
        assert seen_members <= members
        seen_members = members
    assert len({member[:2] for member in seen_members if member[1] >= 1}) == len(
        seen_members
    )
    assert {name for _, _, name in seen_members if name.startswith("A ")} == {
        "A far apart"
    }
    all_rows = {
        table: [row for batch in batches for row in batch[table]]
        for table in LEDGERS.values()
    }
    expected = run_sql(
        write_dataset(tmp_path / "complete", all_rows),
        "SELECT * FROM member_admissions",
    )
    assert_same_rows(read_qualified_members(warehouse).drop("member_id"), expected)


def test_daily_volumes_handle_out_of_order_and_duplicate_rows(
    warehouse, tmp_path, tables, data_dir
):
    def start_query(warehouse, source):
        return follow_volumes(
            warehouse, source.stream(LOAD_REQUESTS), source.stream(PARSED_TXNS)
        )

    list(
        run_stream_per_batch(
            warehouse,
            tmp_path,
            split_into_batches(tables, LOAD_REQUESTS, PARSED_TXNS),
            start_query,
        )
    )
    assert_matches_sql(warehouse.read(DAILY_VOLUMES), data_dir, "stream_load_monitor")
    assert list(
        Path(warehouse.root.removeprefix("file:")).rglob("*.changelog")
    ), "the state should be RocksDB's"


def test_out_of_order_requests_match_in_order_processing(
    spark, warehouse, tmp_path, tables, data_dir
):
    def start_query(warehouse, source):
        return follow_requests(
            warehouse,
            source.stream(LOAD_REQUESTS),
            Dataset(spark, data_dir).read(PARSED_TXNS),
        )

    adopt_tables(warehouse, data_dir, LEDGERS.values())
    batches = split_into_batches(tables, LOAD_REQUESTS)
    batches[2][LOAD_REQUESTS] += batches[0][LOAD_REQUESTS] + batches[2][LOAD_REQUESTS]
    list(run_stream_per_batch(warehouse, tmp_path, batches, start_query))
    assert_same_rows(
        read_ledgers(warehouse).drop("loaded_at"),
        run_sql(data_dir, "SELECT * FROM load_ledgers"),
    )
    assert_same_rows(
        warehouse.read(LOAD_LOG).drop("requested_at"),
        run_sql(data_dir, "SELECT * FROM load_summary"),
    )
    rejected = run_sql(
        data_dir, "SELECT * FROM load_violations WHERE source_file IS NOT NULL"
    )
    assert_same_rows(warehouse.read(REJECTED_ROWS), rejected)


@pytest.mark.parametrize("first_run", ["stream", "batch"])
def test_late_request_does_not_overwrite_newer_or_restore_deleted_rows(
    spark, warehouse, tmp_path, first_run
):
    rows = [
        *make_parsed_rows(1, entry(1, payee="late"), entry(2), entry(3)),
        *make_parsed_rows(2, entry(4)),
        *make_parsed_rows(3, entry(2)),
        *make_parsed_rows(4, entry(1, payee="newest")),
    ]

    def start_query(warehouse, source):
        return follow_requests(
            warehouse, source.stream(LOAD_REQUESTS), make_df(spark, PARSED_TXNS, rows)
        )

    # Request 2 reassigns existing row 4 to file B, so B's later reloads effectively delete it.
    populate_ledgers(warehouse, [entry(4)])
    batches = [
        {LOAD_REQUESTS: [make_request(3, "B"), make_request(4, "B")]},
        {LOAD_REQUESTS: [make_request(1, "A"), make_request(2, "B")]},
    ]
    if first_run == "batch":
        apply_loads(warehouse, make_queue(spark, batches.pop(0)[LOAD_REQUESTS], rows))
    list(run_stream_per_batch(warehouse, tmp_path, batches, start_query))
    assert to_multiset(read_ledgers(warehouse), ["amount", "payee", "source_file"]) == {
        (1, "newest", "B"): 1,
        (3, None, "A"): 1,
    }


def test_request_batch_pushes_range_filters_down_to_history_scans(
    spark, warehouse, data_dir, monkeypatch
):
    parsed_df = Dataset(spark, data_dir).read(PARSED_TXNS)
    apply_loads(
        warehouse,
        make_queue(spark, [make_request(1, "A")], make_parsed_rows(1, entry())),
    )
    monkeypatch.setattr(
        loads, "publish_batches", lambda requests, *args, every: args[-1](requests)
    )
    with written_plans() as plans:
        follow_requests(
            warehouse,
            make_df(spark, LOAD_REQUESTS, [make_request(5, "B"), make_request(7, "C")]),
            parsed_df,
        )
    lines = "".join(plans).splitlines()
    scans = {
        name: [line for line in lines if f"/{name}" in line]
        for name in ("parsed_txns", "load_log")
    }
    id_filter = "GreaterThanOrEqual(load_id,5), LessThanOrEqual(load_id,7)"
    file_filter = "GreaterThanOrEqual(source_file,B)"
    assert all(scans.values()) and all(
        id_filter in scan for scan in scans["parsed_txns"]
    )
    assert all(id_filter in scan or file_filter in scan for scan in scans["load_log"])


def test_inbox_stream_extracts_transactions_and_records_unreadable_files(
    spark, warehouse, tmp_path, sample_dir
):
    objects = pq.read_table(f"{sample_dir}/inbox_objects.parquet").to_pylist()
    readable, words = parse_word_dumps(objects)
    decoded_dir = write_dataset(tmp_path / "decoded", {STATEMENT_WORDS: words})
    batches = split_into_batches({INBOX_OBJECTS: objects}, INBOX_OBJECTS)
    list(
        run_stream_per_batch(
            warehouse,
            tmp_path,
            batches,
            lambda warehouse, source: follow_inbox(
                warehouse, source.stream(INBOX_OBJECTS)
            ),
        )
    )
    assert_matches_sql(
        warehouse.read(TRANSACTIONS), decoded_dir, "extract_transactions"
    )
    assert_same_rows(
        warehouse.read(UNREADABLE_FILES).drop("reason"),
        [file for file in objects if file not in readable],
    )
    assert_matches_sql(
        streams.stream_extract_statements(spark, sample_dir),
        decoded_dir,
        "extract_transactions",
    )


def test_single_run_over_sample_matches_reference_sql(spark, sample_dir):
    ledgers = streams.stream_load_ledgers(spark, sample_dir)
    assert_same_rows(
        ledgers.drop("loaded_at"), run_sql(sample_dir, "SELECT * FROM load_ledgers")
    )
    members = streams.stream_dimension_members(spark, sample_dir)
    assert_same_rows(
        members.drop("member_id"),
        run_sql(sample_dir, "SELECT * FROM member_admissions"),
    )
    assert_same_rows(
        members.drop("member_since"),
        run_sql(sample_dir, "SELECT * FROM rebuilt_members"),
    )
