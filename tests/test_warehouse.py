from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerloom.errors import ConcurrentWriteError, ConstraintError
from ledgerloom.schemas import FACTS, LEDGERS
from ledgerloom.scratch import (
    materialize,
    materialized,
    get_checkpoint_dir,
    temporary_tables,
)
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.warehouse import Warehouse
from tests.building import entry, make_df, write_table

LEDGER = LEDGERS["expense"]
JANUARY = entry(1, "2024-01-31")
FEBRUARY = entry(2, "2024-02-01")
MARCH = entry(3, "2024-03-15")


def collect_amounts(df):
    return sorted(row.amount for row in df.collect())


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_create_initializes_empty_table_only_if_absent(spark, warehouse):
    warehouse.create(LEDGER)
    assert warehouse.read(LEDGER).schema.simpleString() == LEDGER.schema.simpleString()
    assert collect_amounts(warehouse.read(LEDGER)) == []
    warehouse.store(LEDGER, make_df(spark, LEDGER, [JANUARY]))
    warehouse.create(LEDGER)
    assert collect_amounts(warehouse.read(LEDGER)) == [1]
    with pytest.raises(ConstraintError, match="declared as"):
        warehouse.create(replace(LEDGER, schema=FACTS["expense"].schema))


def test_changes_are_invisible_until_published_atomically(spark, warehouse):
    warehouse.create(*LEDGERS.values())
    changes = [
        warehouse.addition(table, make_df(spark, table, [JANUARY]))
        for table in LEDGERS.values()
    ]
    assert [
        collect_amounts(Warehouse(spark, warehouse.root).read(table))
        for table in LEDGERS.values()
    ] == [[], []]
    warehouse.publish(*changes, marks={"job": 7})
    reopened = Warehouse(spark, warehouse.root)
    assert [collect_amounts(reopened.read(table)) for table in LEDGERS.values()] == [
        [1],
        [1],
    ]
    assert (reopened.mark("job"), reopened.mark("other")) == (7, None)


def test_month_replacement_updates_dataframe_and_sql_reads_without_deleting_files(
    spark, tmp_path
):
    base_dir = tmp_path / "it's #1 100%"
    write_table(base_dir / "old.parquet", LEDGER, [JANUARY, FEBRUARY, MARCH])
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), catalog="monthly")

    def publish_and_verify(change, expected):
        files_before = list_files(base_dir)
        warehouse.publish(change)
        assert (
            collect_amounts(warehouse.read(LEDGER))
            == collect_amounts(spark.table("monthly_raw.raw_expense"))
            == expected
        )
        assert files_before <= list_files(base_dir)

    def make_ledger_df(*entries):
        return make_df(spark, LEDGER, entries)

    publish_and_verify(
        warehouse.adoption(LEDGER, str(base_dir / "old.parquet")), [1, 2, 3]
    )
    publish_and_verify(
        warehouse.month_replacement(
            LEDGER, make_ledger_df(entry(20, "2024-02-29")), {202402, 202403}
        ),
        [1, 20],
    )
    publish_and_verify(
        warehouse.addition(
            LEDGER, make_ledger_df(entry(21, "2024-02-02"), entry(30, "2024-03-01"))
        ),
        [1, 20, 21, 30],
    )
    assert collect_amounts(warehouse.read(LEDGER, {202402})) == [20, 21]
    assert collect_amounts(warehouse.read(LEDGER, set())) == []
    publish_and_verify(
        warehouse.month_replacement(LEDGER, make_ledger_df(), {202402}), [1, 30]
    )
    warehouse.compact(LEDGER)
    assert collect_amounts(warehouse.read(LEDGER)) == [1, 30]
    assert len(warehouse.read(LEDGER).inputFiles()) == 1


def test_data_partitioned_by_another_column_can_be_adopted(spark, warehouse, tmp_path):
    write_table(
        tmp_path / "old" / "year=2024" / "part.parquet", LEDGER, [JANUARY, MARCH]
    )
    warehouse.publish(warehouse.adoption(LEDGER, str(tmp_path / "old")))
    warehouse.publish(
        warehouse.month_replacement(
            LEDGER, make_df(spark, LEDGER, [FEBRUARY]), {202402, 202403}
        )
    )
    assert collect_amounts(warehouse.read(LEDGER)) == [1, 2]


def test_dropping_sql_database_preserves_data(spark, tmp_path):
    Warehouse(spark, str(tmp_path), catalog="dropped").store(
        LEDGER, make_df(spark, LEDGER, [JANUARY])
    )
    spark.sql("DROP DATABASE dropped_raw CASCADE")
    Warehouse(spark, str(tmp_path)).create(LEDGER)
    assert collect_amounts(spark.table("dropped_raw.raw_expense")) == [1]


def test_paths_may_contain_glob_characters(spark, tmp_path):
    root = str(tmp_path / "w[1]{a,b}*")
    Warehouse(spark, root).store(LEDGER, make_df(spark, LEDGER, [JANUARY]))
    assert collect_amounts(Warehouse(spark, root).read(LEDGER)) == [1]


def test_rejects_rows_outside_replaced_months(spark, warehouse):
    with pytest.raises(ConstraintError, match="202403"):
        warehouse.month_replacement(
            LEDGER, make_df(spark, LEDGER, [FEBRUARY, MARCH]), {202402}
        )


def test_write_fails_on_null_in_required_column(spark, warehouse):
    with pytest.raises(Exception, match="raw_expense.source_file may not be null"):
        warehouse.store(LEDGER, make_df(spark, LEDGER, [entry(source_file=None)]))
    assert not Warehouse(spark, warehouse.root).has(LEDGER)


def test_rejects_conflicting_write_from_stale_snapshot(spark, warehouse):
    warehouse.create(*LEDGERS.values())
    df = make_df(spark, LEDGER, [JANUARY])
    Warehouse(spark, warehouse.root).store(LEDGER, df)
    warehouse.store(LEDGERS["income"], df)
    with pytest.raises(ConcurrentWriteError):
        warehouse.store(LEDGER, df.limit(0))
    warehouse.refresh()
    assert [collect_amounts(warehouse.read(table)) for table in LEDGERS.values()] == [
        [1],
        [1],
    ]


def test_jobs_on_different_tables_can_publish_concurrently(spark, warehouse):
    tables = [replace(LEDGER, name=f"table_{i}") for i in range(8)]
    run_in_parallel(
        spark,
        *(partial(Warehouse(spark, warehouse.root).create, table) for table in tables),
    )
    warehouse.refresh()
    assert all(map(warehouse.has, tables))


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    outer_df = materialize(spark.range(3), "outer")
    with temporary_tables():
        (inner_file,) = materialize(spark.range(3).coalesce(1), "inner").inputFiles()
        assert get_checkpoint_dir(spark).removeprefix("file:") in inner_file
    assert not Path(inner_file.removeprefix("file://")).parent.exists()
    assert outer_df.count() == 3


def test_materialized_keeps_result_and_removes_intermediate_tables(spark):
    result = materialized("final")(
        lambda: materialize(spark.range(3), "step_towards_it")
    )()
    assert result.count() == 3
    assert not list(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).glob("step_towards_it*")
    )


def test_finds_latest_manifest_without_directory_listing(spark, warehouse, monkeypatch):
    warehouse.publish()
    monkeypatch.delattr(Storage, "last_name")
    for i in range(20):
        warehouse.publish(marks={"job": i})
        assert Warehouse(spark, warehouse.root).mark("job") == i


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/s"}
            )
        )
        == "hdfs:/s"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
