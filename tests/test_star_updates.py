"""Tests for incrementally updating the star schema after loads and for reopening a warehouse."""

from decimal import Decimal

from ledgerloom.plans.load import apply_loads
from ledgerloom.plans.star import read_dimensions, read_facts, rebuild_star, update_star
from ledgerloom.queries import modelling
from ledgerloom.schemas import FACTS, LEDGERS
from ledgerloom.sources.warehouse import DATA_FILE_COLUMN
from tests.awkward import random_tables, write_dataset
from tests.building import (
    entry,
    populate_ledgers,
    make_parsed_rows,
    make_queue,
    make_request,
)
from tests.comparing import assert_same_rows, to_multiset, records, run_sql


def test_update_preserves_member_ids_and_rewrites_only_changed_facts(spark, warehouse):
    near_duplicates = [
        entry(1, payee="Stays", category=category, source_file=category)
        for category in ("a", "b")
    ]
    other_rows = [
        entry(2, "2024-02-01", payee="Stays"),
        entry(3, "2024-03-01", payee="Zenith"),
        entry(4, "2024-04-01", payee="Zenith", source_file="b"),
        entry(5, "2024-05-01", payee="Arrives"),
    ]
    populate_ledgers(warehouse, near_duplicates + other_rows)
    rebuild_star(warehouse)
    files_before = to_multiset(
        warehouse.locate(FACTS["expense"]), ["amount", DATA_FILE_COLUMN]
    )
    apply_loads(
        warehouse,
        make_queue(
            spark,
            [make_request(1, "b")],
            make_parsed_rows(1, entry(6, "2024-06-01", payee="Arrives")),
        ),
    )

    update_star(warehouse)
    files_after = to_multiset(
        warehouse.locate(FACTS["expense"]), ["amount", DATA_FILE_COLUMN]
    )
    assert [amount for amount, _ in files_before & files_after] == [2]
    update_star(warehouse)
    assert (
        to_multiset(warehouse.locate(FACTS["expense"]), ["amount", DATA_FILE_COLUMN])
        == files_after
    )
    assert to_multiset(read_dimensions(warehouse)["payee"]) == {
        (1, "Stays"): 1,
        (3, "Arrives"): 1,
    }
    assert to_multiset(read_facts(warehouse), ["amount", "payee_id"]) == dict.fromkeys(
        [(1, 1), (2, 1), (3, None), (5, 3), (6, 3)], 1
    )


def test_incremental_update_matches_full_rebuild_except_for_surrogate_keys(
    spark, tmp_path
):
    data_dir = write_dataset(tmp_path / "before", random_tables(seed=9))
    loaded_rows = records(run_sql(data_dir, "SELECT * FROM load_ledgers"))
    ledgers = {
        table: [row for row in loaded_rows if row["kind"] == kind]
        for kind, table in LEDGERS.items()
    }
    rebuilt = run_sql(
        write_dataset(tmp_path / "after", ledgers), "SELECT * FROM build_star"
    )
    updated_df = modelling.propagate_loads_to_star(spark, data_dir)
    assert_same_rows(updated_df.drop("payee_id", "category_id", "envelope_id"), rebuilt)


def test_reopened_warehouse_exposes_tables_and_live_views(spark, sample_dir):
    table_stats = {
        row[:4]: row[4:]
        for row in modelling.reopen_warehouse(spark, sample_dir).collect()
    }

    def get_expected_stats(
        table: str, amount: str = "sum(amount)", count: str = "*"
    ) -> tuple[int, Decimal | None]:
        return tuple(
            run_sql(sample_dir, f"SELECT count({count}), {amount} FROM {table}")
            .to_pylist()[0]
            .values()
        )

    assert len(table_stats) == 20
    for open_number, fact_table, payee_table in [
        (1, "stage_expense", "stage_payee"),
        (2, "raw_expense", "dim_payee"),
    ]:
        assert table_stats[
            open_number, "raw", "raw_income", False
        ] == get_expected_stats("raw_income")
        assert table_stats[
            open_number, "stage", "stage_payee", False
        ] == get_expected_stats(payee_table, amount="NULL")
        assert table_stats[
            open_number, "stage", "stage_expense", False
        ] == get_expected_stats(fact_table)
        assert table_stats[
            open_number, "datamarts", "expense_by_day", True
        ] == get_expected_stats(fact_table, count="DISTINCT txn_date")
