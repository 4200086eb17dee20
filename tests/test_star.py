from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.errors import ConstraintError
from ledgerloom.operators.checks import (
    Between,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    run_checks,
)
from ledgerloom.plans.marts import publish_marts
from ledgerloom.plans.quality import check_warehouse, quarantine_facts, read_models
from ledgerloom.plans.star import (
    add_new_members,
    read_dimensions,
    read_facts,
    rebuild_star,
)
from ledgerloom.queries.quality import quality_violations
from ledgerloom.schemas import CHECKED_FACTS, DIMENSION_TABLES, FACTS
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.star.dimensions import assign_member_ids
from ledgerloom.star.expectations import STAR_CHECKS
from tests.building import entry, populate_ledgers, make_df
from tests.comparing import assert_same_rows, to_multiset, run_sql

COLUMNS = (
    "kind",
    "day",
    "payee",
    "category",
    "envelope",
    "amount",
    "payee_id",
    "category_id",
    "envelope_id",
)
ROWS = [
    entry(**dict(zip(COLUMNS, values)))
    for values in (
        ("expense", "2024-01-01", "Shop", "Еда", "Card", 10, 1, 1, 2),
        ("expense", "2024-01-01", "Shop ", "Еда", "Card", 20, None, 1, 2),
        ("expense", "2024-01-02", "Both", "Еда, Дом", "", 30, None, 1, 1),
        ("expense", "2024-02-01", "A, B", "Ёлка", "", 40, None, None, 1),
        ("expense", "2024-02-01", "A, B", "еда", "", 40, None, None, 1),
        ("expense", "2025-01-01", None, "Ёлка", "Cash", 5, None, None, None),
        ("income", "2024-01-05", "Both", "Зарплата", "Card", 100, None, None, 2),
    )
]

# Each case is (model, invalid row to inject, checks expected to fail).
FAULTS = [
    (
        "stage_expense",
        "DATE '2024-01-01', 1, 1, 1, 0",
        {("between", "amount"), ("expression", "amount")},
    ),
    (
        "stage_income",
        "NULL, NULL, NULL, NULL, NULL",
        {("not_null", "txn_date"), ("not_null", "amount")},
    ),
    (
        "stage_expense",
        "DATE '2024-01-01', -1, NULL, NULL, 1",
        {("relationship", "payee_id")},
    ),
    ("stage_payee", "2, 'Shop'", {("unique", "payee")}),
    ("stage_category", "0, 'еда'", {("between", "category_id")}),
    (
        "stage_envelope",
        "1, NULL",
        {("unique", "envelope_id"), ("not_null", "envelope")},
    ),
    ("expense_by_month", "2024, 1, 5", {("unique_combination", "txn_year,txn_month")}),
    ("income_by_month", "2024, 13, 5", {("between", "txn_month")}),
]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    populate_ledgers(warehouse, ROWS)
    rebuild_star(warehouse)
    return warehouse


def test_builds_dimension_members_and_resolves_foreign_keys(star):
    members = {name: dict(df.collect()) for name, df in read_dimensions(star).items()}
    assert members == {
        "payee": {1: "Shop"},
        "category": {1: "Еда"},
        "envelope": {1: "", 2: "Card"},
    }
    assert_same_rows(read_facts(star), ROWS)


@pytest.mark.parametrize(("collation", "expected"), [(None, "ЁЕЖа"), ("ru", "аЕЁЖ")])
def test_member_ids_follow_code_point_or_collation_order(spark, collation, expected):
    names_df = spark.createDataFrame(
        [("payee", name) for name in "ЖаЁЕ"], "dimension string, member_name string"
    )
    members_df = assign_member_ids(names_df, collation)
    assert {row.member_id: row.member_name for row in members_df.collect()} == dict(
        enumerate(expected, 1)
    )


def test_views_are_sorted_and_reflect_rebuild_without_stale_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog="following")
    views = publish_marts(warehouse)
    assert spark.table(views["expense_by_day"]).collect() == []
    populate_ledgers(
        warehouse, [entry(amount, "2020-01-01", payee="Earlier") for amount in (1, 2)]
    )
    rebuild_star(warehouse)
    assert spark.table(views["expense_by_day"]).collect() == [(date(2020, 1, 1), 3)]

    reopened = Warehouse(spark, str(tmp_path))
    populate_ledgers(reopened, ROWS)
    rebuild_star(reopened)
    assert_same_rows(read_facts(reopened), ROWS)
    assert [row.amount for row in spark.table(views["expense_by_day"]).collect()] == [
        30,
        30,
        80,
        5,
    ]
    assert spark.table(views["expense_by_month"]).collect() == [
        (2024, 1, 60),
        (2024, 2, 80),
        (2025, 1, 5),
    ]
    assert spark.table(views["income_by_month"]).collect() == [(2024, 1, 100)]


def test_duplicate_ledger_key_aborts_rebuild(spark, warehouse):
    populate_ledgers(warehouse, [*ROWS, ROWS[-1]])
    with pytest.raises(ConstraintError, match="raw_income"):
        rebuild_star(warehouse)
    reopened = Warehouse(spark, warehouse.root)
    assert (
        read_facts(reopened).isEmpty() and read_dimensions(reopened)["payee"].isEmpty()
    )


def test_add_new_members_is_idempotent(spark, warehouse):
    populate_ledgers(warehouse, ROWS)
    envelope_table = DIMENSION_TABLES["envelope"]
    warehouse.store(
        envelope_table,
        make_df(spark, envelope_table, [{"envelope_id": 7, "envelope": "Card"}]),
    )
    expected = {
        ("payee", 1, "Shop"),
        ("category", 1, "Еда"),
        ("envelope", 7, "Card"),
        ("envelope", 8, ""),
    }
    assert to_multiset(add_new_members(warehouse)) == {
        (*member, member[1] != 7): 1 for member in expected
    }
    assert to_multiset(add_new_members(warehouse)) == {
        (*member, False): 1 for member in expected
    }


def test_valid_star_schema_passes_all_checks(star):
    report = check_warehouse(star)
    assert report.passed
    assert (
        len(to_multiset(report.results, ["model", "check_name", "column_name"])) == 48
    )


@pytest.mark.parametrize(("model", "row", "failing"), FAULTS)
def test_invalid_row_fails_only_expected_checks(spark, star, model, row, failing):
    models = read_models(star)
    models[model] = models[model].union(spark.sql(f"SELECT {row}"))
    failed_df = run_checks(models, STAR_CHECKS).filter("NOT passed").drop("passed")
    assert to_multiset(failed_df) == {(model, *check, 1): 1 for check in failing}
    violation_counts = {
        (check.name, check.column): check.violations(models).count()
        for check in STAR_CHECKS
        if check.model == model
    }
    assert {
        check: count for check, count in violation_counts.items() if count
    } == dict.fromkeys(failing, 1)


def test_checks_can_be_declared_for_any_table(spark):
    models = {
        "t": spark.sql(
            "VALUES (1, NULL), (1, NULL), (NULL, 1), (2, 5), (3, 5), (3, 5), (3, 6) AS t(a, b)"
        ),
        "parent": spark.sql("VALUES (1.00), (2.00), (2.00), (NULL) AS parent(id)"),
    }
    expected = {
        NotNull("t", "a"): 1,
        Unique("t", "b"): 1,
        UniqueCombination("t", "a,b"): 2,
        Between("t", "a", 1, 3, strictly=True): 5,
        Between("t", "b", high=5): 1,
        Relationship("t", "a", "parent", "id"): 3,
    }
    report_df = run_checks(models, list(expected))
    assert to_multiset(report_df) == {
        ("t", check.name, check.column, count, False): 1
        for check, count in expected.items()
    }
    assert {check: check.violations(models).count() for check in expected} == expected


def test_violation_counts_reconcile_with_quality_report(spark, sample_dir):
    violations_df = quality_violations(spark, sample_dir)
    totals_df = violations_df.groupBy("model", "check_name", "column_name").agg(
        F.sum("failures").alias("failures")
    )
    assert_same_rows(
        totals_df, run_sql(sample_dir, "SELECT * FROM quality_report WHERE NOT passed")
    )
    assert_same_rows(
        violations_df.filter("check_name = 'relationship'").drop("check_name"),
        run_sql(sample_dir, "SELECT * FROM relationship_violations"),
    )


def test_union_of_valid_and_quarantined_facts_equals_input(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    warehouse = dataset.trial_warehouse(*FACTS.values(), *DIMENSION_TABLES.values())
    quarantined_df = quarantine_facts(warehouse)
    valid_df = warehouse.read(CHECKED_FACTS)
    assert_same_rows(
        valid_df.union(quarantined_df.select(*valid_df.columns)), dataset.facts()
    )
