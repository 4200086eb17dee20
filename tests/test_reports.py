"""Boundary tests for the report rules, using inputs small enough to verify by hand."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate

from ledgerloom.analytics import cash, completeness, linking, payments, spending
from ledgerloom.operators.tagging import union_tagged
from ledgerloom.schemas import LEDGERS
from tests.building import entry, make_df
from tests.comparing import to_multiset


def make_ledgers_df(spark, rows):
    dfs_by_kind = {
        kind: make_df(spark, table, [row for row in rows if row["kind"] == kind])
        for kind, table in LEDGERS.items()
    }
    return union_tagged(dfs_by_kind, "kind")


def day(offset: int) -> str:
    """Return the ISO date `offset` days after 31 January 2024."""
    return str(date(2024, 1, 31) + timedelta(days=offset))


def test_monthly_bill_requires_six_dates_and_75_percent_monthly_intervals(spark):
    intervals = {
        "just regular": [26, 35, 30, 30, 30, 30, 25, 36],
        "just irregular": [26, 35, 30, 30, 30, 25, 36],
        "five dates": [30, 30, 30, 30],
        None: [30, 30, 30, 30, 30],
    }
    rows = [
        entry(amount, day(-days_back), payee=payee)
        for payee in intervals
        for days_back in accumulate(intervals[payee], initial=0)
        for amount in (5, 6, -1)
    ]
    bills = to_multiset(
        payments.detect_monthly_bills(make_ledgers_df(spark, rows)),
        ["payee", "payment_days", "last_amount", "next_due"],
    )
    assert bills == {("just regular", 9, 11, date(2024, 2, 29)): 1}


def test_flags_duplicate_charges_one_to_three_days_apart(spark):
    charges = [(0, "А"), (0, "Б"), (3, "В"), (7, "Г")]
    rows = [
        entry(5, day(offset), payee="Лавка", category=category)
        for offset, category in charges
    ]
    duplicates_df = payments.find_duplicate_charges(make_ledgers_df(spark, rows))
    assert to_multiset(
        duplicates_df, ["category", "earlier_charges", "previous_date"]
    ) == {("В", 2, date(2024, 1, 31)): 1}


def test_refund_matches_latest_expense_within_thirty_days(spark):
    rows = [
        entry(5, day(offset), payee="Лавка", category=category)
        for offset, category in [(-1, "А"), (0, "В"), (0, "Б")]
    ]
    rows += [
        entry(5, day(offset), payee="Лавка", kind="income")
        for offset in (-2, 0, 30, 31)
    ]
    refunds_df = payments.refunds(make_ledgers_df(spark, rows))
    assert to_multiset(refunds_df, ["expense_category", "days_between"]) == {
        ("Б", 0): 1,
        ("Б", 30): 1,
    }


def test_expense_outlier_requires_thirty_rows_and_over_ten_median_deviations(spark):
    amounts = [*range(1, 29), "85.00", "85.01"]
    rows = [entry(amount) for amount in amounts] + [
        entry(amount, category="Мало") for amount in [*range(1, 29), 999]
    ]
    outliers_df = payments.find_expense_outliers(make_ledgers_df(spark, rows))
    assert to_multiset(
        outliers_df, ["amount", "median_amount", "median_deviation"]
    ) == {(Decimal("85.01"), 15, 7): 1}


def test_allocates_rounding_remainder_of_negative_amount_to_first_category(spark):
    totals_df = spending.compute_allocated_category_totals(
        make_ledgers_df(spark, [entry("-1.01", category=", Б,  А, Б, В")])
    )
    assert {row.category: str(row.amount) for row in totals_df.collect()} == {
        "Б": "-0.35",
        "А": "-0.33",
        "В": "-0.33",
    }


def test_cash_flow_fills_empty_months(spark):
    rows = [
        entry(40, "2023-12-31", kind="income"),
        entry(10, "2023-12-01"),
        entry(50, "2024-02-29"),
    ]
    cash_flow_df = cash.compute_monthly_cash_flow(make_ledgers_df(spark, rows))
    assert to_multiset(cash_flow_df, ["net", "cumulative_net", "savings_rate"]) == {
        (30, 30, 0.75): 1,
        (0, 30, None): 1,
        (-50, -20, None): 1,
    }


def test_late_arrival_cutoff_is_start_of_eighth_day_of_next_month(spark):
    cutoff = datetime(2024, 2, 8, tzinfo=UTC)
    rows = [
        entry(1, loaded_at=cutoff - timedelta(microseconds=1)),
        entry(2, loaded_at=cutoff),
    ]
    late_arrivals_df = completeness.late_rows(make_ledgers_df(spark, rows))
    assert to_multiset(
        late_arrivals_df, ["late_rows", "late_amount", "max_lag_days"]
    ) == {(1, 2, 38): 1}


def test_coverage_gap_requires_twenty_one_empty_days_in_both_ledgers(spark):
    rows = [entry(day=day(0)), entry(day=day(21), kind="income"), entry(day=day(43))]
    assert to_multiset(
        completeness.find_coverage_gaps(make_ledgers_df(spark, rows))
    ) == {("", date(2024, 2, 22), date(2024, 3, 13), 21): 1}


def test_groups_payee_variants_transitively_except_short_and_non_alphabetic_names(
    spark,
):
    names = [
        "Пекарня Ёж",
        "ПЕКАРНЯ-ЕЖ",
        "Пекарня Уж",
        "Пекарня Уж",
        "Пекарня Ужи",
        "abcdefg",
        "abcdefgh",
        "!",
        "?",
    ]
    groups_df = linking.group_payee_variants(
        make_ledgers_df(spark, [entry(payee=name) for name in names])
    )
    expected = {
        name: ("Пекарня Уж", 4) if name.startswith("П") else (name, 1) for name in names
    }
    assert {
        row.payee: (row.canonical_payee, row.group_size) for row in groups_df.collect()
    } == expected
