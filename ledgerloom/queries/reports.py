"""Reports, approximate aggregations and ML models built on the ledgers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import (
    cash,
    completeness,
    linking,
    payments,
    sketches,
    spending,
)
from ledgerloom.plans import models
from ledgerloom.schemas import LEDGERS
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.warehouse import Warehouse


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly income, expenses and cumulative savings."""
    return cash.compute_monthly_cash_flow(_read_ledgers(spark, data_dir))


def envelope_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cash account's daily inflow, outflow and running balance."""
    return cash.compute_running_balances(_read_ledgers(spark, data_dir))


def rolling_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cash account's daily spending and rolling totals, filling in missing dates."""
    return cash.compute_rolling_spend(_read_expense_ledger(spark, data_dir))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending by category and period, with subtotals."""
    return spending.build_expense_rollup(_read_ledgers(spark, data_dir))


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly spending with the month's total, the prior month and the prior year."""
    return spending.compare_category_spending(_read_expense_ledger(spark, data_dir))


def split_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spending, allocating each payment across all of its categories."""
    return spending.compute_allocated_category_totals(
        _read_expense_ledger(spark, data_dir)
    )


def top_payees_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payees by amount for each month and category."""
    return spending.get_top_payees(_read_ledgers(spark, data_dir))


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each monthly total was loaded after the month-end close."""
    return completeness.late_rows(_read_ledgers(spark, data_dir))


def ledger_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long gaps in an owner's transaction history, which suggest that a statement was never loaded."""
    return completeness.find_coverage_gaps(_read_ledgers(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly bills and subscriptions, with the next due date for each."""
    return payments.detect_monthly_bills(_read_expense_ledger(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses that duplicate a charge from the previous three days."""
    return payments.find_duplicate_charges(_read_expense_ledger(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match income rows to the earlier expenses that they appear to refund."""
    return payments.refunds(_read_ledgers(spark, data_dir))


def unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses that are high outliers for their category."""
    return payments.find_expense_outliers(_read_expense_ledger(spark, data_dir))


def linked_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cash accounts that are linked by shared payments."""
    return linking.group_linked_accounts(_read_ledgers(spark, data_dir))


def payee_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each payee under a canonical name."""
    return linking.group_payee_variants(_read_ledgers(spark, data_dir))


def approx_distinct_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payee and cash account counts per period, for sizing the dimensions."""
    return sketches.estimate_distinct_labels(_read_ledgers(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per category."""
    return sketches.estimate_amount_quantiles(_read_ledgers(spark, data_dir))


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent labels in the expense ledger, with approximate counts."""
    return sketches.estimate_frequent_labels(_read_expense_ledger(spark, data_dir))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a predicted category for each uncategorised or held-out expense, and the holdout accuracy."""
    return models.store_suggestions(_create_expense_warehouse(spark, data_dir))


def forecast_category_spend(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Write each category's three-month forecast from ``cutoff``, and the forecast and baseline errors."""
    return models.store_forecasts(_create_expense_warehouse(spark, data_dir), cutoff)


def segment_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently used cash accounts into six segments and write the assignments, sizes and mean profiles."""
    return models.store_segments(_create_expense_warehouse(spark, data_dir))


def _create_expense_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Dataset(spark, data_dir).trial_warehouse(LEDGERS["expense"])


def _read_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).ledgers()


def _read_expense_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(LEDGERS["expense"])
