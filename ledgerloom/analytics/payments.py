"""Detect payment patterns: recurring bills, duplicate charges, refunds and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    last,
    max_by,
    unix_date,
)

from ledgerloom.functions.amounts import total
from ledgerloom.functions.labels import primary_category
from ledgerloom.operators.medians import exact_medians
from ledgerloom.operators.skew import lookup
from ledgerloom.schemas import LEDGER_KEY, TOTAL
from ledgerloom.scratch import materialize

# Rows that match on these columns are treated as the same charge.
CHARGE_KEY = ("amount", "envelope", "payee")
_IS_CHARGE = "payee IS NOT NULL AND amount > 0"


def detect_monthly_bills(
    expense: DataFrame,
    min_dates: int = 6,
    gap_days: tuple[int, int] = (26, 35),
    min_monthly_ratio: float = 0.75,
) -> DataFrame:
    """Find payment series where at least ``min_monthly_ratio`` of the gaps are about a month, with next due dates."""
    series_key = ("payee", "category", "envelope")
    gap = datediff(
        "txn_date",
        lag("txn_date").over(Window.partitionBy(*series_key).orderBy("txn_date")),
    )
    payment_days = col("payment_days")
    return (
        expense.filter(_IS_CHARGE)
        .groupBy(*series_key, "txn_date")
        .agg(total().alias("amount"))
        .withColumn("is_monthly", gap.between(*gap_days))
        .groupBy(*series_key)
        .agg(
            count("*").alias("payment_days"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            max_by("amount", "txn_date").alias("last_amount"),
            count_if("is_monthly").alias("monthly_gaps"),
        )
        .filter(
            (payment_days >= min_dates)
            & (col("monthly_gaps") >= min_monthly_ratio * (payment_days - 1))
        )
        .drop("monthly_gaps")
        .withColumn("next_due", add_months("last_date", 1))
    )


def find_duplicate_charges(expense: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Find expenses that duplicate a charge from the preceding ``lookback_days`` days."""
    charges = expense.filter(_IS_CHARGE)
    lookback_window = (
        Window.partitionBy(*CHARGE_KEY).orderBy("day").rangeBetween(-lookback_days, -1)
    )
    duplicate_keys = (
        charges.groupBy(*CHARGE_KEY, "txn_date")
        .count()
        .withColumn("day", unix_date("txn_date"))
        .select(
            *CHARGE_KEY,
            "txn_date",
            F.sum("count").over(lookback_window).alias("earlier_charges"),
            F.max("txn_date").over(lookback_window).alias("previous_date"),
        )
        .filter("earlier_charges > 0")
    )
    duplicates = lookup(charges, duplicate_keys, [*CHARGE_KEY, "txn_date"], "inner")
    return duplicates.select(*LEDGER_KEY, "payee", "earlier_charges", "previous_date")


def refunds(ledgers: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Find income rows that match a recent expense on ``CHARGE_KEY``, each joined to the latest matching expense."""
    charges = ledgers.filter(_IS_CHARGE)
    expense = expr(
        "if(expense_category IS NULL, NULL, struct(txn_date AS expense_date, expense_category))"
    )
    latest_expense = last(expense, ignorenulls=True).over(
        Window.partitionBy(*CHARGE_KEY).orderBy("txn_date")
    )
    matches = (
        charges.groupBy(*CHARGE_KEY, "txn_date")
        .agg(
            expr("min(category) FILTER (WHERE kind = 'expense') AS expense_category"),
            expr("bool_or(kind = 'income') AS has_income"),
        )
        .withColumn("latest", latest_expense)
        .filter("has_income")
        .selectExpr(
            *CHARGE_KEY,
            "txn_date",
            "latest.*",
            "datediff(txn_date, latest.expense_date) AS days_between",
        )
        .filter(col("days_between") <= lookback_days)
    )
    refund_rows = lookup(
        charges.filter("kind = 'income'"), matches, [*CHARGE_KEY, "txn_date"], "inner"
    )
    return refund_rows.select(
        *LEDGER_KEY, "payee", "expense_date", "expense_category", "days_between"
    )


def find_expense_outliers(
    expense: DataFrame, mad_threshold: int = 10, min_rows: int = 30
) -> DataFrame:
    """Find expenses more than ``mad_threshold`` median absolute deviations (MAD) above their category's median.

    Uses medians because the outliers themselves would skew a mean.
    """
    rows = expense.withColumn("first_category", primary_category())
    amount_counts = rows.groupBy("first_category", col("amount").alias("value")).agg(
        count("*").alias("copies")
    )
    amount_counts = materialize(amount_counts, "amounts")
    medians = exact_medians(amount_counts, "first_category").filter(
        col("row_count") >= min_rows
    )
    medians = materialize(
        medians.selectExpr("first_category", "median AS median_amount"), "medians"
    )

    amounts_with_median = lookup(amount_counts, medians, "first_category", "inner")
    deviations = amounts_with_median.withColumn(
        "value", expr("abs(value - median_amount)")
    )
    mads = exact_medians(deviations, "first_category").withColumn(
        "median_deviation", col("median").cast(TOTAL)
    )
    category_stats = materialize(
        medians.join(mads.filter("median_deviation > 0"), "first_category"), "norms"
    )
    return (
        lookup(rows, category_stats, "first_category", "inner")
        .filter(
            expr("amount - median_amount") > mad_threshold * col("median_deviation")
        )
        .select(*LEDGER_KEY, "payee", "median_amount", "median_deviation")
    )
