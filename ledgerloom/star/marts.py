"""Daily and monthly aggregates for reporting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ledgerloom.functions.dates import month_start
from ledgerloom.operators.tagging import explode_tagged
from ledgerloom.schemas import TOTAL

PERIOD_KEY = ("mart", "period_start")

DAILY_TOTALS_SQL = """
SELECT txn_date, sum(amount) AS amount
FROM {facts}
GROUP BY txn_date
ORDER BY txn_date
"""
MONTHLY_TOTALS_SQL = """
SELECT year(txn_date) AS txn_year, month(txn_date) AS txn_month, sum(amount) AS amount
FROM {facts}
GROUP BY year(txn_date), month(txn_date)
ORDER BY txn_year, txn_month
"""


@dataclass(frozen=True)
class Mart:
    """A data mart that totals one kind of fact by day or by calendar month."""

    name: str
    kind: str
    monthly: bool

    @property
    def sql(self) -> str:
        """The mart's SQL template, with a ``{facts}`` placeholder for the source table."""
        return MONTHLY_TOTALS_SQL if self.monthly else DAILY_TOTALS_SQL

    def over(self, facts: DataFrame) -> DataFrame:
        """Compute the mart in ascending period order from any DataFrame with ``txn_date`` and ``amount``."""
        return facts.sparkSession.sql(self.sql, facts=facts)

    def by_period_start(self, rows: DataFrame) -> DataFrame:
        """Convert the mart's rows to (period_start, amount), a common schema for combining marts."""
        start_expr = "make_date(txn_year, txn_month, 1)" if self.monthly else "txn_date"
        return rows.selectExpr(f"{start_expr} AS period_start", "amount")


EXPENSE_BY_DAY = Mart("expense_by_day", "expense", monthly=False)
EXPENSE_BY_MONTH = Mart("expense_by_month", "expense", monthly=True)
INCOME_BY_MONTH = Mart("income_by_month", "income", monthly=True)
MARTS = (EXPENSE_BY_DAY, EXPENSE_BY_MONTH, INCOME_BY_MONTH)


def sum_by_period(rows: DataFrame, **measures: Column) -> DataFrame:
    """Sum ``measures`` by mart and period in a single pass over expense and income rows."""
    date, kind = col("txn_date"), col("kind")
    period_starts = {
        mart.name: when(kind == mart.kind, month_start() if mart.monthly else date)
        for mart in MARTS
    }
    return (
        rows.select(
            explode_tagged(period_starts, *PERIOD_KEY),
            *(value.alias(name) for name, value in measures.items()),
        )
        .filter("period_start IS NOT NULL")
        .groupBy(*PERIOD_KEY)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def period_totals(rows: DataFrame, **measures: Column) -> DataFrame:
    """Compute the total amount, row count and sums of any extra ``measures`` by mart and period."""
    return sum_by_period(rows, amount=col("amount"), txn_count=lit(1), **measures)


def compute_period_changes(totals: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the old and new totals (null if empty) of periods with inserted or deleted ledger keys.

    New totals are computed incrementally from stored totals and deltas, without re-aggregating unchanged rows.
    """
    is_insert = col("old").isNull()
    deltas = sum_by_period(
        transitions.filter("(old IS NULL) != (new IS NULL)"),
        rows_added=is_insert.cast("int"),
        rows_removed=(~is_insert).cast("int"),
        difference=when(is_insert, col("amount")).otherwise(-col("amount")),
    )
    return (
        deltas.join(totals, list(PERIOD_KEY), "left")
        .withColumn(
            "new_count", expr("coalesce(txn_count, 0) + rows_added - rows_removed")
        )
        .select(
            *PERIOD_KEY,
            "rows_added",
            "rows_removed",
            col("amount").alias("old_amount"),
            expr("if(new_count > 0, coalesce(amount, 0) + difference, NULL)")
            .cast(TOTAL)
            .alias("new_amount"),
            "new_count",
        )
    )
