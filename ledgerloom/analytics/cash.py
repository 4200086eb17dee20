"""Cash flow over time, overall and per cash account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when

from ledgerloom.functions.amounts import safe_divide, total
from ledgerloom.functions.dates import month_start
from ledgerloom.operators.skew import spread
from ledgerloom.schemas import TOTAL


def compute_monthly_cash_flow(ledgers: DataFrame) -> DataFrame:
    """Compute income, expense, cumulative savings and savings rate for every month in the ledgers' date range."""
    monthly_totals = ledgers.groupBy(month_start().alias("month_start")).agg(
        _sum_amount_for_kind("income").alias("income"),
        _sum_amount_for_kind("expense").alias("expense"),
    )
    income, net = col("income"), col("net")
    return (
        _fill_missing_periods(monthly_totals, [], "month_start", "INTERVAL 1 MONTH")
        .withColumn("net", (income - col("expense")).cast(TOTAL))
        .withColumn(
            "cumulative_net", F.sum(net).over(Window.orderBy("month_start")).cast(TOTAL)
        )
        .withColumn("savings_rate", when(income > 0, safe_divide(net, income)))
    )


def compute_running_balances(ledgers: DataFrame) -> DataFrame:
    """Compute inflow, outflow and running balance per envelope for each day with transactions."""
    balance = F.sum(col("inflow") - col("outflow")).over(
        Window.partitionBy("envelope").orderBy("txn_date")
    )
    return (
        ledgers.groupBy("envelope", "txn_date")
        .agg(
            _sum_amount_for_kind("income").alias("inflow"),
            _sum_amount_for_kind("expense").alias("outflow"),
        )
        .withColumn("balance", balance.cast(TOTAL))
    )


def compute_rolling_spend(expense: DataFrame) -> DataFrame:
    """Compute daily spend over each envelope's date range, with rolling 7-day, 30-day and month-to-date totals."""
    daily_totals = expense.groupBy("envelope", "txn_date").agg(total().alias("amount"))
    # Both windows share a single sort on (envelope, month, day).
    envelope_window = Window.partitionBy("envelope").orderBy("month", "txn_date")
    month_window = Window.partitionBy("envelope", "month").orderBy("txn_date")
    running_frame = (Window.unboundedPreceding, Window.currentRow)

    def rolling_sum(n: int) -> Column:
        return (
            (col("cumulative") - lag("cumulative", n, 0).over(envelope_window))
            .cast(TOTAL)
            .alias(f"amount_{n}d")
        )

    return (
        _fill_missing_periods(
            spread(daily_totals, "envelope"), ["envelope"], "txn_date", "INTERVAL 1 DAY"
        )
        .withColumn("month", month_start())
        .withColumn(
            "cumulative",
            F.sum("amount").over(envelope_window.rowsBetween(*running_frame)),
        )
        .withColumn(
            "month_to_date",
            F.sum("amount").over(month_window.rowsBetween(*running_frame)).cast(TOTAL),
        )
        .select(
            "envelope",
            "txn_date",
            "amount",
            rolling_sum(7),
            rolling_sum(30),
            "month_to_date",
        )
    )


def _sum_amount_for_kind(kind: str) -> Column:
    return total(when(col("kind") == kind, col("amount")))


def _fill_missing_periods(
    totals: DataFrame, keys: list[str], period: str, step: str
) -> DataFrame:
    """Fill gaps in each time series with zero-valued rows for the missing periods."""
    measures = [name for name in totals.columns if name not in (*keys, period)]
    return (
        totals.withColumn(
            "next_period", lead(period).over(Window.partitionBy(*keys).orderBy(period))
        )
        .withColumn(
            "filled",
            expr(
                f"explode(sequence({period}, coalesce(next_period - {step}, {period}), {step}))"
            ),
        )
        .selectExpr(
            *keys,
            f"filled AS {period}",
            *(f"if(filled = {period}, {name}, 0) AS {name}" for name in measures),
        )
    )
