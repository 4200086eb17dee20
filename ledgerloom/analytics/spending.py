"""Spending reports by category and payee."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    row_number,
)

from ledgerloom.functions.amounts import safe_divide, total
from ledgerloom.functions.dates import enclosing_periods, month_index, month_start
from ledgerloom.functions.labels import (
    CATEGORY_SEPARATOR,
    primary_category,
    split_names,
)
from ledgerloom.operators.skew import lookup
from ledgerloom.schemas import TOTAL
from ledgerloom.scratch import materialize
from ledgerloom.star.dimensions import select_member_names


def compute_monthly_category_totals(expense: DataFrame) -> DataFrame:
    """Compute total spend per primary category and month."""
    group_keys = (
        primary_category().alias("category"),
        month_start().alias("month_start"),
    )
    return expense.groupBy(*group_keys).agg(total().alias("amount"))


def compare_category_spending(expense: DataFrame) -> DataFrame:
    """Return monthly spend per category with its share of the month's total and prior-month and prior-year amounts."""
    monthly_totals = expense.groupBy(month_start().alias("month_start")).agg(
        total().alias("month_total")
    )
    category_window = Window.partitionBy("category").orderBy(month_index("month_start"))

    def lag_amount(months: int) -> Column:
        return F.max("amount").over(category_window.rangeBetween(-months, -months))

    return lookup(
        compute_monthly_category_totals(expense), monthly_totals, "month_start", "inner"
    ).select(
        "category",
        "month_start",
        "amount",
        safe_divide(col("amount"), col("month_total")).alias("month_share"),
        lag_amount(1).alias("prior_month_amount"),
        lag_amount(12).alias("prior_year_amount"),
    )


def compute_allocated_category_totals(expense: DataFrame) -> DataFrame:
    """Compute monthly category totals, allocating each payment equally across its categories.

    Allocations are in whole kopecks and the remainder goes to the first category, so totals are preserved.
    """
    return (
        expense.select(
            month_start().alias("month_start"),
            expr("bigint(amount * 100) AS kopecks"),
            split_names("category", CATEGORY_SEPARATOR).alias("names"),
        )
        .selectExpr(
            "*",
            "greatest(size(names), 1) AS shares",
            "posexplode_outer(names) AS (place, name)",
        )
        .groupBy("month_start", expr("coalesce(name, '') AS category"))
        .agg(
            expr(
                "sum((kopecks div shares + if(place > 0, 0, kopecks % shares)) * 0.01)"
            )
            .cast(TOTAL)
            .alias("amount"),
            count("*").alias("txn_count"),
            expr("count_if(shares > 1) AS shared_count"),
        )
    )


def build_expense_rollup(ledgers: DataFrame) -> DataFrame:
    """Roll up expense facts by category member and by month, year and all time, with subtotals."""
    return (
        _aggregate_by_dimensions(ledgers, "left")
        .withColumn("period", explode(enclosing_periods("month_start")))
        .withColumn(
            "category", expr("explode(array(coalesce(category, '(none)'), '(all)'))")
        )
        .groupBy("period", "category")
        .agg(
            total().alias("amount"),
            F.sum("txn_count").alias("txn_count"),
            count_distinct("payee").alias("payee_count"),
        )
    )


def get_top_payees(ledgers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` payee members by amount for each month and category member.

    Spark applies the limit in each task before the shuffle, so a large category is never ranked in full.
    """
    rank_window = Window.partitionBy("month_start", "category").orderBy(
        desc("amount"), "payee"
    )
    return (
        _aggregate_by_dimensions(ledgers, "inner")
        .select(
            "month_start",
            "category",
            row_number().over(rank_window).alias("place"),
            "payee",
            "amount",
            "txn_count",
        )
        .filter(col("place") <= top_n)
    )


def _aggregate_by_dimensions(ledgers: DataFrame, how: str) -> DataFrame:
    """Sum monthly expense by category and payee. Labels not in a dimension become null, or are dropped if ``inner``.

    Member names are natural keys, so there is no need to generate surrogate keys here.
    """
    totals = (
        ledgers.filter("kind = 'expense'")
        .groupBy(
            month_start().alias("month_start"),
            primary_category().alias("category"),
            "payee",
        )
        .agg(total().alias("amount"), count("*").alias("txn_count"))
    )
    members_by_dimension = {
        # Materialize the small category table so Spark knows its size early enough to avoid shuffling the totals.
        "category": materialize(
            select_member_names(ledgers, ["category"]), "categories"
        ),
        "payee": select_member_names(ledgers, ["payee"]),
    }
    for dimension, members in members_by_dimension.items():
        joined = lookup(
            totals,
            members.selectExpr(f"member_name AS {dimension}", "member_name"),
            dimension,
            how,
        )
        totals = joined.drop(dimension).withColumnRenamed("member_name", dimension)
    return totals
