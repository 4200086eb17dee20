"""Data completeness reports: late-arriving rows and gaps in statement coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    last_day,
    when,
)

from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import month_start, utc_date
from ledgerloom.functions.labels import owner_folder


def late_rows(ledgers: DataFrame, closing_day: int = 8) -> DataFrame:
    """Summarise, per kind and month, the rows loaded on or after ``closing_day`` of the following month (UTC)."""
    load_date = utc_date("loaded_at")
    is_late = load_date >= date_add(last_day("txn_date"), closing_day)
    return ledgers.groupBy("kind", month_start().alias("month_start")).agg(
        count("*").alias("row_count"),
        total().alias("amount"),
        count_if(is_late).alias("late_rows"),
        total(when(is_late, col("amount"))).alias("late_amount"),
        F.max(datediff(load_date, "txn_date")).alias("max_lag_days"),
    )


def find_coverage_gaps(ledgers: DataFrame, min_days: int = 21) -> DataFrame:
    """Find gaps of at least ``min_days`` days with no transactions in each owner's history."""
    previous_date = lag("txn_date").over(
        Window.partitionBy("folder").orderBy("txn_date")
    )
    return (
        ledgers.select(owner_folder(col("source_file")).alias("folder"), "txn_date")
        .distinct()
        .select(
            "folder",
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("txn_date", 1).alias("gap_end"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("gap_days") >= min_days)
    )
