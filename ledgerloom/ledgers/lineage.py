"""Reconcile the statements referenced by the ledgers with those in the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerloom.ledgers.queue import replicate_per_kind, is_invalid, fill_null_keys
from ledgerloom.operators.skew import lookup
from ledgerloom.schemas import MATCH_KEY, ROW_KEY


def get_statement_status(files: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Classify each listed or loaded file as 'new', 'changed' since its last load, 'current' or 'missing'."""
    load_stats = ledgers.groupBy("source_file").agg(
        count("*").alias("rows"), F.max("loaded_at").alias("last_loaded_at")
    )
    return files.join(load_stats, "source_file", "full").selectExpr(
        "source_file",
        "last_modified",
        "coalesce(rows, 0) AS ledger_rows",
        "last_loaded_at",
        """CASE WHEN last_modified IS NULL THEN 'missing'
                WHEN rows IS NULL THEN 'new'
                WHEN last_modified > last_loaded_at THEN 'changed'
                ELSE 'current' END AS status""",
    )


def reconcile_with_ledgers(
    statements: DataFrame, transactions: DataFrame, ledgers: DataFrame
) -> DataFrame:
    """Count keys by ownership per statement and kind, plus stale rows the statement owns but no longer contains."""
    statement_key = ["source_file", "kind"]
    keys = (
        fill_null_keys(transactions.filter(~is_invalid()))
        .select("source_file", *ROW_KEY)
        .distinct()
    )
    key_counts = (
        lookup(
            keys, ledgers.select(*ROW_KEY, col("source_file").alias("owner")), MATCH_KEY
        )
        .groupBy(*statement_key)
        .agg(
            expr("count_if(owner = source_file) AS owned_keys"),
            expr("count_if(owner != source_file) AS elsewhere_keys"),
            expr("count_if(owner IS NULL) AS absent_keys"),
        )
    )
    stored_counts = ledgers.groupBy(*statement_key).agg(count("*").alias("stored_rows"))
    return (
        replicate_per_kind(statements.select("source_file").distinct())
        .join(key_counts, statement_key, "left")
        .join(stored_counts, statement_key, "left")
        .fillna(0)
        .selectExpr(*key_counts.columns, "stored_rows - owned_keys AS stale_rows")
    )
