"""Validate, deduplicate and summarise load requests and their parsed rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit, when

from ledgerloom.operators.merging import keep_last
from ledgerloom.operators.skew import lookup
from ledgerloom.operators.tagging import explode_failure_reasons
from ledgerloom.schemas import AMOUNT, AMOUNT_LIMIT, KINDS, REJECTED_ROWS, ROW_KEY

# Row-level ledger constraints, as SQL predicates that are true when the constraint is violated.
VIOLATION_CONDITIONS = {
    "null_date": "txn_date IS NULL",
    "null_amount": "amount IS NULL",
    "amount_overflow": f"amount >= {AMOUNT_LIMIT} OR amount <= -{AMOUNT_LIMIT}",
}
# Requests are applied in this order.
REQUEST_ORDER = ("requested_at", "load_id", "source_file")


def is_invalid() -> Column:
    """Return a predicate that is true when a parsed row violates any ledger constraint."""
    return expr(" OR ".join(VIOLATION_CONDITIONS.values()))


def fill_null_keys(rows: DataFrame) -> DataFrame:
    """Replace a null category or envelope with '', since both are part of the ledger key."""
    return rows.fillna("", ["category", "envelope"])


def replicate_per_kind(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ledger kind."""
    return rows.withColumn("kind", explode(lit(list(KINDS))))


@dataclass(frozen=True)
class LoadQueue:
    """Load requests (load_id, source_file, requested_at) and their parsed rows, with ``link`` as the join key."""

    requests: DataFrame
    rows: DataFrame
    link: str = "load_id"

    @classmethod
    def of_statements(cls, files: DataFrame, transactions: DataFrame) -> "LoadQueue":
        """Build a queue with one request per listed statement, using a null ID and the file's modification time."""
        requests = files.selectExpr(
            "bigint(null) AS load_id", "source_file", "last_modified AS requested_at"
        )
        return cls(requests, transactions, link="source_file")

    def ledger_rows(self) -> DataFrame:
        """Return the rows with a supported ledger kind, filling null categories and envelopes."""
        return fill_null_keys(self.rows.filter(col("kind").isin(*KINDS)))

    def sound_rows(self) -> DataFrame:
        """Return the ledger rows that satisfy all constraints."""
        return (
            self.ledger_rows()
            .filter(~is_invalid())
            .withColumn("amount", col("amount").try_cast(AMOUNT))
        )

    def with_requests(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its request."""
        return lookup(rows, self.requests, self.link, how)

    def last_rows(self, **aggregates: Column) -> DataFrame:
        """Return the last valid row in document order for each request and ledger key."""
        return keep_last(
            self.sound_rows(), [self.link, *ROW_KEY], ["seq"], **aggregates
        )

    def faults(self) -> DataFrame:
        """Return one row per parsed row and violated constraint, without the request columns."""
        invalid_rows = explode_failure_reasons(
            self.ledger_rows(),
            {
                reason: expr(condition)
                for reason, condition in VIOLATION_CONDITIONS.items()
            },
        )
        return invalid_rows.select(
            self.link, "seq", "reason", "kind", "txn_date", "amount"
        )


def deduplicate_rows(queue: LoadQueue) -> DataFrame:
    """Keep the last valid row per request and key, with the number of distinct rows merged into it."""
    rows = queue.with_requests(queue.last_rows(merged_rows=count_distinct("seq")))
    return rows.select(
        "load_id", *ROW_KEY, "seq", "payee", "description", "source_file", "merged_rows"
    )


def violations(queue: LoadQueue) -> DataFrame:
    """Return one row per parsed row and violation: either a failed ledger constraint or a missing request."""
    rules = {
        reason: expr(condition)
        for reason, condition in (
            VIOLATION_CONDITIONS | {"no_source": "requested_at IS NULL"}
        ).items()
    }
    invalid_rows = explode_failure_reasons(
        queue.with_requests(queue.ledger_rows(), "left"), rules
    )
    return invalid_rows.select(*REJECTED_ROWS.schema.names).distinct()


def find_unsupported_kind_rows(queue: LoadQueue) -> DataFrame:
    """Return the parsed rows with an unsupported ledger kind, using the same schema as ``violations``."""
    rows = queue.with_requests(queue.rows.filter(~col("kind").isin(*KINDS)), "left")
    return (
        rows.withColumn("reason", lit("unknown_kind"))
        .select(*REJECTED_ROWS.schema.names)
        .distinct()
    )


def summarise_requests(queue: LoadQueue) -> DataFrame:
    """Return the acceptance status and the counts of read, invalid and sent rows per request and ledger."""
    counts = (
        queue.ledger_rows()
        .groupBy(queue.link, *ROW_KEY)
        .agg(count_distinct("seq").alias("rows"))
        .groupBy(queue.link, "kind")
        .agg(
            F.sum("rows").alias("rows_read"),
            F.sum(when(is_invalid(), col("rows"))).alias("bad_rows"),
            count("*").alias("keys"),
        )
    )
    return (
        replicate_per_kind(queue.requests)
        .join(counts, [queue.link, "kind"], "left")
        .fillna(0, ["rows_read", "bad_rows", "keys"])
        .selectExpr(
            "load_id",
            "kind",
            "source_file",
            "rows_read",
            "bad_rows",
            "bad_rows = 0 AS accepted",
            "if(bad_rows = 0, keys, 0) AS rows_sent",
        )
    )
