"""Detect ledger key conflicts among queued rows, within a statement or across statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from ledgerloom.ledgers.queue import LoadQueue
from ledgerloom.operators.components import with_components, with_component_aggregates
from ledgerloom.operators.similarity import find_overlapping_owners
from ledgerloom.operators.skew import lookup
from ledgerloom.schemas import MATCH_KEY, ROW_KEY, TOTAL
from ledgerloom.scratch import materialize


def find_key_collisions(queue: LoadQueue) -> DataFrame:
    """Return keys shared by distinct payments within a request, with the amount lost by deduplicating them."""
    collisions = queue.last_rows(
        purchases=count_distinct(struct("payee", "description"))
    ).filter("purchases > 1")
    return queue.with_requests(collisions).select(
        "load_id",
        *ROW_KEY,
        "source_file",
        "purchases",
        col("payee").alias("kept_payee"),
        col("description").alias("kept_description"),
        expr("amount * (purchases - 1)").cast(TOTAL).alias("lost_amount"),
    )


def find_overlapping_statements(queue: LoadQueue) -> DataFrame:
    """Return pairs of queued files that share ledger keys, with shared and per-file key counts."""
    pairs = find_overlapping_owners(
        _get_distinct_file_keys(queue), "source_file", MATCH_KEY, "txn_date"
    )
    return pairs.toDF(
        "file_a", "file_b", "shared_keys", "first_date", "last_date", "keys_a", "keys_b"
    )


def group_overlapping_statements(queue: LoadQueue) -> DataFrame:
    """Group queued files into connected components by shared keys, labelled by their minimum file name (``family``)."""
    file_keys = _get_distinct_file_keys(queue)
    # Linking each file to one representative per key gives the same components as linking all pairs.
    key_stats = file_keys.groupBy(*MATCH_KEY).agg(
        F.min("source_file").alias("first_holder"), count("*").alias("holders")
    )
    edges = lookup(
        file_keys, key_stats.filter("holders > 1"), MATCH_KEY, "inner"
    ).select("source_file", "first_holder")
    files = with_components(
        queue.requests.select("source_file").distinct(), "source_file", edges
    )
    return with_component_aggregates(
        files, family=F.min("source_file"), family_size=count("*")
    )


def _get_distinct_file_keys(queue: LoadQueue) -> DataFrame:
    return materialize(
        queue.with_requests(queue.sound_rows())
        .select("source_file", *ROW_KEY)
        .distinct(),
        "keys_held",
    )
