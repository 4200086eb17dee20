"""Queries that apply the load queue to the ledgers or preview its effects."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.functions.amounts import total
from ledgerloom.ledgers import conflicts, replay
from ledgerloom.ledgers.queue import (
    LoadQueue,
    deduplicate_rows,
    summarise_requests,
    violations,
)
from ledgerloom.plans import load
from ledgerloom.plans.marts import load_and_adjust_totals, store_totals
from ledgerloom.schemas import (
    LEDGERS,
    LOAD_REQUESTS,
    PARSED_TXNS,
    REJECTED_ROWS,
    STATEMENT_FILES,
)
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.warehouse import Warehouse


def dedupe_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the queue to one row per load request and ledger key."""
    return deduplicate_rows(_read_load_queue(spark, data_dir))


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine queued rows that violate the ledger constraints."""
    return (
        Dataset(spark, data_dir)
        .trial_warehouse()
        .store(REJECTED_ROWS, violations(_read_load_queue(spark, data_dir)))
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each request would load into each ledger."""
    return summarise_requests(_read_load_queue(spark, data_dir))


def load_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all queued loads and return both ledgers."""
    warehouse = _create_ledger_warehouse(spark, data_dir)
    load.apply_loads(warehouse, _read_load_queue(spark, data_dir))
    return load.read_ledgers(warehouse)


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    first_run_until: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Simulate recovery from an interrupted load and summarise each ledger by source file.

    The first run processes requests made before ``first_run_until`` and stops after publishing only
    the expense ledger. The second run processes all requests, relying only on persisted state.
    """
    queue = _read_load_queue(spark, data_dir)
    interrupted_warehouse = _create_ledger_warehouse(spark, data_dir)
    first_run_queue = replace(
        queue, requests=queue.requests.filter(col("requested_at") < first_run_until)
    )
    interrupted_warehouse.publish(
        *load.stage_loads(interrupted_warehouse, first_run_queue)["expense"].changes
    )

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    load.apply_loads(resumed_warehouse, queue)
    by_source_file = load.read_ledgers(resumed_warehouse).groupBy("kind", "source_file")
    return by_source_file.agg(
        count("*").alias("row_count"),
        total().alias("amount"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def upsert_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid queued rows without deleting existing rows, and return both ledgers."""
    warehouse = _create_ledger_warehouse(spark, data_dir)
    load.upsert_valid_rows(warehouse, _read_load_queue(spark, data_dir))
    return load.read_ledgers(warehouse)


def retract_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows whose source statement is no longer in the archive, and return both ledgers."""
    warehouse = _create_ledger_warehouse(spark, data_dir)
    load.retract_unlisted(warehouse, Dataset(spark, data_dir).read(STATEMENT_FILES))
    return load.read_ledgers(warehouse)


def refresh_changed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, apply the queued loads and return the periods whose totals changed."""
    warehouse = _create_ledger_warehouse(spark, data_dir)
    store_totals(warehouse)
    return load_and_adjust_totals(warehouse, _read_load_queue(spark, data_dir)).drop(
        "new_count"
    )


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the net inserts, updates and deletes from the queued loads."""
    return load.preview_loads(
        _create_ledger_warehouse(spark, data_dir), _read_load_queue(spark, data_dir)
    )


def ledger_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each ledger row across the queued loads."""
    return load.store_history(
        _create_ledger_warehouse(spark, data_dir), _read_load_queue(spark, data_dir)
    )


def rows_lost_on_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that the queued loads would delete even though a statement still contains them."""
    return replay.find_lost_rows(
        replay.plan_loads(_read_load_queue(spark, data_dir)),
        Dataset(spark, data_dir).ledgers(),
    )


def collapsed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct payments that would merge into one row because the key excludes payee and description."""
    return conflicts.find_key_collisions(_read_load_queue(spark, data_dir))


def statement_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of queued statements that share ledger keys."""
    return conflicts.find_overlapping_statements(_read_load_queue(spark, data_dir))


def statement_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queued statements that overlap directly or transitively and so must be reloaded together."""
    return conflicts.group_overlapping_statements(_read_load_queue(spark, data_dir))


def _read_load_queue(spark: SparkSession, data_dir: str) -> LoadQueue:
    dataset = Dataset(spark, data_dir)
    return LoadQueue(dataset.read(LOAD_REQUESTS), dataset.read(PARSED_TXNS))


def _create_ledger_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Dataset(spark, data_dir).trial_warehouse(*LEDGERS.values())
