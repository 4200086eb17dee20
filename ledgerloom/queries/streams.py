"""Queries that run a streaming job over all available input in a dataset and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.load import read_ledgers
from ledgerloom.plans.star import read_facts
from ledgerloom.schemas import (
    DAILY_VOLUMES,
    DIMENSION_TABLES,
    INBOX_OBJECTS,
    LEDGERS,
    LOAD_REQUESTS,
    PARSED_TXNS,
    PERIOD_TOTALS,
    TRANSACTIONS,
)
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.decoders import decode_word_dump
from ledgerloom.streaming.loads import follow_requests
from ledgerloom.streaming.monitor import follow_volumes
from ledgerloom.streaming.star import (
    read_qualified_members,
    follow_facts,
    follow_members,
    follow_totals,
)
from ledgerloom.streaming.statements import follow_inbox


def stream_extract_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transactions from inbox word dumps as they arrive, appending each one exactly once."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    follow_inbox(
        warehouse, dataset.stream(INBOX_OBJECTS), decode_word_dump
    ).awaitTermination()
    return warehouse.read(TRANSACTIONS)


def stream_load_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed load requests, which may arrive out of order, and return both ledgers."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(*LEDGERS.values())
    follow_requests(
        warehouse, dataset.stream(LOAD_REQUESTS), dataset.read(PARSED_TXNS)
    ).awaitTermination()
    return read_ledgers(warehouse)


def stream_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily and monthly totals as ledger rows arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    follow_totals(warehouse, dataset.ledger_stream()).awaitTermination()
    return warehouse.read(PERIOD_TOTALS)


def stream_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dimensions from the ledger stream, adding each member with a stable ID on its second occurrence."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    follow_members(warehouse, dataset.ledger_stream()).awaitTermination()
    return read_qualified_members(warehouse)


def stream_resolve_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts for incoming ledger rows, looking up IDs in the stored dimensions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(*DIMENSION_TABLES.values())
    follow_facts(warehouse, dataset.ledger_stream()).awaitTermination()
    return read_facts(warehouse)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily load volume and invalid row counts from separate streams of requests and their rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    follow_volumes(
        warehouse, dataset.stream(LOAD_REQUESTS), dataset.stream(PARSED_TXNS)
    ).awaitTermination()
    return warehouse.read(DAILY_VOLUMES)
