"""Jobs that decode, extract and ingest statements from a folder."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.extraction.audit import rejected_rows
from ledgerloom.extraction.layout import DEFAULT_LAYOUT, Layout
from ledgerloom.extraction.transactions import transactions_from_words
from ledgerloom.ledgers.queue import LoadQueue, is_invalid
from ledgerloom.plans.load import apply_loads
from ledgerloom.schemas import (
    EXTRACTION_REJECTS,
    STATEMENT_WORDS,
    TRANSACTIONS,
    UNREADABLE_FILES,
)
from ledgerloom.scratch import materialize, temporary_tables
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.decoders import Decoder, decode_statement
from ledgerloom.sources.documents import DecodedDocuments, decode_files
from ledgerloom.sources.folders import list_folder, get_latest_files
from ledgerloom.sources.warehouse import Change, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Ingestion results: the listed object count, unreadable selected files and load log entries."""

    objects_listed: int
    unreadable: DataFrame
    loads: DataFrame


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    newest: int | None = None,
    decoder: Decoder = decode_statement,
    layout: Layout = DEFAULT_LAYOUT,
) -> IngestReport:
    """Load statements under ``folder`` into the ledgers. ``newest`` limits the load to the latest N objects.

    Only selected files are read, and they are applied from oldest to newest. Unreadable files go to
    ``unreadable_files`` and invalid rows to ``rejected_rows``; neither blocks other files.
    """
    spark = warehouse.spark
    with temporary_tables():
        listing = list_folder(spark, folder)
        warehouse.create(UNREADABLE_FILES)
        selected_files = (
            listing if newest is None else get_latest_files(listing, newest)
        )
        decoded = decode_files(selected_files, folder, decoder)
        transactions, (retained_change, unreadable_change), objects_listed = (
            run_in_parallel(
                spark,
                lambda: materialize(
                    transactions_from_words(decoded.words, layout), "transactions"
                ),
                lambda: _stage_quarantine(warehouse, decoded),
                listing.count,
            )
        )
        logger.info("Listed %d objects under %s", objects_listed, folder)
        queue = LoadQueue.of_statements(
            listing.join(decoded.readable, "source_file"), transactions
        )
        loads = apply_loads(warehouse, queue, retained_change, unreadable_change)
    return IngestReport(objects_listed, warehouse.read_change(unreadable_change), loads)


def store_words(
    warehouse: Warehouse, folder: str, decoder: Decoder = decode_statement
) -> DataFrame:
    """Overwrite ``statement_words`` with the words of all files under ``folder``, quarantining unreadable files."""
    with temporary_tables():
        return store_decoded_documents(
            warehouse,
            decode_files(list_folder(warehouse.spark, folder), folder, decoder),
        )


def store_decoded_documents(
    warehouse: Warehouse, decoded: DecodedDocuments
) -> DataFrame:
    """Atomically publish the decoded words and the list of unreadable files, and return the stored words."""
    warehouse.create(STATEMENT_WORDS, UNREADABLE_FILES)
    words_change, quarantine_changes = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replacement(STATEMENT_WORDS, decoded.words),
        lambda: _stage_quarantine(warehouse, decoded),
    )
    warehouse.publish(words_change, *quarantine_changes)
    return warehouse.read(STATEMENT_WORDS)


def store_transactions(
    warehouse: Warehouse, words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Overwrite ``transactions`` with the rows extracted from ``words``, and log the count of any invalid rows."""
    with temporary_tables():
        transactions = warehouse.store(
            TRANSACTIONS, transactions_from_words(words, layout)
        )
    if invalid_count := transactions.filter(is_invalid()).count():
        logger.warning(
            "%d extracted rows have no readable date or amount", invalid_count
        )
    return transactions


def store_rejects(
    warehouse: Warehouse, words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Overwrite ``extraction_rejects`` with the statement rows that would fail load validation."""
    with temporary_tables():
        return warehouse.store(EXTRACTION_REJECTS, rejected_rows(words, layout))


def _stage_quarantine(
    warehouse: Warehouse, decoded: DecodedDocuments
) -> tuple[Change, Change]:
    """Stage changes to ``unreadable_files`` that retain files not attempted in this run and append new failures."""
    attempted_files = decoded.readable.union(decoded.unreadable.select("source_file"))
    retained_df = warehouse.read(UNREADABLE_FILES).join(
        attempted_files, "source_file", "left_anti"
    )
    return warehouse.replacement(UNREADABLE_FILES, retained_df), warehouse.addition(
        UNREADABLE_FILES, decoded.unreadable
    )
