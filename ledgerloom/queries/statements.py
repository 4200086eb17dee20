"""Queries on the statement archive and the inbox: their files, words, tables and rows."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.extraction import audit, blocks, cells, lines, transactions
from ledgerloom.learning.layouts import recover_transactions
from ledgerloom.ledgers.lineage import reconcile_with_ledgers, get_statement_status
from ledgerloom.plans.ingest import (
    store_decoded_documents,
    store_rejects,
    store_transactions,
)
from ledgerloom.schemas import INBOX_OBJECTS, STATEMENT_FILES, STATEMENT_WORDS
from ledgerloom.scratch import materialized, temporary_tables
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.decoders import decode_if_possible
from ledgerloom.sources.documents import decode_objects, find_duplicate_uploads
from ledgerloom.sources.folders import (
    get_latest_files,
    get_latest_file_per_folder,
    require_objects,
)


def latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file in the archive, which a single-statement load would process."""
    return get_latest_files(
        require_objects(Dataset(spark, data_dir).read(STATEMENT_FILES))
    )


def latest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file in each owner's folder, which is the next one to load."""
    return get_latest_file_per_folder(
        require_objects(Dataset(spark, data_dir).read(STATEMENT_FILES))
    )


def pending_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files need to be loaded, reloaded or retracted."""
    dataset = Dataset(spark, data_dir)
    return get_statement_status(dataset.read(STATEMENT_FILES), dataset.ledgers())


def decode_pdf_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode inbox PDFs and word dumps and write their words, splitting long documents across tasks by page."""
    dataset = Dataset(spark, data_dir)
    with temporary_tables():
        return store_decoded_documents(
            dataset.trial_warehouse(), decode_objects(dataset.read(INBOX_OBJECTS))
        )


@materialized("unreadable_uploads")
def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox objects that cannot be decoded, with the failure reason."""
    return decode_objects(
        Dataset(spark, data_dir).read(INBOX_OBJECTS), decode_if_possible
    ).unreadable


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbox objects that duplicate an older object under another key and would overwrite all its rows."""
    return find_duplicate_uploads(Dataset(spark, data_dir).read(INBOX_OBJECTS))


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of every statement line."""
    return lines.group_lines(_read_statement_words(spark, data_dir))


def statement_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the headers, section titles and totals on every page."""
    return lines.find_markers(_read_statement_words(spark, data_dir))


def table_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table block with its bounds and section."""
    return blocks.find_blocks(_read_statement_words(spark, data_dir))


def column_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of every table with their horizontal bounds."""
    return blocks.find_bands(_read_statement_words(spark, data_dir))


def cell_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column assigned to each word in an extracted transaction."""
    return cells.trace_words(_read_statement_words(spark, data_dir))


def cell_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of each transaction, before its date and amount are parsed."""
    return cells.extract_row_texts(_read_statement_words(spark, data_dir))


def extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed expense and income rows from all statements."""
    return store_transactions(
        Dataset(spark, data_dir).trial_warehouse(),
        _read_statement_words(spark, data_dir),
    )


def extract_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transfers and asset sales, which are excluded from the ledgers."""
    return transactions.transfers_from_words(_read_statement_words(spark, data_dir))


def extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine statement rows that would cause a load to fail."""
    return store_rejects(
        Dataset(spark, data_dir).trial_warehouse(),
        _read_statement_words(spark, data_dir),
    )


def lost_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement rows that extraction silently drops, with the reason for each."""
    return audit.find_unextracted_rows(_read_statement_words(spark, data_dir))


def reconcile_printed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each statement's printed totals against the sums of its extracted rows."""
    return audit.printed_total_differences(_read_statement_words(spark, data_dir))


def doubtful_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that load without error but may have been parsed incorrectly."""
    return audit.find_misparsed_amounts(_read_statement_words(spark, data_dir))


def layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archive's table layouts and their defects to reveal export format changes."""
    return audit.count_layouts(_read_statement_words(spark, data_dir))


def unknown_header_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecognised header labels, which indicate new columns in the export."""
    return audit.find_unknown_header_labels(_read_statement_words(spark, data_dir))


def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pages within a statement, which cause rows to be extracted twice."""
    return audit.find_duplicate_pages(_read_statement_words(spark, data_dir))


def infer_headerless_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover transactions from headerless pages using learned layouts."""
    return recover_transactions(_read_statement_words(spark, data_dir))


def reconcile_statements_to_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledgers against a fresh extraction of each statement."""
    words = _read_statement_words(spark, data_dir)
    return reconcile_with_ledgers(
        words,
        transactions.transactions_from_words(words),
        Dataset(spark, data_dir).ledgers(),
    )


def _read_statement_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read(STATEMENT_WORDS)
