"""Parse raw statement rows into typed transactions and transfers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, split

from ledgerloom.extraction.cells import extract_row_texts
from ledgerloom.extraction.layout import DEFAULT_LAYOUT, Layout
from ledgerloom.functions.amounts import parse_amount
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.labels import ENVELOPE_SEPARATOR
from ledgerloom.schemas import TRANSACTIONS


def with_typed_values(raw_rows: DataFrame) -> DataFrame:
    """Add ``txn_date`` and ``amount`` to raw rows; each is null if its text cannot be parsed."""
    return raw_rows.withColumns(
        {
            "txn_date": parse_date(col("date_text")),
            "amount": parse_amount(col("amount_text")),
        }
    )


def transactions_from_words(
    words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract all expense and income rows, including invalid ones, numbered in document order (``seq``)."""
    return with_typed_values(extract_row_texts(words, layout)).select(
        *TRANSACTIONS.schema.names
    )


def transfers_from_words(
    words: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the rows of the transfer and asset-sale sections, with their source and destination accounts."""
    accounts = split("envelope", ENVELOPE_SEPARATOR, 2)
    return with_typed_values(extract_row_texts(words, layout, kinds=["skip"])).select(
        "source_file",
        "seq",
        "txn_date",
        get(accounts, 0).alias("from_envelope"),
        get(accounts, 1).alias("to_envelope"),
        "description",
        "amount",
    )
