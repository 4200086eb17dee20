"""Extract transactions from statements as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.extraction.layout import DEFAULT_LAYOUT, Layout
from ledgerloom.extraction.transactions import transactions_from_words
from ledgerloom.schemas import TRANSACTIONS, UNREADABLE_FILES
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.decoders import Decoder, decode_statement
from ledgerloom.sources.documents import decode_objects
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.streaming.sink import publish_batches


def follow_inbox(
    warehouse: Warehouse,
    objects: DataFrame,
    decoder: Decoder = decode_statement,
    layout: Layout = DEFAULT_LAYOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming object's rows to ``transactions``, or its key to ``unreadable_files`` if decoding fails.

    Each object is a complete file and statements are independent, so the query is stateless.
    """

    def stage_batch(batch: DataFrame) -> list[Change]:
        decoded = decode_objects(batch, decoder)
        return run_in_parallel(
            warehouse.spark,
            lambda: warehouse.addition(
                TRANSACTIONS, transactions_from_words(decoded.words, layout)
            ),
            lambda: warehouse.addition(UNREADABLE_FILES, decoded.unreadable),
        )

    return publish_batches(
        objects,
        warehouse,
        "inbox",
        [TRANSACTIONS, UNREADABLE_FILES],
        stage_batch,
        every=every,
    )
