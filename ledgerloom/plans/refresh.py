"""End-to-end pipeline from an archive's decoded words to validated marts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.extraction.layout import DEFAULT_LAYOUT, Layout
from ledgerloom.ledgers.queue import LoadQueue
from ledgerloom.plans.ingest import store_transactions
from ledgerloom.plans.load import apply_loads
from ledgerloom.plans.marts import publish_marts
from ledgerloom.plans.quality import QualityReport, check_warehouse
from ledgerloom.plans.star import rebuild_star
from ledgerloom.scratch import materialize, temporary_tables
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """Refresh results: load log entries per file and ledger, the marts' SQL names and the quality report."""

    loads: DataFrame
    views: dict[str, str]
    quality: QualityReport


def refresh_all(
    warehouse: Warehouse,
    files: DataFrame,
    words: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
) -> RefreshReport:
    """Extract and load listed statements that have words, rebuild the star schema, publish marts and run checks.

    Every stage is atomic and idempotent, so the pipeline can be rerun after a failure at any stage.
    Failed checks are reported but do not remove data.
    """
    files_with_words = files.join(
        words.select("source_file").distinct(), "source_file", "left_semi"
    )
    with temporary_tables():
        transactions, statements = run_in_parallel(
            warehouse.spark,
            lambda: store_transactions(warehouse, words, layout),
            lambda: materialize(files_with_words, "statements"),
        )
        loads = apply_loads(
            warehouse, LoadQueue.of_statements(statements, transactions)
        )
    rebuild_star(warehouse)
    return RefreshReport(loads, publish_marts(warehouse), check_warehouse(warehouse))
