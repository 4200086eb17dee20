"""Jobs that run data quality checks on the stored star schema."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import total
from ledgerloom.operators.checks import Check, run_checks
from ledgerloom.plans.star import read_dimensions, read_facts
from ledgerloom.schemas import (
    CHECKED_FACTS,
    FACTS,
    LEDGERS,
    QUALITY_REPORT,
    QUARANTINED_FACTS,
    STAR_TABLES,
)
from ledgerloom.scratch import materialize, temporary_tables
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.star.audit import FACT_FLAGS, flag_facts
from ledgerloom.star.expectations import STAR_CHECKS
from ledgerloom.star.marts import MARTS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """Data quality ``results`` (one row per check) and whether all checks ``passed``."""

    results: DataFrame
    passed: bool


def read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the ledgers, dimensions, facts and marts that checks can reference, keyed by name."""
    tables = (*LEDGERS.values(), *STAR_TABLES)
    warehouse.create(*tables)
    models = {table.name: warehouse.read(table) for table in tables}
    # Marts of the same kind reuse the daily totals, so they share one scan of the fact table.
    daily_totals = {
        kind: models[table.name].groupBy("txn_date").agg(total().alias("amount"))
        for kind, table in FACTS.items()
    }
    return models | {mart.name: mart.over(daily_totals[mart.kind]) for mart in MARTS}


def check_warehouse(
    warehouse: Warehouse, checks: Sequence[Check] = STAR_CHECKS
) -> QualityReport:
    """Run all checks without stopping on failures, and store the results in ``quality_report``."""
    results = warehouse.store(
        QUALITY_REPORT, run_checks(read_models(warehouse), checks)
    )
    if failed_count := results.filter("NOT passed").count():
        logger.warning("%d of %d quality checks failed", failed_count, len(checks))
    return QualityReport(results, passed=not failed_count)


def quarantine_facts(warehouse: Warehouse) -> DataFrame:
    """Split the stored facts into ``checked_facts`` and ``quarantined_facts``, and return the quarantined rows."""
    warehouse.create(*STAR_TABLES)
    is_invalid = " OR ".join(FACT_FLAGS)
    with temporary_tables():
        flagged_df = materialize(
            flag_facts(read_facts(warehouse), read_dimensions(warehouse)),
            "flagged_facts",
        )
        changes = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.replacement(
                CHECKED_FACTS, flagged_df.filter(f"NOT ({is_invalid})")
            ),
            lambda: warehouse.replacement(
                QUARANTINED_FACTS, flagged_df.filter(is_invalid)
            ),
        )
    warehouse.publish(*changes)
    return warehouse.read(QUARANTINED_FACTS)
