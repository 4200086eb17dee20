"""Jobs that publish the marts as views or maintain them as a materialized table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from ledgerloom.ledgers.queue import LoadQueue
from ledgerloom.ledgers.replay import LoadPlan, compute_row_transitions
from ledgerloom.operators.merging import upsert
from ledgerloom.plans.load import (
    Extents,
    get_affected_months,
    plan_pending_loads,
    read_ledgers,
    stage_plan,
)
from ledgerloom.schemas import FACTS, LEDGERS, PERIOD_CHANGES, PERIOD_TOTALS, TABLES
from ledgerloom.scratch import materialize, temporary_tables
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.star.marts import (
    MARTS,
    PERIOD_KEY,
    compute_period_changes,
    period_totals,
)

# Warehouse metadata key recording that the mart views have been published.
_PUBLISHED = "mart_views"


def publish_marts(warehouse: Warehouse) -> dict[str, str]:
    """Create or replace a view for each mart, and return the views' SQL names.

    The views reference the fact tables by name, so they reflect later changes to the facts. Publication is
    recorded in the warehouse so ``reopen_and_register`` can recreate them in a session without a metastore.
    """
    if (catalog := warehouse.catalog) is None:
        raise ValueError("Views need a warehouse that was opened with a catalog name")
    warehouse.create(*FACTS.values())
    if not warehouse.mark(_PUBLISHED):
        warehouse.publish(marks={_PUBLISHED: len(MARTS)})
    fact_table_names = {
        kind: catalog.name_of(table.layer, table.name) for kind, table in FACTS.items()
    }
    queries = {
        mart.name: mart.sql.format(facts=fact_table_names[mart.kind]) for mart in MARTS
    }
    return {
        name: catalog.publish_view("marts", name, query)
        for name, query in queries.items()
    }


def reopen_and_register(
    spark: SparkSession, root: str, catalog: str | None = None
) -> Warehouse:
    """Open an existing warehouse, and register its tables and published views under their SQL names.

    The ``catalog`` name is needed only if the warehouse has never had one. No rows are read or modified.
    """
    warehouse = Warehouse(spark, root, catalog)
    warehouse.create(*filter(warehouse.has, TABLES.values()))
    if warehouse.mark(_PUBLISHED):
        publish_marts(warehouse)
    return warehouse


def store_totals(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``period_totals``, which materializes all three marts, with the current ledger totals."""
    warehouse.create(*LEDGERS.values())
    return warehouse.store(PERIOD_TOTALS, period_totals(read_ledgers(warehouse)))


def load_and_adjust_totals(warehouse: Warehouse, queue: LoadQueue) -> DataFrame:
    """Atomically apply a queue to the ledgers and incrementally update the affected period totals.

    The totals must already be up to date, as they are after ``store_totals`` or this job. Returns the
    affected periods with their old and new totals.
    """
    warehouse.refresh()
    if not warehouse.has(PERIOD_TOTALS):
        store_totals(warehouse)
    with temporary_tables():
        plan, extents = plan_pending_loads(warehouse, queue)
        transitions = compute_row_transitions(plan, read_ledgers(warehouse, extents))
        # The totals only need to know whether the old row existed, so reduce it to a flag.
        transitions = materialize(
            transitions.withColumn("old", when(isnotnull("old"), True)), "transitions"
        )
        (report_change, totals_change), staged = run_in_parallel(
            warehouse.spark,
            lambda: _stage_adjustments(warehouse, plan, extents, transitions),
            lambda: stage_plan(warehouse, queue, plan, extents, transitions),
        )
    warehouse.publish(
        report_change,
        totals_change,
        *(change for load in staged.values() for change in load.changes),
    )
    return warehouse.read(PERIOD_CHANGES)


def _stage_adjustments(
    warehouse: Warehouse, plan: LoadPlan, extents: Extents, transitions: DataFrame
) -> tuple[Change, Change]:
    stored_months = (extent.months for extent in extents.values())
    affected_months = frozenset().union(
        *get_affected_months(plan.claims).values(), *stored_months
    )
    totals = warehouse.read(PERIOD_TOTALS, affected_months)
    report_change = warehouse.replacement(
        PERIOD_CHANGES, compute_period_changes(totals, transitions)
    )
    new_totals = warehouse.read_change(report_change).selectExpr(
        *PERIOD_KEY, "new_amount AS amount", "new_count AS txn_count"
    )
    merged_totals = upsert(totals, new_totals, PERIOD_KEY).filter("txn_count > 0")
    return report_change, warehouse.month_replacement(
        PERIOD_TOTALS, merged_totals, affected_months
    )
