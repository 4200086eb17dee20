"""Jobs that update the stored ledgers. Each rewrites only the data files that contain affected rows."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.functions.dates import month_start, year_month
from ledgerloom.ledgers.queue import (
    REQUEST_ORDER,
    LoadQueue,
    find_unsupported_kind_rows,
    violations,
)
from ledgerloom.ledgers.replay import (
    LoadHistory,
    LoadPlan,
    apply_transitions,
    compute_net_changes,
    plan_loads,
    compute_row_transitions,
    build_row_history,
)
from ledgerloom.operators.merging import (
    keep_last,
    find_new_rows,
    semi_join_by_key_hash,
    require_unique_keys,
    upsert,
    build_range_filters,
)
from ledgerloom.operators.skew import lookup
from ledgerloom.operators.tagging import union_tagged
from ledgerloom.schemas import (
    KEY_HOLDERS,
    KINDS,
    LEDGERS,
    LOAD_LOG,
    MATCH_KEY,
    OWNER_KEY,
    REJECTED_ROWS,
    RETRACTIONS,
    ROW_HISTORY,
    ROW_KEY,
    VALUE_COLUMNS,
    Table,
)
from ledgerloom.scratch import materialize, materialized, temporary_tables
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.folders import require_objects
from ledgerloom.sources.warehouse import DATA_FILE_COLUMN, Change, Extent, Warehouse

logger = logging.getLogger(__name__)

LOAD_TABLES = (*LEDGERS.values(), LOAD_LOG, REJECTED_ROWS, KEY_HOLDERS)

Months = Mapping[str, frozenset[int]]
Extents = Mapping[str, Extent]


@dataclass(frozen=True)
class StagedLoad:
    """A load's changes for one ledger, written but not yet published."""

    ledger: Change
    log: Change
    quarantine: Change
    holders: Change

    @property
    def changes(self) -> tuple[Change, ...]:
        """The changes to publish atomically so the tracking tables stay consistent with the ledger."""
        return self.ledger, self.log, self.quarantine, self.holders


def read_ledgers(warehouse: Warehouse, extents: Extents | None = None) -> DataFrame:
    """Read the union of both ledgers, tagged by ``kind`` and optionally limited to ``extents``."""
    dfs = {
        kind: (
            warehouse.read_extent(table, extents[kind])
            if extents
            else warehouse.read(table)
        )
        for kind, table in LEDGERS.items()
    }
    return union_tagged(dfs, "kind").select(*ROW_KEY, *VALUE_COLUMNS)


def read_ledgers_with_file_paths(
    warehouse: Warehouse, months: Months | None = None
) -> DataFrame:
    """Read both ledgers with each row's data file path, optionally limited to ``months``."""
    dfs = {
        kind: warehouse.locate(table, months and months[kind])
        for kind, table in LEDGERS.items()
    }
    return union_tagged(dfs, "kind")


def get_affected_months(df: DataFrame) -> Months:
    """Return the distinct months per kind. Month cardinality is low, so collecting them is safe."""
    kind_months = df.select("kind", year_month()).distinct().collect()
    return {
        kind: frozenset(month for row_kind, month in kind_months if row_kind == kind)
        for kind in KINDS
    }


def get_affected_extents(*dfs: DataFrame) -> Extents:
    """Return the extent covering the given stored rows for each kind. Collects one row per file and month."""
    locations = (
        reduce(
            DataFrame.union,
            (df.select("kind", DATA_FILE_COLUMN, year_month()) for df in dfs),
        )
        .distinct()
        .collect()
    )
    return {
        kind: Extent.of(
            [location for row_kind, *location in locations if row_kind == kind]
        )
        for kind in KINDS
    }


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Return the rows that belong to one ledger."""
    if kind not in KINDS:
        raise ValueError(f"Unknown ledger {kind!r}; expected one of {KINDS}")
    return df.filter(f"kind = '{kind}'")


def plan_pending_loads(
    warehouse: Warehouse, queue: LoadQueue
) -> tuple[LoadPlan, Extents]:
    """Plan the requests not yet applied to each ledger, and find the extents they affect.

    Requests without an id represent current snapshots of whole files and are always applied in full.
    """
    warehouse.create(*LOAD_TABLES)
    (id_filter, file_filter), months = run_in_parallel(
        warehouse.spark,
        lambda: build_range_filters(queue.requests, "load_id", "source_file"),
        lambda: get_affected_months(queue.sound_rows()),
    )
    history = None
    if queue.link == "load_id":
        log = warehouse.read(LOAD_LOG)
        key_holders = warehouse.read(KEY_HOLDERS, frozenset().union(*months.values()))
        history = LoadHistory(
            log.filter(id_filter),
            log.filter(file_filter).filter("accepted"),
            key_holders,
        )
    plan = plan_loads(queue, history)
    file_matches = semi_join_by_key_hash(
        read_ledgers_with_file_paths(warehouse).filter(file_filter),
        plan.verdicts.filter("accepted"),
        OWNER_KEY,
    )
    key_matches = semi_join_by_key_hash(
        read_ledgers_with_file_paths(warehouse, months), plan.claims, ROW_KEY
    )
    return plan, get_affected_extents(file_matches, key_matches)


def build_log_entries(
    queue: LoadQueue, validation_results: DataFrame, incoming_rows: DataFrame
) -> DataFrame:
    """Add the incoming row count per request and ledger to ``validation_results``."""
    join_keys = [queue.link, "kind"]
    row_counts = incoming_rows.groupBy(*join_keys).agg(count("*").alias("rows_sent"))
    return validation_results.join(row_counts, join_keys, "left").fillna(
        0, ["rows_sent"]
    )


def find_new_rejected_rows(
    warehouse: Warehouse, queue: LoadQueue, validation_results: DataFrame
) -> DataFrame:
    """Return the invalid rows of rejected requests with their reasons, excluding those already quarantined."""
    rejected_df = lookup(
        queue.faults(),
        validation_results.filter("NOT accepted"),
        [queue.link, "kind"],
        "inner",
    )
    return find_new_rows(rejected_df, warehouse.read(REJECTED_ROWS))


def stage_ledgers(
    warehouse: Warehouse, df: DataFrame, extents: Extents, by_date: bool = False
) -> dict[str, Change]:
    """Stage an overwrite of each ledger's extent with the rows of the matching kind."""
    return warehouse.extent_replacements(
        LEDGERS, df, col("kind"), extents, ["source_file"], by_date
    )


def stage_plan(
    warehouse: Warehouse,
    queue: LoadQueue,
    plan: LoadPlan,
    extents: Extents,
    transitions: DataFrame,
) -> dict[str, StagedLoad]:
    """Stage the plan's changes for each ledger, given the ``compute_row_transitions`` output for its extents."""

    def stage_appends(table: Table, df: DataFrame) -> dict[str, Change]:
        staged = warehouse.replacements(dict.fromkeys(KINDS, table), df, col("kind"))
        return {kind: change.as_addition() for kind, change in staged.items()}

    staged = run_in_parallel(
        warehouse.spark,
        lambda: stage_ledgers(
            warehouse, apply_transitions(transitions), extents, by_date=True
        ),
        lambda: stage_appends(
            LOAD_LOG, build_log_entries(queue, plan.verdicts, plan.claims)
        ),
        lambda: stage_appends(
            REJECTED_ROWS, find_new_rejected_rows(warehouse, queue, plan.verdicts)
        ),
        lambda: stage_appends(
            KEY_HOLDERS,
            plan.claims.filter("NOT outdone").sortWithinPartitions("kind", "txn_date"),
        ),
    )
    return {kind: StagedLoad(*(changes[kind] for changes in staged)) for kind in KINDS}


def stage_loads(warehouse: Warehouse, queue: LoadQueue) -> dict[str, StagedLoad]:
    """Validate, order and stage the pending requests of a queue, without publishing anything."""
    with temporary_tables():
        plan, extents = plan_pending_loads(warehouse, queue)
        return stage_plan(
            warehouse,
            queue,
            plan,
            extents,
            compute_row_transitions(plan, read_ledgers(warehouse, extents)),
        )


def apply_loads(
    warehouse: Warehouse, queue: LoadQueue, *extra_changes: Change
) -> DataFrame:
    """Apply a queue to both ledgers, and return this run's load log entries.

    A request with an invalid row is rejected for that ledger, and the row goes to ``rejected_rows``. An
    accepted request replaces its file's rows and takes ownership of the keys it contains. Both ledgers,
    their log entries and ``extra_changes`` are published atomically.

    A late-arriving request is applied as if it had arrived in order: it neither overwrites rows from
    later requests nor restores rows they deleted. Only ``loaded_at`` may differ.
    """
    staged = stage_loads(warehouse, queue)
    warehouse.publish(
        *(change for load in staged.values() for change in load.changes), *extra_changes
    )
    for kind, load in staged.items():
        logger.info("Wrote to %d months of the %s ledger", len(load.ledger.parts), kind)
    return reduce(
        DataFrame.union, (warehouse.read_change(load.log) for load in staged.values())
    )


@materialized("load_preview")
def preview_loads(warehouse: Warehouse, queue: LoadQueue) -> DataFrame:
    """Return the net inserts, updates and deletes that ``apply_loads`` would make, without modifying the ledgers."""
    plan, extents = plan_pending_loads(warehouse, queue)
    return compute_net_changes(plan, read_ledgers(warehouse, extents))


def upsert_valid_rows(warehouse: Warehouse, queue: LoadQueue) -> DataFrame:
    """Upsert all valid queued rows without deleting anything. Quarantine and return the rejected rows."""
    warehouse.create(*LEDGERS.values(), REJECTED_ROWS)
    rejected_df = violations(queue).union(find_unsupported_kind_rows(queue))
    valid_df = queue.with_requests(queue.sound_rows())
    existing_df = read_ledgers_with_file_paths(warehouse, get_affected_months(valid_df))

    def stage_upsert() -> list[Change]:
        latest_df = keep_last(
            valid_df,
            MATCH_KEY,
            [*REQUEST_ORDER, "seq"],
            loaded_at=F.min("requested_at"),
        )
        with temporary_tables():
            latest_df = materialize(latest_df, "winners")
            extents = get_affected_extents(
                existing_df.join(latest_df, list(MATCH_KEY), "left_semi")
            )
            merged_df = upsert(
                read_ledgers(warehouse, extents),
                latest_df,
                MATCH_KEY,
                preserve=["loaded_at"],
            )
            return list(stage_ledgers(warehouse, merged_df, extents).values())

    ledger_changes, quarantine_change, _ = run_in_parallel(
        warehouse.spark,
        stage_upsert,
        lambda: warehouse.addition(
            REJECTED_ROWS, find_new_rows(rejected_df, warehouse.read(REJECTED_ROWS))
        ),
        lambda: require_unique_keys(
            {
                table: filter_by_kind(existing_df, kind)
                for kind, table in LEDGERS.items()
            }
        ),
    )
    warehouse.publish(*ledger_changes, quarantine_change)
    return rejected_df


def retract_unlisted(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Delete rows whose source file is no longer listed, and return the deleted row count per file and kind."""
    listed_files = require_objects(files).select("source_file")
    warehouse.create(*LEDGERS.values(), RETRACTIONS)
    row_counts = (
        read_ledgers_with_file_paths(warehouse)
        .groupBy(*OWNER_KEY, DATA_FILE_COLUMN, month_start().alias("txn_date"))
        .count()
    )
    unlisted_counts = row_counts.join(listed_files, "source_file", "left_anti")

    def stage_retained_rows() -> dict[str, Change]:
        extents = get_affected_extents(unlisted_counts)
        retained_df = lookup(
            read_ledgers(warehouse, extents), listed_files, "source_file", "left_semi"
        )
        return stage_ledgers(warehouse, retained_df, extents)

    deleted_counts = unlisted_counts.groupBy(*OWNER_KEY).agg(
        F.sum("count").alias("rows_deleted")
    )
    ledger_changes, report_change = run_in_parallel(
        warehouse.spark,
        stage_retained_rows,
        lambda: warehouse.addition(RETRACTIONS, deleted_counts),
    )
    warehouse.publish(*ledger_changes.values(), report_change)
    return warehouse.read_change(report_change)


def store_history(warehouse: Warehouse, queue: LoadQueue) -> DataFrame:
    """Store the row version history that applying a queue would produce, without modifying the ledgers."""
    warehouse.create(*LEDGERS.values())
    with temporary_tables():
        return warehouse.store(
            ROW_HISTORY, build_row_history(plan_loads(queue), read_ledgers(warehouse))
        )
