"""Jobs that rebuild or incrementally update the dimension and fact tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledgerloom.errors import ConstraintError
from ledgerloom.operators.merging import (
    delete_insert,
    semi_join_by_key_hash,
    require_unique_keys,
)
from ledgerloom.operators.skew import repeat_rows
from ledgerloom.operators.tagging import union_tagged
from ledgerloom.plans.load import (
    get_affected_extents,
    get_affected_months,
    filter_by_kind,
    read_ledgers,
)
from ledgerloom.schemas import (
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_COLUMNS,
    FACTS,
    KINDS,
    LEDGERS,
    STAR_TABLES,
)
from ledgerloom.scratch import materialize, temporary_tables
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.star.audit import find_orphan_ids
from ledgerloom.star.dimensions import (
    MEMBER_KEY,
    union_dimensions,
    to_dimension_table,
    select_member_names,
    build_new_members,
    assign_member_ids,
)
from ledgerloom.star.facts import deduplicate_dimensions, resolve_ids


def read_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the three dimension tables, keyed by name."""
    return {name: warehouse.read(table) for name, table in DIMENSION_TABLES.items()}


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read the union of both fact tables, tagged by ``kind``."""
    return union_tagged(
        {kind: warehouse.read(table) for kind, table in FACTS.items()}, "kind"
    )


def stage_dimensions(
    warehouse: Warehouse, members: DataFrame, names: Sequence[str] = DIMENSIONS
) -> dict[str, Change]:
    """Stage an overwrite of the named dimensions from (dimension, member_id, member_name) rows."""
    writes = (
        partial(
            warehouse.replacement,
            DIMENSION_TABLES[name],
            to_dimension_table(members, name),
        )
        for name in names
    )
    return dict(zip(names, run_in_parallel(warehouse.spark, *writes)))


def rebuild_dimensions(warehouse: Warehouse, names: Sequence[str] = DIMENSIONS) -> None:
    """Fully rebuild the named dimensions. Surrogate keys may change, so the facts must be rebuilt next."""
    warehouse.create(*LEDGERS.values())
    with temporary_tables():
        members = assign_member_ids(select_member_names(read_ledgers(warehouse), names))
        warehouse.publish(*stage_dimensions(warehouse, members, names).values())


def rebuild_facts(warehouse: Warehouse, kind: str) -> DataFrame:
    """Fully rebuild one fact table using the existing dimensions, and return the stored table."""
    warehouse.create(*LEDGERS.values(), *DIMENSION_TABLES.values())
    facts = resolve_ids(
        filter_by_kind(read_ledgers(warehouse), kind),
        deduplicate_dimensions(read_dimensions(warehouse)),
    )
    return warehouse.store(FACTS[kind], facts)


def rebuild_star(warehouse: Warehouse, collation: str | None = None) -> None:
    """Rebuild the three dimensions, then both fact tables, from the current ledgers.

    Ids are assigned in name order, by code point or ``collation``. A new name shifts the ids after it, so
    all five tables are published atomically and a failure never leaves new dimensions with stale facts.
    A duplicate ledger key or dimension id fails the job before publishing.
    """
    warehouse.create(*LEDGERS.values(), *STAR_TABLES)
    ledgers = read_ledgers(warehouse)
    with temporary_tables():
        staged = stage_dimensions(
            warehouse, assign_member_ids(select_member_names(ledgers), collation)
        )
    dimensions = {
        name: warehouse.read_change(change) for name, change in staged.items()
    }

    def stage_facts(kind: str) -> Change:
        return warehouse.replacement(
            FACTS[kind], resolve_ids(filter_by_kind(ledgers, kind), dimensions)
        )

    def validate_unique_keys() -> None:
        ledgers_by_table = {
            table: filter_by_kind(ledgers, kind) for kind, table in LEDGERS.items()
        }
        require_unique_keys(
            ledgers_by_table
            | {table: dimensions[name] for name, table in DIMENSION_TABLES.items()}
        )

    _, *fact_changes = run_in_parallel(
        warehouse.spark,
        validate_unique_keys,
        *(partial(stage_facts, kind) for kind in KINDS),
    )
    warehouse.publish(*staged.values(), *fact_changes)


def add_new_members(warehouse: Warehouse) -> DataFrame:
    """Append new ledger names to the dimensions, preserving existing ids. Return all members with ``is_new``."""
    warehouse.create(*LEDGERS.values(), *DIMENSION_TABLES.values())
    existing = read_dimensions(warehouse)
    with temporary_tables():
        staged = stage_dimensions(
            warehouse,
            build_new_members(
                select_member_names(read_ledgers(warehouse)), union_dimensions(existing)
            ),
        )
    added = {name: warehouse.read_change(change) for name, change in staged.items()}
    require_unique_keys(
        {
            table: existing[name].union(added[name])
            for name, table in DIMENSION_TABLES.items()
        }
    )
    warehouse.publish(*(change.as_addition() for change in staged.values()))
    return (
        union_dimensions(existing)
        .selectExpr("*", "false AS is_new")
        .union(union_dimensions(added).selectExpr("*", "true"))
    )


def update_star(warehouse: Warehouse) -> None:
    """Incrementally sync the star schema with the ledgers, preserving existing ids.

    Members that no longer qualify are deleted, and new ids continue from the current maximum. Only data
    files containing surplus facts are rewritten, and missing facts are inserted. All five tables are
    published atomically, and only if the new facts pass a referential integrity check.
    """
    warehouse.create(*LEDGERS.values(), *STAR_TABLES)
    ledgers = read_ledgers(warehouse)
    existing_df = union_dimensions(read_dimensions(warehouse))
    with temporary_tables():
        names = materialize(select_member_names(ledgers), "member_names")
        members = existing_df.join(names, list(MEMBER_KEY), "left_semi").unionByName(
            build_new_members(names, existing_df)
        )
        staged = stage_dimensions(warehouse, members)
        dimensions = {
            name: warehouse.read_change(change) for name, change in staged.items()
        }
        expected_facts = {
            kind: resolve_ids(
                filter_by_kind(ledgers, kind), deduplicate_dimensions(dimensions)
            )
            for kind in KINDS
        }
        fact_changes = _stage_fact_changes(
            warehouse, union_tagged(expected_facts, "kind")
        )
    staged_facts = union_tagged(
        {kind: warehouse.read_change(change) for kind, change in fact_changes.items()},
        "kind",
    )
    if orphan := find_orphan_ids(staged_facts, dimensions).first():
        raise ConstraintError(
            f"Facts would use the {orphan.dimension} id {orphan.missing_id}, which does not exist"
        )
    warehouse.publish(*staged.values(), *fact_changes.values())


def update_facts(warehouse: Warehouse, kind: str, loaded_since: datetime) -> DataFrame:
    """Merge ledger rows loaded at or after ``loaded_since`` into the fact table, using the existing dimensions.

    Existing facts that match an incoming row on all five columns are deleted first. Null ids never match,
    so merging the same batch twice duplicates rows with a null id. Only the months of the incoming facts
    are rewritten. Returns the stored table.
    """
    warehouse.create(*LEDGERS.values(), *STAR_TABLES)
    recent_df = filter_by_kind(read_ledgers(warehouse), kind).filter(
        col("loaded_at") >= loaded_since
    )
    table = FACTS[kind]
    months = get_affected_months(recent_df)[kind]
    batch = resolve_ids(recent_df, deduplicate_dimensions(read_dimensions(warehouse)))
    merged_df = delete_insert(warehouse.read(table, months), batch, FACT_COLUMNS)
    warehouse.publish(warehouse.month_replacement(table, merged_df, months))
    return warehouse.read(table)


def _stage_fact_changes(
    warehouse: Warehouse, expected_facts: DataFrame
) -> dict[str, Change]:
    """Stage the changes that reconcile the stored facts with ``expected_facts``, respecting duplicate counts."""
    fact_struct = struct("kind", *FACT_COLUMNS).alias("fact")

    def with_weight(df: DataFrame, weight: int) -> DataFrame:
        return df.select(fact_struct, lit(weight).alias("copies"))

    def sum_weights(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return (
            left_df.union(right_df)
            .groupBy("fact")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies != 0")
        )

    deltas = materialize(
        sum_weights(
            with_weight(expected_facts, 1), with_weight(read_facts(warehouse), -1)
        ),
        "fact_differences",
    )
    surplus_facts = deltas.filter("copies < 0").select("fact.*")
    months = get_affected_months(surplus_facts)
    facts_with_paths = union_tagged(
        {kind: warehouse.locate(table, months[kind]) for kind, table in FACTS.items()},
        "kind",
    )
    extents = get_affected_extents(
        semi_join_by_key_hash(facts_with_paths, surplus_facts, surplus_facts.columns)
    )
    affected_facts = union_tagged(
        {
            kind: warehouse.read_extent(table, extents[kind])
            for kind, table in FACTS.items()
        },
        "kind",
    )
    replacement_facts = repeat_rows(
        sum_weights(with_weight(affected_facts, 1), deltas), "copies"
    ).select("fact.*")
    return warehouse.extent_replacements(FACTS, replacement_facts, col("kind"), extents)
