"""Incrementally update dimensions, facts and period totals from streaming ledger rows.

``ledgers`` is a stream of rows inserted into either ledger.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.load import filter_by_kind
from ledgerloom.plans.star import read_dimensions, stage_dimensions
from ledgerloom.schemas import (
    DIMENSION_TABLES,
    EARLY_SIGHTINGS,
    FACTS,
    PERIOD_TOTALS,
    STAR_TABLES,
)
from ledgerloom.scratch import materialize
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.star.dimensions import (
    MEMBER_KEY,
    MIN_OCCURRENCES,
    union_dimensions,
    build_new_members,
    extract_name_occurrences,
)
from ledgerloom.star.facts import deduplicate_dimensions, resolve_ids
from ledgerloom.star.marts import period_totals
from ledgerloom.streaming.sink import publish_batches


def follow_totals(
    warehouse: Warehouse, ledgers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``period_totals`` up to date. The state is one row per period, so it needs no watermark."""

    def stage_batch(totals_df: DataFrame) -> list[Change]:
        return [warehouse.replacement(PERIOD_TOTALS, totals_df)]

    return publish_batches(
        period_totals(ledgers),
        warehouse,
        "totals",
        [PERIOD_TOTALS],
        stage_batch,
        "complete",
        every,
    )


def follow_facts(
    warehouse: Warehouse, ledgers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a fact for each ledger row, resolving ids against the stored dimensions at processing time."""

    def stage_batch(batch: DataFrame) -> list[Change]:
        dimensions = deduplicate_dimensions(read_dimensions(warehouse))
        facts = {
            table: resolve_ids(filter_by_kind(batch, kind), dimensions)
            for kind, table in FACTS.items()
        }
        return run_in_parallel(
            warehouse.spark,
            *(partial(warehouse.addition, *entry) for entry in facts.items())
        )

    return publish_batches(
        ledgers, warehouse, "facts", STAR_TABLES, stage_batch, every=every
    )


def follow_members(
    warehouse: Warehouse, ledgers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each name to its dimension table once it has occurred twice in the same ledger.

    The dimensions are append-only, so ids are stable.
    """
    tables = [*DIMENSION_TABLES.values(), EARLY_SIGHTINGS]
    return publish_batches(
        ledgers,
        warehouse,
        "members",
        tables,
        partial(_stage_members, warehouse),
        every=every,
    )


def read_qualified_members(warehouse: Warehouse) -> DataFrame:
    """Return the members that qualified in ``follow_members``, with the load time of the qualifying row."""
    return _find_qualified_members(warehouse.read(EARLY_SIGHTINGS)).join(
        union_dimensions(read_dimensions(warehouse)), list(MEMBER_KEY)
    )


def _stage_members(warehouse: Warehouse, batch: DataFrame) -> list[Change]:
    incoming_df = extract_name_occurrences(batch).select(*EARLY_SIGHTINGS.schema.names)
    existing_df = warehouse.read(EARLY_SIGHTINGS).join(
        incoming_df.select(*MEMBER_KEY).distinct(), list(MEMBER_KEY), "left_semi"
    )
    combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        incoming_df.withColumn("is_new", lit(True))
    )
    earliest_df = materialize(
        _rank_occurrences(combined_df, "is_new"), "earliest_sightings"
    )
    new_members_df = build_new_members(
        _find_qualified_members(earliest_df).select(*MEMBER_KEY),
        union_dimensions(read_dimensions(warehouse)),
    )
    occurrences_change, dimension_changes = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.addition(EARLY_SIGHTINGS, earliest_df.filter("is_new")),
        lambda: stage_dimensions(warehouse, new_members_df),
    )
    return [
        occurrences_change,
        *(change.as_addition() for change in dimension_changes.values()),
    ]


def _rank_occurrences(occurrences_df: DataFrame, *tiebreak_columns: str) -> DataFrame:
    """Return each name's earliest occurrences per ledger. Spark applies the limit before shuffling a frequent name."""
    load_order_window = Window.partitionBy(*MEMBER_KEY, "kind").orderBy(
        "loaded_at", *tiebreak_columns
    )
    return occurrences_df.withColumn(
        "place", row_number().over(load_order_window)
    ).filter(col("place") <= MIN_OCCURRENCES)


def _find_qualified_members(occurrences_df: DataFrame) -> DataFrame:
    qualifying_df = _rank_occurrences(occurrences_df).filter(
        col("place") == MIN_OCCURRENCES
    )
    return qualifying_df.groupBy(*MEMBER_KEY).agg(
        F.min("loaded_at").alias("member_since")
    )
