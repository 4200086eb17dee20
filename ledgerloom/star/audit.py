"""Audit a stored star schema for data quality issues and drift from the source ledgers.

``ledgers`` and ``facts`` hold both expense and income rows; ``dimensions`` maps names to stored tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, length, lit, when

from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.labels import is_capitalised, is_padded, is_single_name
from ledgerloom.operators.merging import find_duplicate_keys
from ledgerloom.operators.skew import lookup, salted_left_join
from ledgerloom.operators.tagging import (
    explode_tagged,
    union_tagged,
    explode_failure_reasons,
)
from ledgerloom.schemas import DIMENSIONS, FACT_COLUMNS, KINDS, TOTAL
from ledgerloom.scratch import materialize
from ledgerloom.star.dimensions import (
    MEMBER_KEY,
    union_dimensions,
    select_member_names,
    assign_member_ids,
)
from ledgerloom.star.facts import dimension_join_keys

FACT_FLAGS = ("bad_amount", *(f"bad_{name}" for name in DIMENSIONS))
PROFILED_COLUMNS = ("payee", "category", "description", "envelope", "source_file")
# Names longer than this would not fit the narrow columns that reporting databases often have.
LONG_NAME_THRESHOLD = 50

_MEMBER_ID_KEY = ["dimension", "member_id"]


def flag_facts(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Add the ``FACT_FLAGS`` columns, marking non-positive amounts and IDs missing from their dimension."""
    referenced_ids = _unpivot_dimension_ids(facts).select(*_MEMBER_ID_KEY).distinct()
    orphans = materialize(
        referenced_ids.join(union_dimensions(dimensions), _MEMBER_ID_KEY, "left_anti"),
        "orphan_ids",
    )

    def build_orphan_flags(name: str) -> DataFrame:
        return orphans.filter(col("dimension") == name).selectExpr(
            f"member_id AS {name}_id", f"true AS bad_{name}"
        )

    flags_by_key = {f"{name}_id": build_orphan_flags(name) for name in DIMENSIONS}
    flagged_df = salted_left_join(facts, flags_by_key).withColumn(
        "bad_amount", expr("amount <= 0")
    )
    return flagged_df.fillna(False, list(FACT_FLAGS)).select(
        *facts.columns, *FACT_FLAGS
    )


def find_orphan_ids(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign keys missing from their dimension, with fact counts, total amounts and date ranges."""
    referenced_ids = (
        _unpivot_dimension_ids(facts)
        .groupBy("kind", *_MEMBER_ID_KEY)
        .agg(
            count("*").alias("fact_rows"),
            total().alias("amount"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )
    orphans = referenced_ids.join(
        union_dimensions(dimensions), _MEMBER_ID_KEY, "left_anti"
    )
    return orphans.select(*referenced_ids.columns).withColumnRenamed(
        "member_id", "missing_id"
    )


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return facts duplicated within a table, with the excess amount from the extra copies."""
    duplicates = find_duplicate_keys(facts, ["kind", *FACT_COLUMNS])
    return duplicates.withColumn(
        "excess_amount", expr("amount * (copies - 1)").cast(TOTAL)
    )


def find_invalid_members(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per stored member and violated rule, with the number of facts referencing the member."""
    members = union_dimensions(dimensions)
    rules = {
        "id_below_one": expr("member_id < 1"),
        "null_name": expr("member_name IS NULL"),
        "repeated_name": expr("copies IS NOT NULL"),
    }
    violations = explode_failure_reasons(
        lookup(members, find_duplicate_keys(members, MEMBER_KEY), MEMBER_KEY), rules
    )
    return _with_fact_counts(violations, facts).select(
        *_MEMBER_ID_KEY, "reason", "member_name", "fact_rows"
    )


def detect_id_drift(
    ledgers: DataFrame, facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each name's stored ID with the ID a rebuild would assign, and count the affected facts."""
    stored_members = (
        _with_fact_counts(
            union_dimensions(dimensions).filter("member_name IS NOT NULL"), facts
        )
        .groupBy(*MEMBER_KEY)
        .agg(F.min("member_id").alias("old_id"), F.sum("fact_rows").alias("fact_rows"))
    )
    rebuilt_members = assign_member_ids(select_member_names(ledgers)).withColumnRenamed(
        "member_id", "new_id"
    )
    return stored_members.join(rebuilt_members, list(MEMBER_KEY), "full").selectExpr(
        *MEMBER_KEY,
        "old_id",
        "new_id",
        """CASE WHEN old_id IS NULL THEN 'added'
                WHEN new_id IS NULL THEN 'dropped'
                WHEN old_id = new_id THEN 'same'
                ELSE 'renumbered' END AS status""",
        "coalesce(fact_rows, 0) AS fact_rows",
    )


def find_unresolved_labels(ledgers: DataFrame) -> DataFrame:
    """Return labels that a rebuild would leave without an ID, with the reason, row count and total amount."""
    labels = (
        ledgers.select(
            "kind",
            "amount",
            explode_tagged(dimension_join_keys(), "dimension", "label"),
        )
        .filter("label IS NOT NULL")
        .groupBy("kind", "dimension", "label")
        .agg(count("*").alias("row_count"), total().alias("amount"))
    )
    label = col("label")
    reason = (
        when(~is_single_name(label), "comma")
        .when((col("dimension") == "category") & ~is_capitalised(label), "not_capital")
        .when(is_padded(label), "padded")
        .otherwise("rare")
    )
    unresolved_df = labels.join(
        select_member_names(ledgers).toDF("dimension", "label"),
        ["dimension", "label"],
        "left_anti",
    )
    return unresolved_df.select(
        "kind", "dimension", "label", reason.alias("reason"), "row_count", "amount"
    )


def reconcile_facts_to_ledgers(ledgers: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile facts against the ledgers per kind and month, matching rows on date and amount."""
    match_key = ("kind", "txn_date", "amount")
    return (
        union_tagged(
            {"raw": ledgers.select(*match_key), "stage": facts.select(*match_key)},
            "layer",
        )
        .groupBy(*match_key)
        .agg(
            expr("count_if(layer = 'raw') AS in_raw"),
            expr("count_if(layer = 'stage') AS in_stage"),
        )
        .groupBy("kind", month_start().alias("month_start"))
        .agg(
            F.sum("in_raw").alias("raw_rows"),
            F.sum("in_stage").alias("stage_rows"),
            total(expr("amount * in_raw")).alias("raw_amount"),
            total(expr("amount * in_stage")).alias("stage_amount"),
            expr("sum(greatest(in_raw - in_stage, 0)) AS raw_only"),
            expr("sum(greatest(in_stage - in_raw, 0)) AS stage_only"),
        )
        .withColumn("in_step", expr("raw_only = 0 AND stage_only = 0"))
    )


def profile_text_columns(ledgers: DataFrame) -> DataFrame:
    """Profile each ledger's text columns, counting long values and those the dimension build drops or trims."""
    group_columns = ["kind", "column_name"]
    values = explode_tagged(
        {name: col(name) for name in PROFILED_COLUMNS}, "column_name", "value"
    )
    value_counts = (
        ledgers.select("kind", values).groupBy(*group_columns, "value").count()
    )
    # Add a zero-count row for each column so that an empty ledger still appears in the profile.
    placeholders = (
        ledgers.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(KINDS))))
        .select("*", explode(lit(list(PROFILED_COLUMNS))), lit(None), lit(0))
    )
    value = col("value")
    metrics = {
        "row_count": lit(True),
        "null_count": value.isNull(),
        "empty_count": value == "",
        "padded_count": is_padded(value),
        "comma_count": value.contains(","),
        "long_count": length(value) > LONG_NAME_THRESHOLD,
    }
    return (
        value_counts.union(placeholders)
        .groupBy(*group_columns)
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in metrics.items()
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def _unpivot_dimension_ids(facts: DataFrame) -> DataFrame:
    ids = explode_tagged(
        {name: col(f"{name}_id") for name in DIMENSIONS}, *_MEMBER_ID_KEY
    )
    return facts.select("*", ids).filter("member_id IS NOT NULL")


def _with_fact_counts(members: DataFrame, facts: DataFrame) -> DataFrame:
    fact_counts = (
        _unpivot_dimension_ids(facts)
        .groupBy(*_MEMBER_ID_KEY)
        .agg(count("*").alias("fact_rows"))
    )
    return members.join(fact_counts, _MEMBER_ID_KEY, "left").fillna(0, ["fact_rows"])
