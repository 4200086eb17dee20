"""Select the members of the payee, category and envelope dimensions and assign their surrogate keys.

All dimensions are processed together, as rows of (dimension, member_name, member_id).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count_if, expr, greatest, when

from ledgerloom.functions.labels import is_capitalised, is_single_name, trim_name
from ledgerloom.operators.ordering import with_row_numbers
from ledgerloom.operators.skew import lookup
from ledgerloom.operators.tagging import explode_tagged, union_tagged
from ledgerloom.schemas import DIMENSIONS, KINDS

MEMBER_KEY = ("dimension", "member_name")
# Minimum occurrences of a name within one ledger; a single occurrence may be an extraction error.
MIN_OCCURRENCES = 2


def candidate_name(dimension: str) -> Column:
    """Return a ledger row's trimmed label for a dimension, or null if it is not eligible to be a member."""
    label = col(dimension)
    eligible = (
        is_single_name(label) & is_capitalised(label)
        if dimension == "category"
        else is_single_name(label)
    )
    return when(eligible, trim_name(label))


def extract_name_occurrences(
    ledgers: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Explode each ledger row into one row per candidate member name."""
    names = explode_tagged(
        {dimension: candidate_name(dimension) for dimension in dimensions}, *MEMBER_KEY
    )
    return ledgers.select("*", names).filter("member_name IS NOT NULL")


def select_member_names(
    ledgers: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return names that reach ``MIN_OCCURRENCES`` in either ledger. Counts are not summed across ledgers."""
    max_ledger_count = greatest(*(count_if(col("kind") == kind) for kind in KINDS))
    name_counts = (
        extract_name_occurrences(ledgers, dimensions)
        .groupBy(*MEMBER_KEY)
        .agg(max_ledger_count.alias("sightings"))
    )
    return name_counts.filter(col("sightings") >= MIN_OCCURRENCES).select(*MEMBER_KEY)


def assign_member_ids(names: DataFrame, collation: str | None = None) -> DataFrame:
    """Assign IDs from 1 per dimension, sorting names by code point or by a Spark ``collation`` such as 'ru'."""
    collation_keys = [collate("member_name", collation)] if collation else []
    return with_row_numbers(
        names, ["dimension"], [*collation_keys, "member_name"], "member_id"
    )


def build_new_members(names: DataFrame, stored_members: DataFrame) -> DataFrame:
    """Return the names not yet stored, with IDs continuing from each dimension's maximum ID."""
    max_ids = stored_members.groupBy("dimension").agg(
        F.max("member_id").alias("last_id")
    )
    new_members = assign_member_ids(
        names.join(
            stored_members.select(*MEMBER_KEY).distinct(), list(MEMBER_KEY), "left_anti"
        )
    )
    offset_df = lookup(new_members, max_ids, "dimension").withColumn(
        "member_id", expr("member_id + greatest(last_id, 0)")
    )
    return offset_df.drop("last_id")


def union_dimensions(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the dimension tables into rows of (dimension, member_id, member_name)."""
    renamed_dfs = {
        name: df.selectExpr(f"{name}_id AS member_id", f"{name} AS member_name")
        for name, df in dimensions.items()
    }
    return union_tagged(renamed_dfs, "dimension")


def to_dimension_table(members: DataFrame, dimension: str) -> DataFrame:
    """Select one dimension's members and rename the columns to match its table schema."""
    dimension_members = members.filter(col("dimension") == dimension)
    return dimension_members.select("member_id", "member_name").toDF(
        f"{dimension}_id", dimension
    )
