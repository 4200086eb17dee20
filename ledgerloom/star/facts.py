"""Build facts from ledger rows by resolving their labels to dimension IDs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.functions.labels import primary_category
from ledgerloom.operators.skew import lookup
from ledgerloom.schemas import DIMENSIONS, FACT_COLUMNS


def dimension_join_keys() -> dict[str, Column]:
    """Return the ledger-side join key for each dimension. Labels are not trimmed."""
    return {
        "payee": col("payee"),
        "category": primary_category(),
        "envelope": col("envelope"),
    }


def deduplicate_dimensions(dimensions: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Keep the lowest ID per name, so that joins to manually edited dimensions cannot duplicate facts."""
    return {
        name: df.groupBy(name).agg(F.min(f"{name}_id").alias(f"{name}_id"))
        for name, df in dimensions.items()
    }


def resolve_ids(ledger: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one fact per ledger row, with null IDs for unmatched labels. Member names must be unique."""
    facts = ledger.withColumns(dimension_join_keys())
    for name in DIMENSIONS:
        facts = lookup(facts, dimensions[name], name)
    return facts.select(*FACT_COLUMNS)
