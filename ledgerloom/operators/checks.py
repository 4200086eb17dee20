"""Declarative data quality checks.

Each check targets a model (a table or view) and can list its own ``violations``. ``run_checks`` counts the
failures of many checks at once, scanning each model only once. Null values fail only ``NotNull``.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ledgerloom.operators.merging import find_duplicate_keys
from ledgerloom.operators.skew import lookup

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Probe:
    """A SQL expression that a check evaluates on each row of a model. Null results are ignored.

    If ``vouches`` is set, the results are valid reference values: every row with a matching value passes.
    """

    model: str
    value: str
    vouches: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule for one column of a model."""

    name: ClassVar[str]
    # If true, count one failure per duplicated probe value instead of one per probed row.
    counts_repeats: ClassVar[bool] = False

    model: str
    column: str

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return the records that violate the rule. The check passes if the result is empty."""

    @abstractmethod
    def probes(self, models: Models) -> Iterator[Probe]:
        """Yield the probes that ``run_checks`` uses to count violations."""


@dataclass(frozen=True)
class RowCheck(Check):
    """A rule that is evaluated on each row independently."""

    @property
    @abstractmethod
    def demand(self) -> str:
        """The SQL predicate that evaluates to false for an invalid row."""

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(f"NOT ({self.demand})")

    def probes(self, models: Models) -> Iterator[Probe]:
        yield Probe(
            self.model,
            f"CASE WHEN NOT ({self.demand}) THEN coalesce(string({self.column}), 'null') END",
        )


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    @property
    def demand(self) -> str:
        return f"{self.column} IS NOT NULL"


@dataclass(frozen=True)
class Between(RowCheck):
    """Check that the column is within the optional bounds, which are exclusive if ``strictly`` is set."""

    name = "between"

    low: float | None = None
    high: float | None = None
    strictly: bool = False

    @property
    def demand(self) -> str:
        op = "<" if self.strictly else "<="
        operands = ((self.low, self.column), (self.column, self.high))
        return (
            " AND ".join(
                f"{left} {op} {right}"
                for left, right in operands
                if None not in (left, right)
            )
            or "true"
        )


@dataclass(frozen=True)
class Expression(RowCheck):
    """Check that a SQL predicate is true or null for every row."""

    name = "expression"

    predicate: str

    @property
    def demand(self) -> str:
        return self.predicate


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate non-null values."""

    name = "unique"
    counts_repeats = True

    def violations(self, models: Models) -> DataFrame:
        return find_duplicate_keys(
            models[self.model].filter(f"{self.column} IS NOT NULL"), [self.column]
        )

    def probes(self, models: Models) -> Iterator[Probe]:
        yield Probe(self.model, self.column)


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Check that the comma-separated columns form a unique composite key. Nulls compare as equal."""

    name = "unique_combination"
    counts_repeats = True

    def violations(self, models: Models) -> DataFrame:
        return find_duplicate_keys(models[self.model], self.column.split(","))

    def probes(self, models: Models) -> Iterator[Probe]:
        cast_exprs = ", ".join(
            f"CAST({column} AS STRING)" for column in self.column.split(",")
        )
        yield Probe(self.model, f"to_json(array({cast_exprs}))")


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every non-null value must exist in column ``field`` of model ``parent``."""

    name = "relationship"

    parent: str
    field: str

    def violations(self, models: Models) -> DataFrame:
        child_df = models[self.model].filter(f"{self.column} IS NOT NULL")
        parent_keys_df = (
            models[self.parent].selectExpr(f"{self.field} AS {self.column}").distinct()
        )
        return lookup(child_df, parent_keys_df, self.column, "left_anti").select(
            *child_df.columns
        )

    def probes(self, models: Models) -> Iterator[Probe]:
        union_df = (
            models[self.model]
            .select(self.column)
            .union(models[self.parent].select(self.field))
        )
        common_type = union_df.schema[0].dataType.simpleString()
        yield Probe(self.model, f"CAST({self.column} AS {common_type})")
        yield Probe(self.parent, f"CAST({self.field} AS {common_type})", vouches=True)


def run_checks(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, including passing checks, with its ``failures`` count and a ``passed`` flag."""
    failures_df = _count_failures_by_value(models, checks).select("number", "failures")
    all_checks_df = failures_df.sparkSession.range(
        len(checks), numPartitions=1
    ).selectExpr("int(id)", "0L")
    totals_df = (
        failures_df.union(all_checks_df)
        .groupBy("number")
        .agg(F.sum("failures").alias("failures"))
    )
    return _with_check_names(totals_df, checks).withColumn(
        "passed", col("failures") == 0
    )


def find_failing_values(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and failing ``value`` (as a string), with that value's ``failures`` count."""
    return _with_check_names(_count_failures_by_value(models, checks), checks)


def _count_failures_by_value(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Count failures per check and probe value in a single shuffle. ``number`` is the index into ``checks``."""
    if not checks:
        raise ValueError("There are no checks to run")
    probes_by_model = defaultdict(list)
    for index, check in enumerate(checks):
        for probe in check.probes(models):
            probes_by_model[probe.model].append(
                f"{index}, string({probe.value}), {probe.vouches}"
            )
    probe_dfs = (
        models[model].selectExpr(
            f"stack({len(probes)}, {', '.join(probes)}) AS (number, value, vouches)"
        )
        for model, probes in probes_by_model.items()
    )
    row_count = count("*")
    is_uniqueness_check = col("number").isin(
        [index for index, check in enumerate(checks) if check.counts_repeats]
    )
    failures = (
        when(F.max("vouches"), 0)
        .when(is_uniqueness_check, (row_count > 1).cast("long"))
        .otherwise(row_count)
    )
    return (
        reduce(DataFrame.union, probe_dfs)
        .filter("value IS NOT NULL")
        .groupBy("number", "value")
        .agg(failures.alias("failures"))
        .filter("failures > 0")
    )


def _with_check_names(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    metadata = {
        "model": [check.model for check in checks],
        "check_name": [check.name for check in checks],
        "column_name": [check.column for check in checks],
    }
    metadata_cols = (
        lit(values)[col("number")].alias(name) for name, values in metadata.items()
    )
    return df.select(*metadata_cols, "*").drop("number")
