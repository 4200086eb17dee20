"""Queries that build the dimension tables, fact tables and data marts."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ledgerloom.ledgers.queue import LoadQueue
from ledgerloom.operators.skew import lookup
from ledgerloom.operators.tagging import union_tagged
from ledgerloom.plans import star
from ledgerloom.plans.load import apply_loads
from ledgerloom.plans.marts import publish_marts, reopen_and_register
from ledgerloom.plans.refresh import refresh_all
from ledgerloom.schemas import (
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_COLUMNS,
    FACTS,
    LEDGERS,
    LOAD_REQUESTS,
    PARSED_TXNS,
    STAR_TABLES,
    STATEMENT_FILES,
    STATEMENT_WORDS,
    TOTAL,
    Table,
)
from ledgerloom.scratch import materialize
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.star.marts import (
    EXPENSE_BY_DAY,
    EXPENSE_BY_MONTH,
    INCOME_BY_MONTH,
    MARTS,
    Mart,
    period_totals,
)


def dim_payee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension of payees that recur in a ledger, assigning IDs in name order."""
    return _rebuild_dimension(spark, data_dir, "payee")


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension of capitalised single categories that recur in a ledger, assigning IDs in name order."""
    return _rebuild_dimension(spark, data_dir, "category")


def dim_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension of cash accounts that recur in a ledger, assigning IDs in name order."""
    return _rebuild_dimension(spark, data_dir, "envelope")


def fact_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expense fact table, replacing ledger labels with dimension IDs."""
    return _rebuild_facts(spark, data_dir, "expense")


def fact_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the income fact table, replacing ledger labels with dimension IDs."""
    return _rebuild_facts(spark, data_dir, "income")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema and return the stored facts with their dimension member names."""
    warehouse = _create_ledger_warehouse(spark, data_dir)
    star.rebuild_star(warehouse)
    return _read_facts_with_names(warehouse)


def propagate_loads_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, propagate queued loads while preserving IDs, and return the facts with member names."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_ledger_warehouse(spark, data_dir)
    star.rebuild_star(warehouse)
    apply_loads(
        warehouse, LoadQueue(dataset.read(LOAD_REQUESTS), dataset.read(PARSED_TXNS))
    )
    star.update_star(warehouse)
    return _read_facts_with_names(warehouse)


def extend_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new members from the ledgers to the stored dimensions without requiring a fact table rebuild."""
    return star.add_new_members(
        Dataset(spark, data_dir).trial_warehouse(
            *LEDGERS.values(), *DIMENSION_TABLES.values()
        )
    )


def delete_insert_facts(
    spark: SparkSession,
    data_dir: str,
    loaded_since: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge recently loaded expenses into the expense fact table."""
    tables = (LEDGERS["expense"], FACTS["expense"], *DIMENSION_TABLES.values())
    return star.update_facts(
        Dataset(spark, data_dir).trial_warehouse(*tables), "expense", loaded_since
    )


def expense_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily expense totals and register them as the ``expense_by_day`` temp view."""
    return _build_mart_from_ledger(spark, data_dir, EXPENSE_BY_DAY)


def expense_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly expense totals and register them as the ``expense_by_month`` temp view."""
    return _build_mart_from_ledger(spark, data_dir, EXPENSE_BY_MONTH)


def income_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly income totals and register them as the ``income_by_month`` temp view."""
    return _build_mart_from_ledger(spark, data_dir, INCOME_BY_MONTH)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three marts as views over the fact tables and return their union."""
    views = publish_marts(
        Dataset(spark, data_dir).trial_warehouse(*FACTS.values(), with_catalog=True)
    )
    return union_tagged(
        {
            mart.name: mart.by_period_start(spark.table(views[mart.name]))
            for mart in MARTS
        },
        "mart",
    )


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen a warehouse in an empty catalog before and after a rebuild, and summarise its tables and views."""
    tables = (*LEDGERS.values(), *STAR_TABLES)
    warehouse = Dataset(spark, data_dir).trial_warehouse(*tables, with_catalog=True)
    publish_marts(warehouse)

    def reopen_and_summarise(run_number: int) -> DataFrame:
        warehouse.catalog.forget()
        summary = _summarize_catalog_tables(
            reopen_and_register(spark, warehouse.root), tables
        )
        return materialize(
            summary.select(lit(run_number).alias("opening"), "*"), "opening"
        )

    before_rebuild = reopen_and_summarise(1)
    star.rebuild_star(Warehouse(spark, warehouse.root))
    return before_rebuild.union(reopen_and_summarise(2))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archive and return each period's total and non-null ID count per dimension."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(*LEDGERS.values(), with_catalog=True)
    refresh_all(warehouse, dataset.read(STATEMENT_FILES), dataset.read(STATEMENT_WORDS))
    has_id_flags = {
        f"with_{name}": expr(f"int({name}_id IS NOT NULL)") for name in DIMENSIONS
    }
    return period_totals(star.read_facts(warehouse), **has_id_flags)


def _create_ledger_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Dataset(spark, data_dir).trial_warehouse(*LEDGERS.values())


def _read_facts_with_names(warehouse: Warehouse) -> DataFrame:
    facts = star.read_facts(warehouse)
    for name, members in star.read_dimensions(warehouse).items():
        facts = lookup(facts, members, f"{name}_id")
    return facts.select("kind", *FACT_COLUMNS, *DIMENSIONS)


def _summarize_catalog_tables(
    warehouse: Warehouse, tables: Sequence[Table]
) -> DataFrame:
    """Return the row count and total amount of each given table and each mart, read through the catalog."""

    def summarise_table(layer: str, name: str) -> DataFrame:
        df = warehouse.spark.table(warehouse.catalog.name_of(layer, name))
        return df.select(
            lit("datamarts" if layer == "marts" else layer).alias("layer"),
            lit(name).alias("object_name"),
            lit(layer == "marts").alias("is_view"),
            count("*").alias("row_count"),
            (F.sum("amount") if "amount" in df.columns else lit(None))
            .cast(TOTAL)
            .alias("amount"),
        )

    identifiers = [
        *((table.layer, table.name) for table in tables),
        *(("marts", mart.name) for mart in MARTS),
    ]
    return reduce(
        DataFrame.union, (summarise_table(*identifier) for identifier in identifiers)
    )


def _rebuild_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = _create_ledger_warehouse(spark, data_dir)
    star.rebuild_dimensions(warehouse, [name])
    return warehouse.read(DIMENSION_TABLES[name])


def _rebuild_facts(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    warehouse = _create_ledger_warehouse(spark, data_dir)
    star.rebuild_dimensions(warehouse)
    return star.rebuild_facts(warehouse, kind)


def _build_mart_from_ledger(
    spark: SparkSession, data_dir: str, mart: Mart
) -> DataFrame:
    """Build a mart directly from its ledger. Dimension lookups preserve all rows, so the totals match the facts."""
    totals = mart.over(Dataset(spark, data_dir).read(LEDGERS[mart.kind]))
    totals.createOrReplaceTempView(mart.name)
    return totals
