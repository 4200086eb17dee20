"""Queries that run data quality checks on the stored star schema and diagnose failures."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.checks import find_failing_values
from ledgerloom.plans.quality import check_warehouse, quarantine_facts, read_models
from ledgerloom.schemas import STAR_TABLES
from ledgerloom.sources.dataset import Dataset
from ledgerloom.star import audit
from ledgerloom.star.expectations import STAR_CHECKS


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every data quality check on the stored dimensions, facts and marts."""
    return check_warehouse(
        Dataset(spark, data_dir).trial_warehouse(*STAR_TABLES)
    ).results


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing values for each data quality check."""
    return find_failing_values(
        read_models(Dataset(spark, data_dir).trial_warehouse(*STAR_TABLES)), STAR_CHECKS
    )


def quarantine_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid facts to separate tables, and return the invalid rows with their failure flags."""
    return quarantine_facts(Dataset(spark, data_dir).trial_warehouse(*STAR_TABLES))


def orphan_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the facts that have no matching dimension row."""
    dataset = Dataset(spark, data_dir)
    return audit.find_orphan_ids(dataset.facts(), dataset.dimensions())


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows in the fact tables."""
    return audit.find_duplicate_facts(Dataset(spark, data_dir).facts())


def dimension_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid dimension members and count the facts that reference each one."""
    dataset = Dataset(spark, data_dir)
    return audit.find_invalid_members(dataset.facts(), dataset.dimensions())


def dimension_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a rebuild would change the existing dimension IDs."""
    dataset = Dataset(spark, data_dir)
    return audit.detect_id_drift(
        dataset.ledgers(), dataset.facts(), dataset.dimensions()
    )


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, padded, multi-valued and long entries in the ledgers' text columns."""
    return audit.profile_text_columns(Dataset(spark, data_dir).ledgers())


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored facts against the ledgers by month."""
    dataset = Dataset(spark, data_dir)
    return audit.reconcile_facts_to_ledgers(dataset.ledgers(), dataset.facts())


def unresolved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger labels that do not resolve to a dimension ID, with the reason for each."""
    return audit.find_unresolved_labels(Dataset(spark, data_dir).ledgers())
