"""Data quality checks for the dimensions, facts and marts."""

from ledgerloom.operators.checks import (
    Between,
    Check,
    Expression,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
)
from ledgerloom.schemas import DIMENSION_TABLES, FACTS, Table
from ledgerloom.star.marts import MARTS, Mart


def _amount_checks(model: str) -> list[Check]:
    return [
        NotNull(model, "amount"),
        Between(model, "amount", low=0, strictly=True),
        Expression(model, "amount", "amount > 0"),
    ]


def _dimension_checks(table: Table) -> list[Check]:
    id_column, name_column = table.schema.names
    key_checks = [
        check(table.name, column)
        for column in (id_column, name_column)
        for check in (Unique, NotNull)
    ]
    return [*key_checks, Between(table.name, id_column, low=1)]


def _fact_checks(table: Table) -> list[Check]:
    foreign_key_checks = [
        Relationship(table.name, f"{name}_id", parent.name, f"{name}_id")
        for name, parent in DIMENSION_TABLES.items()
    ]
    return [
        NotNull(table.name, "txn_date"),
        *_amount_checks(table.name),
        *foreign_key_checks,
    ]


def _mart_checks(mart: Mart) -> list[Check]:
    if not mart.monthly:
        return [
            Unique(mart.name, "txn_date"),
            NotNull(mart.name, "txn_date"),
            *_amount_checks(mart.name),
        ]
    return [
        UniqueCombination(mart.name, "txn_year,txn_month"),
        NotNull(mart.name, "txn_year"),
        NotNull(mart.name, "txn_month"),
        Between(mart.name, "txn_month", low=1, high=12),
        *_amount_checks(mart.name),
    ]


STAR_CHECKS: tuple[Check, ...] = (
    *(
        check
        for table in DIMENSION_TABLES.values()
        for check in _dimension_checks(table)
    ),
    *(check for table in FACTS.values() for check in _fact_checks(table)),
    *(check for mart in MARTS for check in _mart_checks(mart)),
)
