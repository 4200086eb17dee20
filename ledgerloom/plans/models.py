"""Jobs that fit a model to the expense ledger and publish its predictions and evaluation metrics."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.learning.categories import accuracy, suggest_categories
from ledgerloom.learning.forecast import forecast_errors, forecast_spending
from ledgerloom.learning.segments import segment_accounts
from ledgerloom.schemas import (
    CATEGORY_SUGGESTIONS,
    ENVELOPE_SEGMENTS,
    FORECAST_ERRORS,
    LEDGERS,
    SEGMENT_PROFILES,
    SPEND_FORECASTS,
    SUGGESTION_ACCURACY,
    Table,
)
from ledgerloom.scratch import temporary_tables
from ledgerloom.sources.warehouse import Warehouse


def store_suggestions(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``category_suggestions`` and ``suggestion_accuracy``, and return the suggestions."""
    with temporary_tables():
        suggestions = suggest_categories(_read_expense_ledger(warehouse))
        return _publish(
            warehouse, CATEGORY_SUGGESTIONS, suggestions, SUGGESTION_ACCURACY, accuracy
        )


def store_forecasts(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Overwrite ``spend_forecasts`` and ``forecast_errors``, and return the forecasts."""
    forecasts = forecast_spending(_read_expense_ledger(warehouse), cutoff)
    return _publish(
        warehouse, SPEND_FORECASTS, forecasts, FORECAST_ERRORS, forecast_errors
    )


def store_segments(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``envelope_segments`` and ``segment_profiles``, and return the segment assignments."""
    with temporary_tables():
        result = segment_accounts(_read_expense_ledger(warehouse))
        return _publish(
            warehouse,
            ENVELOPE_SEGMENTS,
            result.envelopes,
            SEGMENT_PROFILES,
            lambda _: result.summary(),
        )


def _read_expense_ledger(warehouse: Warehouse) -> DataFrame:
    warehouse.create(LEDGERS["expense"])
    return warehouse.read(LEDGERS["expense"])


def _publish(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    metrics_table: Table,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    change = warehouse.replacement(table, df)
    warehouse.publish(
        change,
        warehouse.replacement(metrics_table, evaluate(warehouse.read_change(change))),
    )
    return warehouse.read(table)
