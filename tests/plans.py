"""Capture the physical plans of the tables a job writes, which the plan of its result does not show."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter

_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)
_write_parquet = DataFrameWriter.parquet


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_and_write(writer: DataFrameWriter, *args, **options) -> None:
    if (plans := _plans.get()) is not None:
        plans.append(get_executed_plan(writer._df))
    _write_parquet(writer, *args, **options)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Collect the plans of Parquet writes in this context, including writes from threads that its jobs start."""
    token = _plans.set(plans := [])
    try:
        yield plans
    finally:
        _plans.reset(token)
