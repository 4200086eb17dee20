"""Compare results as multisets of rows."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.queries import sql


def records(rows: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_multiset(
    rows: DataFrame | pa.Table | list[dict], columns: list[str] | None = None
) -> Counter:
    """Count the occurrences of each row, rounding doubles to twelve significant digits."""

    def normalize_value(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    rows = rows if isinstance(rows, list) else records(rows)
    return Counter(
        tuple(normalize_value(row[column]) for column in columns or row) for row in rows
    )


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[dict]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected, actual.columns)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SELECT in DuckDB over a dataset's tables, with the library's SQL statements available as CTEs."""
    statement = sql.prepend_ctes(query)
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b(FROM|JOIN) {path.stem}\b", statement):
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_matches_sql(actual: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the column names, types and rows match the result of the named SQL query."""
    expected = run_sql(data_dir, f"SELECT * FROM {query_name}")
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    assert_same_rows(actual, expected)
