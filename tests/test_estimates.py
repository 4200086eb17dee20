"""Check that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerloom.queries import reports
from ledgerloom.schemas import DIMENSIONS
from tests.awkward import random_tables, write_dataset
from tests.comparing import run_sql


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "large":
        return str(data_root / "sf0.1")
    tables = random_tables(seed=9)
    return write_dataset(
        tmp_path_factory.mktemp("data"),
        tables if request.param == "awkward" else dict.fromkeys(tables, []),
    )


@pytest.fixture(scope="module")
def rows(data_dir):
    return run_sql(
        data_dir, "SELECT * EXCLUDE (description, loaded_at) FROM ledger_rows"
    ).to_pylist()


def test_distinct_counts(spark, data_dir, rows):
    groups = defaultdict(list)
    for row in rows:
        for period in (f"{row['txn_date']:%Y-%m}", f"{row['txn_date']:%Y}", "all"):
            groups[row["kind"], period].append(row)
    estimates = reports.approx_distinct_payees(spark, data_dir).collect()
    assert {(row.kind, row.period): row.row_count for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for estimate in estimates:
        for column in ("payee", "envelope"):
            exact_count = len(
                {
                    row[column].strip(" ")
                    for row in groups[estimate.kind, estimate.period]
                    if row[column] is not None
                }
            )
            assert abs(estimate[f"{column}s"] - exact_count) <= 0.03 * exact_count


def test_quantiles(spark, data_dir, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["kind"], row["first_category"]].append(row["amount"])
    estimates = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert {(row.kind, row.category): row.row_count for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for estimate in estimates:
        amounts = sorted(groups[estimate.kind, estimate.category])
        size = estimate.row_count
        assert estimate.p50 <= estimate.p90 <= estimate.p99
        for percent in (50, 90, 99):
            min_rank = math.floor((percent - 0.5) * size / 100)
            max_rank = math.ceil((percent + 0.5) * size / 100)
            assert estimate[f"p{percent}"] in amounts[max(min_rank, 1) - 1 : max_rank]


def test_frequent_labels(spark, data_dir, rows):
    expenses = [row for row in rows if row["kind"] == "expense"]
    exact_counts = Counter(
        (name, row[name])
        for row in expenses
        for name in DIMENSIONS
        if row[name] is not None
    )
    estimates = {
        (name, label): count
        for name, label, count in reports.approx_frequent_labels(
            spark, data_dir
        ).collect()
    }
    assert {
        label for label, count in exact_counts.items() if count >= 0.01 * len(expenses)
    } <= estimates.keys()
    for label, count in estimates.items():
        assert exact_counts[label] >= 0.005 * len(expenses)
        assert abs(count - exact_counts[label]) <= 0.001 * len(expenses)
