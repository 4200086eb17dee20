"""Check that every query with a SQL equivalent returns the same columns, types and rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.errors import EmptyListingError
from ledgerloom.queries import sql
from ledgerloom.queries.index import all_queries
from tests.awkward import random_tables, write_dataset
from tests.comparing import assert_matches_sql
from tests.plans import get_executed_plan, written_plans

QUERIES = {name: query for name, query in all_queries().items() if name in sql.names()}
QUERIES_REQUIRING_LISTING = (
    "latest_file",
    "latest_file_per_folder",
    "retract_statements",
)
QUERIES_LISTING_STATEMENTS = ("reconcile_statements_to_ledgers",)
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def compare(spark, data_dir, name):
    with written_plans() as plans:
        result_df = QUERIES[name](spark, data_dir)
    plan_text = "".join([*plans, get_executed_plan(result_df)])
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan_text]
    assert plan_text.count("/statement_words.parquet]") <= 1 + (
        name in QUERIES_LISTING_STATEMENTS
    )
    assert_matches_sql(result_df, data_dir, name)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    tables = random_tables(seed=1)
    data_dirs = {
        "sample": sample_dir,
        "awkward": write_dataset(tmp_path_factory.mktemp("awkward"), tables),
        "empty": write_dataset(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(tables, [])
        ),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["data"], case["name"]): pool.submit(
            compare, spark, data_dirs[case["data"]], case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, data):
    if data == "empty" and name in QUERIES_REQUIRING_LISTING:
        assert isinstance(comparisons[data, name].exception(), EmptyListingError)
    else:
        comparisons[data, name].result()
