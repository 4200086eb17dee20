"""Check that query plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from ledgerloom.extraction import cells
from ledgerloom.extraction.blocks import PAGES_PER_CHUNK, column_at
from ledgerloom.extraction.lines import mark_words
from ledgerloom.ledgers.queue import LoadQueue, violations
from ledgerloom.operators.merging import delete_insert
from ledgerloom.plans import refresh
from ledgerloom.plans.load import apply_loads, read_ledgers
from ledgerloom.plans.marts import load_and_adjust_totals
from ledgerloom.queries import modelling, reports
from ledgerloom.schemas import (
    DIMENSIONS,
    FACT_COLUMNS,
    LEDGERS,
    LOAD_REQUESTS,
    PARSED_TXNS,
    STATEMENT_WORDS,
)
from ledgerloom.sources.dataset import Dataset
from ledgerloom.star.audit import flag_facts
from ledgerloom.star.facts import deduplicate_dimensions, resolve_ids
from tests.awkward import random_tables, write_dataset
from tests.building import (
    HEADER,
    entry,
    populate_ledgers,
    make_df,
    make_page_words,
    make_parsed_rows,
    make_queue,
    make_request,
)
from tests.comparing import to_multiset
from tests.plans import get_executed_plan, written_plans

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(row_counts.to_pylist()) / sum(row_counts.to_pylist())


def find_ledger_shuffles(plans: list[str]) -> list[str]:
    """Return the shuffles by ledger key or month, excluding per-request shuffles and those for the totals."""
    keys = re.findall(
        r"Exchange \w+partitioning\((.*)",
        "".join(plan for plan in plans if "loaded_at" in plan),
    )
    return [
        key
        for key in keys
        if re.search("envelope|year_month", key) and "load_id" not in key
    ]


def test_skewed_join_key_is_split_when_dimensions_are_too_large_to_broadcast(
    spark, configure
):
    configure(LARGE_DATA_CONF)
    label_exprs = (
        f"if(pmod(hash(id, '{name}'), 3) = 0, '0', string(id % 997)) AS {name}"
        for name in DIMENSIONS
    )
    ledger_df = spark.range(200_000, numPartitions=16).selectExpr(
        "current_date() AS txn_date", "xxhash64(id) AS amount", *label_exprs
    )
    dimensions = {
        name: spark.range(997).selectExpr(f"id AS {name}_id", f"string(id) AS {name}")
        for name in DIMENSIONS
    }
    facts_df = resolve_ids(ledger_df, deduplicate_dimensions(dimensions))
    assert len(facts_df.toArrow()) == 200_000
    assert get_executed_plan(facts_df).count("skew=true") == len(DIMENSIONS)
    assert max_partition_share(facts_df) < 0.1


def test_duplicate_facts_do_not_cause_partition_skew(spark, configure):
    configure(
        LARGE_DATA_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    id_exprs = (f"if(id % 3 = 0, 0, id % 997) AS {name}_id" for name in DIMENSIONS)
    facts_df = spark.range(200_000, numPartitions=16).selectExpr(
        "current_date AS txn_date", *id_exprs, "id % 3 * id AS amount"
    )
    dimensions = {
        name: spark.range(5, 997).selectExpr(f"id AS {name}_id", f"'' AS {name}")
        for name in DIMENSIONS
    }
    flagged_df = flag_facts(facts_df, dimensions)
    merged_df = delete_insert(facts_df, facts_df.filter("amount = 1"), FACT_COLUMNS)
    assert (
        flagged_df.filter("bad_payee = (payee_id < 5)").count()
        == merged_df.count()
        == 200_000
    )
    assert (
        max_partition_share(flagged_df) < 0.1 and max_partition_share(merged_df) < 0.1
    )


def test_skewed_request_is_split_despite_downstream_grouping_by_request(
    spark, configure
):
    configure(LARGE_DATA_CONF)
    txns_df = spark.range(200_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS load_id", "id AS seq"
    )
    txns_df = txns_df.withColumn("kind", lit("expense")).unionByName(
        make_df(spark, PARSED_TXNS, []), True
    )
    requests_df = make_df(
        spark, LOAD_REQUESTS, [make_request(load_id, "a.pdf") for load_id in range(997)]
    )
    violations_df = violations(LoadQueue(requests_df, txns_df))
    assert len(violations_df.toArrow()) == 2 * 200_000
    assert "skew=true" in get_executed_plan(violations_df)


def test_extraction_shuffles_and_sorts_words_once(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(cells, "materialize", lambda df, purpose: df)
    plan = get_executed_plan(
        cells.printed_rows(mark_words(Dataset(spark, sample_dir).read(STATEMENT_WORDS)))
    )
    assert re.findall(r"\+- (Exchange|Sort|FileScan|\w*Join|\w*Python)\b", plan) == [
        "Sort",
        "Exchange",
        "FileScan",
    ]


def test_row_numbering_of_long_statement_is_distributed_across_partitions(
    spark, configure
):
    configure(LARGE_DATA_CONF)
    page_count = 40 * PAGES_PER_CHUNK
    words_df = (
        make_df(
            spark,
            STATEMENT_WORDS,
            make_page_words(
                "long.pdf", 1, {40: "Доход@40", 70: HEADER, 100: "01.03.2024@40 5@540"}
            ),
        )
        .withColumn("page", explode(sequence(lit(1), lit(page_count))))
        .filter("page = 1 OR top > 40")
    )
    row_texts_df = cells.extract_row_texts(words_df)
    assert row_texts_df.filter("seq = page AND kind = 'income'").count() == page_count
    assert max_partition_share(row_texts_df) < 0.2


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(reports.top_payees_by_month(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [modelling.expense_by_day, modelling.income_by_month, reports.monthly_cash_flow],
)
def test_totals_prune_columns_to_date_and_amount(spark, sample_dir, query):
    read_schemas = set(
        re.findall(r"ReadSchema: (\S+)", get_executed_plan(query(spark, sample_dir)))
    )
    assert read_schemas == {"struct<txn_date:date,amount:decimal(12,2)>"}


def test_month_filter_is_pushed_down_as_date_ranges(spark, sample_dir):
    warehouse = Dataset(spark, sample_dir).trial_warehouse(LEDGERS["expense"])
    plan = get_executed_plan(
        warehouse.read(LEDGERS["expense"], {202312, 202401, 202403})
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)]", plan)
    assert re.findall(r"(\w+)\(txn_date,([\d-]+)\)", pushed_filters) == [
        ("GreaterThanOrEqual", "2023-12-01"),
        ("LessThan", "2024-02-01"),
        ("GreaterThanOrEqual", "2024-03-01"),
        ("LessThan", "2024-04-01"),
    ]


def test_load_merges_and_writes_with_one_shuffle(spark, warehouse):
    populate_ledgers(warehouse, [entry(1), entry(2)])
    with written_plans() as plans:
        apply_loads(
            warehouse,
            make_queue(
                spark, [make_request(1, "A")], make_parsed_rows(1, entry(2), entry(3))
            ),
        )
    assert to_multiset(read_ledgers(warehouse), ["amount", "source_file"]) == {
        (1, "old.pdf"): 1,
        (2, "A"): 1,
        (3, "A"): 1,
    }
    assert len(find_ledger_shuffles(plans)) == 1


def test_totals_and_ledgers_share_one_merge(spark, warehouse):
    populate_ledgers(warehouse, [entry(1)])
    with written_plans() as plans:
        changes_df = load_and_adjust_totals(
            warehouse,
            make_queue(spark, [make_request(1, "A")], make_parsed_rows(1, entry(2))),
        )
    assert to_multiset(changes_df, ["rows_added", "old_amount", "new_amount"]) == {
        (1, 1, 3): 2
    }
    assert len(find_ledger_shuffles(plans)) == 1


def test_refresh_load_step_does_not_rescan_statement_words(
    spark, tmp_path, monkeypatch
):
    input_files = []

    def apply_loads_spy(warehouse, queue):
        input_files.extend(queue.requests.inputFiles() + queue.rows.inputFiles())
        return apply_loads(warehouse, queue)

    monkeypatch.setattr(refresh, "apply_loads", apply_loads_spy)
    modelling.refresh_warehouse(spark, write_dataset(tmp_path, random_tables(seed=1)))
    assert input_files and not [
        file for file in input_files if STATEMENT_WORDS.name in file
    ]


def test_column_lookup_supports_any_number_of_bands(spark):
    bands_expr = "transform(sequence(0, 9), it -> struct(string(it) AS column_name, it AS left_edge, it + 1 AS right_edge))"
    words_df = spark.range(-1, 11).selectExpr("id AS x0", f"{bands_expr} AS bands")
    assert [name for (name,) in words_df.select(column_at()).collect()] == [
        None,
        *"0123456789",
        None,
    ]
