"""Report daily load volumes and invalid row counts from request and row streams with late or duplicate data.

A stream-stream join would put every row of a large request in one state partition, so the streams are
unioned and aggregated by request instead. Rows provide the counts and the request provides the date;
either may arrive first.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import utc_date
from ledgerloom.ledgers.queue import replicate_per_kind, is_invalid
from ledgerloom.operators.merging import keep_last, build_range_filters
from ledgerloom.schemas import DAILY_VOLUMES, KINDS, REQUEST_VOLUMES
from ledgerloom.session import using_settings
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.streaming.sink import publish_batches

_REQUEST_KEY = ["load_id", "kind"]
_MEASURES = ("row_count", "request_count", "bad_rows", "amount")
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def follow_volumes(
    warehouse: Warehouse, requests: DataFrame, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that keeps ``daily_volumes`` up to date.

    A row may be redelivered at any time, so the deduplication state retains every (load_id, seq) pair
    seen. The state is kept on disk, in Spark's RocksDB state store.
    """
    deduplicated_rows = (
        rows.filter(col("kind").isin(*KINDS))
        .select(*_REQUEST_KEY, "seq", is_invalid().alias("is_bad"), "amount")
        .dropDuplicates(["load_id", "seq"])
    )
    request_dates = replicate_per_kind(requests).select(
        *_REQUEST_KEY, utc_date("requested_at").alias("load_date")
    )
    volumes = (
        deduplicated_rows.unionByName(request_dates, allowMissingColumns=True)
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.max("load_date").alias("load_date"),
            count("seq").alias("row_count"),
            count_if("is_bad").alias("bad_rows"),
            total(when(~col("is_bad"), col("amount"))).alias("amount"),
        )
        .filter("load_date IS NOT NULL AND row_count > 0")
    )
    tables = [REQUEST_VOLUMES, DAILY_VOLUMES]
    stage_batch = partial(_stage_volumes, warehouse)
    with using_settings(warehouse.spark, _ROCKSDB_STATE_CONF):
        return publish_batches(
            volumes, warehouse, "volumes", tables, stage_batch, "update", every
        )


def _stage_volumes(warehouse: Warehouse, updates: DataFrame) -> list[Change]:
    """Stage a report update that adds the changed requests' new counts and subtracts their previous ones."""
    append_change = warehouse.addition(REQUEST_VOLUMES, updates)
    current_df = warehouse.read_change(append_change)
    candidate_rows = warehouse.read(REQUEST_VOLUMES).filter(
        *build_range_filters(current_df, "load_id")
    )
    previous_df = keep_last(
        candidate_rows.join(current_df, _REQUEST_KEY, "left_semi"),
        _REQUEST_KEY,
        ["row_count"],
    )

    def to_deltas(volumes: DataFrame, sign: str) -> DataFrame:
        measures = (f"{sign}{name} AS {name}" for name in _MEASURES)
        return volumes.withColumn("request_count", lit(1)).selectExpr(
            *DAILY_VOLUMES.key, *measures
        )

    report = (
        warehouse.read(DAILY_VOLUMES)
        .unionByName(to_deltas(current_df, "+"))
        .unionByName(to_deltas(previous_df, "-"))
        .groupBy(*DAILY_VOLUMES.key)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
    return [append_change, warehouse.replacement(DAILY_VOLUMES, report)]
