"""Commit each micro-batch of a stream to a warehouse exactly once."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.schemas import Table
from ledgerloom.scratch import temporary_tables
from ledgerloom.sources.warehouse import Change, Warehouse


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    tables: Iterable[Table],
    stage_batch: Callable[[DataFrame], Iterable[Change]],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``stage_batch`` on each micro-batch and commits its changes to ``tables``.

    The batch ID is committed atomically with the data. If the query stops before Spark checkpoints the
    batch, Spark replays it, and the stored ID prevents a duplicate commit.
    The checkpoint is stored inside the warehouse, under ``name``, so that it always stays with the data.
    """
    warehouse.create(*tables)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        last_batch_id = warehouse.mark(name)
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of {name} is at batch {batch_id}, behind the warehouse's {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # A stateful query saves its state only when the batch is computed, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables():
            warehouse.publish(*stage_batch(batch_df), marks={name: batch_id})

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(publish_batch).start()
