"""Update the ledgers from a stream of load requests that may arrive out of order.

Each micro-batch runs as a regular load, which orders a late request correctly among those already applied
by this stream or by a batch job. Earlier batches are never replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.ledgers.queue import LoadQueue
from ledgerloom.operators.merging import build_range_filters
from ledgerloom.operators.skew import lookup
from ledgerloom.plans.load import LOAD_TABLES, stage_loads
from ledgerloom.scratch import materialize
from ledgerloom.sources.warehouse import Change, Warehouse
from ledgerloom.streaming.sink import publish_batches


def follow_requests(
    warehouse: Warehouse, requests: DataFrame, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of ``requests`` as if they had arrived in order. Their parsed ``rows`` must already exist.

    A row's ``loaded_at`` is the time of the request that inserted it, so it still depends on arrival order.
    """

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        batch_requests = materialize(batch_df.distinct(), "batch_requests")
        candidate_rows = rows.filter(*build_range_filters(batch_requests, "load_id"))
        queue = LoadQueue(
            batch_requests,
            materialize(
                lookup(candidate_rows, batch_requests, "load_id", "left_semi"),
                "batch_rows",
            ),
        )
        return [
            change
            for load in stage_loads(warehouse, queue).values()
            for change in load.changes
        ]

    return publish_batches(
        requests, warehouse, "loads", LOAD_TABLES, stage_batch, every=every
    )
