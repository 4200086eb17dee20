"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
)

from ledgerloom.scratch import materialize, materialized
from ledgerloom.session import ensure_settings, using_settings

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 1_000_000

# For seeded ordering, each group is split into 2**_ORDER_BITS chunks that are sorted independently.
_ORDER_BITS = 12

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

DOCUMENT_KEY = ["doc_id", "variant"]


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate table and immediately clean up its shuffle files."""
    with using_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


def stored(
    label: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Decorate a DataFrame transform to ``store`` its result and delete its intermediate tables."""

    def decorator(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(transform)
        def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
            with using_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
                return materialized(label)(transform)(rows, *args, **kwargs)

        return wrapper

    return decorator


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small. Otherwise its joins shuffle."""
    return broadcast(table) if table.count() <= BROADCAST_ROWS else table


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes; larger batches only use more memory."""
    ensure_settings(docs.sparkSession, _SMALL_BATCH_CONF)
    return docs


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes, and a ``variant`` hash that distinguishes texts with the same id."""
    columns = (
        col("doc_id").cast("long"),
        F.hash("text").alias("variant"),
        text_bytes().alias("text"),
    )
    return limit_arrow_batch_size(docs).select(*columns)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def order_chunk(draw: str) -> Column:
    """Return an order-preserving chunk id from the high bits of the 64-bit hash column ``draw``."""
    return shiftright(draw, 64 - _ORDER_BITS)


def unpack_struct(
    rows: DataFrame, struct_col: str, result_cols: Sequence[str]
) -> DataFrame:
    """Select the fields of ``struct_col`` followed by ``result_cols``, which replace fields of the same name.

    Packing the caller's columns into a struct avoids name collisions with an operator's internal columns.
    """
    passthrough_fields = [
        name
        for name in rows.schema[struct_col].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col(struct_col)[name].alias(name) for name in passthrough_fields),
        *result_cols,
    )
