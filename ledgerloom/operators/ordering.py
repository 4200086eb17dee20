"""Row numbering and window functions for groups that may be too large for one task.

A standard window sorts each group in a single task. This module splits each group into chunks of consecutive rows.
Chunks are processed independently, and only one summary row per chunk is combined across the group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from ledgerloom.scratch import materialize

# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated chunk by chunk."""

    within_chunk: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    across_chunks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def row_number() -> ChunkedWindowFunction:
    """Compute the 1-based row number within each group."""
    return ChunkedWindowFunction(
        within_chunk=lambda window: F.row_number().over(window).cast("long"),
        summarise=lambda order: F.count("*"),
        across_chunks=lambda count, window: F.sum(count).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local_row_num, offset: local_row_num + coalesce(offset, lit(0)),
    )


def sum_before(value: Column) -> ChunkedWindowFunction:
    """Compute the running sum of ``value``, excluding the current row; 0 for a group's first row."""
    return ChunkedWindowFunction(
        within_chunk=lambda window: F.sum(value).over(_cumulative_frame(window, -1)),
        summarise=lambda order: F.sum(value),
        across_chunks=lambda total, window: F.sum(total).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local_sum, offset: coalesce(local_sum, lit(0))
        + coalesce(offset, lit(0)),
    )


def forward_fill(value: Column) -> ChunkedWindowFunction:
    """Get the last non-null ``value`` up to and including the current row."""
    return ChunkedWindowFunction(
        within_chunk=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        summarise=lambda order: max_by(value, when(value.isNotNull(), order)),
        across_chunks=lambda last, window: F.last(last, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def next_value(value: Column) -> ChunkedWindowFunction:
    """Get the next row's ``value``, like ``lead``, or null for a group's last row. ``value`` must be non-null."""
    return ChunkedWindowFunction(
        within_chunk=lambda window: lead(value).over(window),
        summarise=lambda order: min_by(value, order),
        across_chunks=lambda first, window: lead(first).over(window),
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_expr: Column,
    **funcs: ChunkedWindowFunction,
) -> DataFrame:
    """Add a column for each window function, partitioned by non-null ``keys`` and sorted in ascending ``order``.

    ``chunk_expr`` must be non-decreasing in that order, and each chunk should hold a bounded number of a group's rows.
    """
    chunked_df = rows.withColumn("_chunk", chunk_expr)
    carry_funcs = {f"_carried_{name}": func for name, func in funcs.items()}
    group_window = Window.partitionBy(*keys).orderBy("_chunk")
    carry_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(
            *(
                func.summarise(struct(*order)).alias(name)
                for name, func in carry_funcs.items()
            )
        )
        .withColumns(
            {
                name: func.across_chunks(col(name), group_window)
                for name, func in carry_funcs.items()
            }
        )
        .dropna(how="all", subset=list(carry_funcs))
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    output_cols = {
        name: func.combine(func.within_chunk(chunk_window), col(f"_carried_{name}"))
        for name, func in funcs.items()
    }
    return (
        chunked_df.join(carry_df, [*keys, "_chunk"], "left")
        .withColumns(output_cols)
        .drop("_chunk", *carry_funcs)
    )


def with_monotonic_id(
    rows: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a non-consecutive id that increases monotonically with ``order``, using a distributed sort.

    The result is materialized so that all consumers and task retries see the same ids.
    """
    return materialize(
        rows.orderBy(*order).withColumn(output_col, monotonically_increasing_id()),
        "sorted",
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group of non-null ``keys``, in ascending ``order``.

    After a distributed sort, a row's number is its position among the group's rows in its partition plus the
    group's row count in earlier partitions.
    """
    sorted_df = with_monotonic_id(rows, [*keys, *order], "_position").withColumn(
        "_part", shiftright("_position", _ROW_BITS)
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part"))
    offsets_df = (
        sorted_df.groupBy(*keys, "_part")
        .agg(F.count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(*keys, "_part", (cumulative_count - col("_last")).alias("_shift"))
    )
    row_num = col("_position") + col("_shift")
    return sorted_df.join(offsets_df, [*keys, "_part"]).select(
        *rows.columns, row_num.alias(output_col)
    )
