"""Low-cost approximate aggregates for sizing and monitoring. Tasks shuffle small sketches instead of raw values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
    xxhash64,
)

from ledgerloom.functions.dates import enclosing_periods, month_start
from ledgerloom.functions.labels import primary_category, trim_name
from ledgerloom.operators.tagging import explode_tagged
from ledgerloom.schemas import DIMENSIONS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_distinct_labels(ledgers: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct payees and envelopes per kind, by month, year and all time.

    Each row is added to one monthly sketch; longer periods merge the monthly sketches.
    """
    label_cols = {"payees": col("payee"), "envelopes": col("envelope")}

    def build_sketch(label: Column) -> Column:
        # Hash labels first: sketches ignore empty strings, but '' is a valid label.
        return hll_sketch_agg(
            when(label.isNotNull(), xxhash64(trim_name(label))), _REGISTER_BITS
        )

    return (
        ledgers.groupBy("kind", month_start().alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            *(build_sketch(label).alias(name) for name, label in label_cols.items()),
        )
        .withColumn("period", explode(enclosing_periods("month_start")))
        .groupBy("kind", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in label_cols
            ),
        )
    )


def estimate_amount_quantiles(
    ledgers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per kind and primary category, with ranks accurate to ``rank_error``."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "amount", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return ledgers.groupBy("kind", primary_category().alias("category")).agg(
        count("*").alias("row_count"),
        *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
    )


def estimate_frequent_labels(
    expense: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Estimate counts for all labels with a row share of at least ``min_support``, excluding any below half that.

    A frequent-items sketch with k counters has a maximum error of 3.5 / k of the row count. k is sized to keep
    this below a tenth of ``min_support``, and the filter threshold is the midpoint of the two bounds.
    """
    num_counters = math.ceil(35 / min_support)
    max_candidates = math.ceil(2 / min_support)
    sketches = (
        expr(f"approx_top_k({name}, {max_candidates}, {num_counters}) AS {name}")
        for name in DIMENSIONS
    )
    return (
        expense.agg(count("*").alias("row_count"), *sketches)
        .select(
            "row_count",
            explode_tagged(
                {name: col(name) for name in DIMENSIONS}, "dimension", "labels"
            ),
        )
        .select(
            "row_count", "dimension", inline("labels").alias("label", "approx_rows")
        )
        .filter(
            col("label").isNotNull()
            & (col("approx_rows") >= 0.75 * min_support * col("row_count"))
        )
        .drop("row_count")
    )
