"""Exact medians for arbitrarily large groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from ledgerloom.operators.skew import lookup

# Maximum number of distinct monetary amounts per bucket.
KOPECKS_PER_BUCKET = 10_000


def exact_medians(histogram_df: DataFrame, key: str) -> DataFrame:
    """Compute the ``row_count`` n and the ``median`` (the value at position ceil(n / 2)) for each ``key``.

    ``histogram_df`` holds monetary amounts in ``value`` and their frequencies in ``copies``, with one or a few
    rows per value. Bucket counts locate the bucket containing each group's median, so only that bucket is sorted.
    """
    bucketed_df = histogram_df.withColumn(
        "bucket", floor(col("value") * 100 / KOPECKS_PER_BUCKET)
    )
    key_window = Window.partitionBy(key)
    median_buckets_df = (
        bucketed_df.groupBy(key, "bucket")
        .agg(F.sum("copies").alias("in_bucket"))
        .withColumn(
            "before",
            F.sum("in_bucket").over(key_window.orderBy("bucket")) - col("in_bucket"),
        )
        .withColumn("row_count", F.sum("in_bucket").over(key_window))
        .withColumn("position", expr("(row_count + 1) div 2 - before"))
        .filter("position BETWEEN 1 AND in_bucket")
    )
    return (
        lookup(bucketed_df, median_buckets_df, [key, "bucket"], "inner")
        .withColumn("reached", F.sum("copies").over(key_window.orderBy("value")))
        .filter("reached >= position")
        .groupBy(key, "row_count")
        .agg(F.min("value").alias("median"))
    )
