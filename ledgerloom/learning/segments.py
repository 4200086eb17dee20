"""Cluster cash accounts by their distribution of expense categories."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from ledgerloom.functions.labels import primary_category
from ledgerloom.scratch import materialize
from ledgerloom.session import run_in_parallel


@dataclass(frozen=True)
class Segmentation:
    """Each envelope's ``profile`` and ``segment``. A profile has one share per class, then one for all others."""

    classes: list[str]
    envelopes: DataFrame

    def summary(self) -> DataFrame:
        """Return the ``envelopes`` count and ``mean_share`` per ``segment`` and ``category`` (null for "other")."""
        shares = self.envelopes.select(
            "segment", posexplode("profile").alias("place", "share")
        )
        category = get(lit(self.classes).cast("array<string>"), "place").alias(
            "category"
        )
        grouped = shares.groupBy("segment", category)
        return grouped.agg(
            count("*").alias("envelopes"), avg("share").alias("mean_share")
        )


def get_frequent_categories(expense: DataFrame, min_percent: int) -> list[str]:
    """Collect the primary categories that cover at least ``min_percent`` of the rows. There can be at most 100."""
    counts = expense.groupBy(primary_category().alias("category")).count()
    frequent = counts.filter(col("count") * 100 >= min_percent * expense.count())
    return sorted(row.category for row in frequent.collect())


def build_spending_profiles(
    expense: DataFrame, classes: list[str], min_rows: int
) -> DataFrame:
    """Compute the share of rows in each class and in "other" for each envelope with at least ``min_rows`` rows."""
    # Class indices are 1-based; 0 represents all other categories.
    class_index = array_position(lit(classes).cast("array<string>"), primary_category())
    shares = ", ".join(
        f"coalesce(counts[{index}], 0) / row_count"
        for index in (*range(1, len(classes) + 1), 0)
    )
    counts = map_from_entries(collect_list(struct("number", "count")))
    return (
        expense.groupBy("envelope", class_index.alias("number"))
        .count()
        .groupBy("envelope")
        .agg(F.sum("count").alias("row_count"), counts.alias("counts"))
        .filter(col("row_count") >= min_rows)
        .selectExpr("envelope", "row_count", f"array({shares}) AS profile")
    )


def segment_accounts(
    expense: DataFrame,
    num_segments: int = 6,
    min_rows: int = 30,
    min_percent: int = 1,
    num_runs: int = 3,
) -> Segmentation:
    """Cluster envelopes into segments with similar spending profiles using k-means.

    K-means can converge to a poor local optimum, so it is run with ``num_runs`` seeds and the lowest-cost model is kept.
    """
    classes = get_frequent_categories(expense, min_percent)
    profiles = materialize(
        build_spending_profiles(expense, classes, min_rows), "profiles"
    )
    return Segmentation(
        classes,
        _fill_empty_segments(_cluster(profiles, num_segments, num_runs), num_segments),
    )


def _cluster(profiles: DataFrame, num_segments: int, num_runs: int) -> DataFrame:
    # Spark's k-means fails with fewer than two distinct points.
    if len(profiles.select("profile").distinct().take(2)) < 2:
        return profiles.withColumn("segment", lit(0))
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    estimators = (
        KMeans(predictionCol="segment", k=num_segments, seed=seed, maxIter=100)
        for seed in range(num_runs)
    )
    models = run_in_parallel(
        profiles.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )


def _fill_empty_segments(clustered: DataFrame, num_segments: int) -> DataFrame:
    """Reassign an envelope to each segment left empty by too few distinct profiles, without emptying another."""
    first_envelopes = dict(
        clustered.groupBy("segment").agg(F.min("envelope")).collect()
    )
    empty_segments = [
        segment for segment in range(num_segments) if segment not in first_envelopes
    ]
    movable_rows = (
        clustered.filter(~col("envelope").isin(list(first_envelopes.values())))
        .orderBy("envelope")
        .take(len(empty_segments))
    )
    overrides = (
        when(col("envelope") == row.envelope, segment)
        for row, segment in zip(movable_rows, empty_segments)
    )
    return clustered.withColumn("segment", coalesce(*overrides, "segment"))
