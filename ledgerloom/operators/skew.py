"""Keep partitions balanced for skewed join keys and high fan-out operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from ledgerloom.session import SKEW_SETTINGS, ensure_settings

NUM_SALTS = 64
COPIES_PER_CHUNK = 1024

_MAX_PARTITIONS = 2**31 - 1


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup ``table`` with few rows per key.

    No broadcast hint is used because lookup tables grow with the data. Spark broadcasts ``table`` if it
    is small at runtime; otherwise it shuffles both sides and splits the skewed partitions of ``rows``
    across tasks. The required skew join settings are enabled on the session.
    """
    ensure_settings(rows.sparkSession, SKEW_SETTINGS)
    # Skew join optimization needs a shuffle on both sides, which Spark skips for a table just grouped by the
    # join keys. Coalescing to a higher partition count moves no data but hides that partitioning from the planner.
    return rows.join(
        table.coalesce(_MAX_PARTITIONS),
        keys if isinstance(keys, str) else list(keys),
        how,
    )


def salted_left_join(
    stored_df: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join a stored table to one small lookup table per join key, using ``NUM_SALTS`` salt values.

    Spark detects skew by compressed size, so it misses hot keys with near-identical rows. The salt is
    derived from the row's position in its file, so it is stable across task retries.
    """
    joined_df = stored_df.withColumn(
        "_salt", pmod(monotonically_increasing_id(), NUM_SALTS)
    )
    for key, table in lookup_tables.items():
        salted_lookup = table.withColumn(
            "_salt", expr(f"explode(sequence(0L, {NUM_SALTS - 1}))")
        )
        joined_df = lookup(joined_df, salted_lookup, [key, "_salt"])
    return joined_df.drop("_salt")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, which must be positive. Large counts are split across tasks."""
    count = col(count_col)
    chunks = df.filter(count > COPIES_PER_CHUNK).withColumn(
        "_made", explode(sequence(lit(0), count - 1, lit(COPIES_PER_CHUNK)))
    )
    chunk_size = least(count - col("_made"), lit(COPIES_PER_CHUNK))
    chunks = spread(chunks, *chunks.columns).withColumn(count_col, chunk_size)
    bounded_df = df.filter(count <= COPIES_PER_CHUNK).union(chunks.drop("_made"))
    return bounded_df.withColumn(count_col, explode(sequence(lit(1), count))).drop(
        count_col
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return a shuffle partition count large enough to use all of the session's cores."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows to the session's full parallelism before a fan-out.

    Without an explicit count, Spark would coalesce them into a few partitions based on their input size.
    """
    return rows.repartition(get_shuffle_parallelism(rows.sparkSession), *keys)
