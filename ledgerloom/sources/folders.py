"""List statement folders as DataFrames, find the latest files and read file contents.

Spark's built-in binary file source skips empty files and names that start with '.' or '_', and collects the
whole listing on the driver. Uploads can have any name, so the executors list the folder directly instead.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.errors import EmptyListingError
from ledgerloom.functions.dates import iso_timestamp
from ledgerloom.functions.labels import owner_folder
from ledgerloom.scratch import materialize
from ledgerloom.sources import filesystem
from ledgerloom.sources.stores import reach

cloudpickle.register_pickle_by_value(filesystem)

BYTES_PER_TASK = 64 << 20


def list_folder(
    spark: SparkSession, folder: str, fanout_depth: int = 2, may_be_empty: bool = False
) -> DataFrame:
    """List every file under ``folder`` with its key, size and modification time, without reading any content.

    Entries are repartitioned after each of the first ``fanout_depth`` levels, so that one owner's large
    tree is listed in parallel. The listing is materialized, so all steps of a job see the same files.
    Raises ``EmptyListingError`` if no files are found, unless ``may_be_empty`` is set.
    """
    root = reach(spark, folder)
    schema = from_arrow_schema(filesystem.LISTING_SCHEMA)
    entries = spark.sql(
        "SELECT '' AS source_file, true AS is_folder, 0L AS size_bytes, 0L AS modified_micros"
    )
    for _ in range(fanout_depth):
        entries = entries.mapInArrow(
            partial(filesystem.open_folders, root=root, recursive=False), schema
        )
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "source_file"
        )
    entries = entries.mapInArrow(
        partial(filesystem.open_folders, root=root, recursive=True), schema
    )
    files = entries.where("NOT is_folder").select(
        "source_file",
        "size_bytes",
        timestamp_micros("modified_micros").alias("last_modified"),
    )
    listing = materialize(files, "listing")
    return listing if may_be_empty else require_objects(listing, f"The folder {folder}")


def describe_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files in object store format, with timestamps truncated to milliseconds and an ISO 8601 string column."""
    files = list_folder(spark, folder).withColumn(
        "last_modified", timestamp_millis(unix_millis("last_modified"))
    )
    return files.withColumn("last_modified_iso", iso_timestamp("last_modified"))


def require_objects(files: DataFrame, description: str = "The listing") -> DataFrame:
    """Return the listing, or raise if it is empty, since processing it would load nothing or retract everything."""
    if files.isEmpty():
        raise EmptyListingError(f"{description} holds no objects")
    return files


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the listed files into a ``content`` column, scaling the partition count with their total size."""
    spark = files.sparkSession
    file_count, total_bytes = files.agg(count("*"), F.sum("size_bytes")).first()
    num_partitions = max(
        1,
        min(
            file_count,
            max(
                spark.sparkContext.defaultParallelism,
                (total_bytes or 0) // BYTES_PER_TASK,
            ),
        ),
    )
    schema = StructType([*files.schema, StructField("content", BinaryType())])
    fetch = partial(filesystem.fetch_contents, root=reach(spark, folder))
    return files.repartition(num_partitions, *files.columns).mapInArrow(fetch, schema)


def get_latest_files(files: DataFrame, limit: int = 1) -> DataFrame:
    """Return the most recently modified files, breaking ties by ascending ``source_file``."""
    return files.orderBy(desc("last_modified"), "source_file").limit(limit)


def get_latest_file_per_folder(files: DataFrame) -> DataFrame:
    """Return the latest file and the file count for each owner folder, breaking ties as in ``get_latest_files``."""
    sort_key = struct(
        -unix_micros("last_modified"), "source_file", "size_bytes", "last_modified"
    )
    return (
        files.groupBy(owner_folder(col("source_file")).alias("folder"))
        .agg(F.min(sort_key).alias("newest"), count("*").alias("object_count"))
        .select(
            "folder",
            "newest.source_file",
            "newest.size_bytes",
            "newest.last_modified",
            "object_count",
        )
    )
