"""Incrementally mirror an object store so statements are kept beyond its retention period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_trunc, lit, sha2

from ledgerloom.schemas import MIRROR_CONTENTS, MIRROR_INDEX, MIRROR_RUNS
from ledgerloom.scratch import materialize, temporary_tables
from ledgerloom.sources.folders import list_folder, read_files
from ledgerloom.sources.warehouse import Warehouse

_LAST_RUN = "mirror_run"


@dataclass(frozen=True)
class MirrorRun:
    """A sync's run number (starting at 1) and its listed and fetched object counts."""

    run: int
    objects_listed: int
    objects_fetched: int


def sync_bucket(warehouse: Warehouse, bucket: str) -> MirrorRun:
    """Fetch new objects and those whose size or modification time changed, and flag which remain in the bucket.

    Objects deleted from the bucket are retained, and an empty bucket is allowed. Content is append-only;
    only the metadata index is rewritten.
    """
    warehouse.create(MIRROR_CONTENTS, MIRROR_INDEX, MIRROR_RUNS)
    spark = warehouse.spark
    run_number = (warehouse.mark(_LAST_RUN) or 0) + 1
    old_index = warehouse.read(MIRROR_INDEX)
    with temporary_tables():
        listing = list_folder(spark, bucket, may_be_empty=True)
        listing = listing.withColumn(
            "last_modified", date_trunc("millisecond", "last_modified")
        )
        changed_df = materialize(
            listing.join(old_index, listing.columns, "left_anti"), "changed_objects"
        )
        fetched_df = read_files(changed_df, bucket).withColumns(
            {"content_sha256": sha2("content", 256), "fetched_in_run": lit(run_number)}
        )
        contents_change = warehouse.addition(MIRROR_CONTENTS, fetched_df)
        unchanged_df = old_index.drop("in_bucket").join(
            changed_df, "source_file", "left_anti"
        )
        current_df = unchanged_df.unionByName(
            warehouse.read_change(contents_change).drop("content")
        )
        new_index = current_df.join(
            listing.selectExpr("source_file", "true AS in_bucket"),
            "source_file",
            "left",
        )
        run = MirrorRun(run_number, listing.count(), changed_df.count())
        report = spark.range(1).withColumns(
            {name: lit(value) for name, value in vars(run).items()}
        )
        changes = warehouse.replacement(
            MIRROR_INDEX, new_index.fillna(False)
        ), warehouse.addition(MIRROR_RUNS, report)
    warehouse.publish(contents_change, *changes, marks={_LAST_RUN: run_number})
    return run


def read_mirrored_objects(warehouse: Warehouse) -> DataFrame:
    """Return the latest stored version of every object, with its ``content``."""
    contents = warehouse.read(MIRROR_CONTENTS).select(
        "source_file", "fetched_in_run", "content"
    )
    return warehouse.read(MIRROR_INDEX).join(
        contents, ["source_file", "fetched_in_run"]
    )
