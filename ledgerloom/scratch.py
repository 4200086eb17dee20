"""Materialize intermediate tables in a scratch directory shared by all executors.

Writing a table truncates lineage, protects against executor loss, enables column pruning for each
reader and gives the optimiser accurate size statistics for choosing a join strategy.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.storage import ScratchFolder, read_parquet

_tables_to_remove: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "tables_to_remove", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Return a unique scratch folder under the checkpoint directory."""
    return ScratchFolder(spark, get_checkpoint_dir(spark), purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once by writing it to a new intermediate table, and return that table."""
    return _write_table(rows, purpose, _tables_to_remove.get())


def materialized(
    purpose: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Return a decorator that materializes a function's result and then deletes its intermediate tables."""

    def decorator(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(func)
        def wrapper(*args, **kwargs) -> DataFrame:
            outer_cleanup_folders = _tables_to_remove.get()
            with temporary_tables():
                return _write_table(
                    func(*args, **kwargs), purpose, outer_cleanup_folders
                )

        return wrapper

    return decorator


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the intermediate tables that ``materialize`` created within the context."""
    cleanup_folders: list[ScratchFolder] = []
    token = _tables_to_remove.set(cleanup_folders)
    try:
        yield
    finally:
        _tables_to_remove.reset(token)
        for folder in cleanup_folders:
            folder.remove()


def _write_table(
    rows: DataFrame, purpose: str, cleanup_folders: list[ScratchFolder] | None
) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, purpose)
    if cleanup_folders is not None:
        cleanup_folders.append(folder)
    rows.write.parquet(folder.address)
    return read_parquet(spark, rows.schema, folder.address)
