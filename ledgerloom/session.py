"""Create and configure a Spark session, and run independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Joins on payee, envelope or request rely on adaptive query execution (AQE) to split skewed partitions.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **SKEW_SETTINGS,
    # Recording the Python call site of every column expression can double the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single extraction generates about enough classes to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Resource sizing is left to ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply the settings that a job requires, in case the session was built without them."""
    for name, value in settings.items():
        spark.conf.set(name, value)


@contextmanager
def using_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    ensure_settings(spark, settings)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    This lets a small write use the cores that a large one leaves idle. The actions inherit the caller's
    job group, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
