"""The command line: one command per job, for a person or a scheduler to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerloom.errors import JobError
from ledgerloom.ledgers.queue import LoadQueue
from ledgerloom.plans.ingest import ingest_folder, store_words
from ledgerloom.plans.load import apply_loads, retract_unlisted
from ledgerloom.plans.marts import publish_marts, reopen_and_register
from ledgerloom.plans.mirror import sync_bucket
from ledgerloom.plans.quality import QualityReport, check_warehouse
from ledgerloom.plans.refresh import refresh_all
from ledgerloom.plans.star import rebuild_star, update_star
from ledgerloom.queries.index import all_queries
from ledgerloom.schemas import (
    INBOX_OBJECTS,
    LOAD_REQUESTS,
    PARSED_TXNS,
    STATEMENT_FILES,
    STATEMENT_WORDS,
    TABLES,
)
from ledgerloom.session import build_session
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.folders import describe_folder, list_folder, get_latest_files
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.loads import follow_requests
from ledgerloom.streaming.monitor import follow_volumes
from ledgerloom.streaming.star import follow_facts, follow_members, follow_totals
from ledgerloom.streaming.statements import follow_inbox

logger = logging.getLogger("ledgerloom")

Command = Callable[[SparkSession, argparse.Namespace], int | None]

DEFAULT_CATALOG = "ledgerloom"
MAX_DISPLAY_ROWS = 50
# Each stream, and how it gets its inputs from a data set.
STREAMS = {
    "inbox": (follow_inbox, lambda data: [data.stream(INBOX_OBJECTS)]),
    "loads": (
        follow_requests,
        lambda data: [data.stream(LOAD_REQUESTS), data.read(PARSED_TXNS)],
    ),
    "volumes": (
        follow_volumes,
        lambda data: [data.stream(LOAD_REQUESTS), data.stream(PARSED_TXNS)],
    ),
    "members": (follow_members, lambda data: [data.ledger_stream()]),
    "facts": (follow_facts, lambda data: [data.ledger_stream()]),
    "totals": (follow_totals, lambda data: [data.ledger_stream()]),
}


def files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the newest objects of a folder."""
    get_latest_files(describe_folder(spark, options.folder), MAX_DISPLAY_ROWS).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the new and changed objects of a folder or bucket into the warehouse's copy of it."""
    run = sync_bucket(_get_warehouse(spark, options), options.folder)
    print(f"Objects listed: {run.objects_listed}; fetched: {run.objects_fetched}")


def words(spark: SparkSession, options: argparse.Namespace) -> None:
    """Decode all statements of a folder into the table of positioned words."""
    print(
        f"Words stored: {store_words(_get_warehouse(spark, options), options.folder).count()}"
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the newest statement of a folder, or all of them. Exits with 1 if anything was set aside."""
    report = ingest_folder(
        _get_warehouse(spark, options),
        options.folder,
        newest=None if options.all else 1,
    )
    print(f"Objects listed: {report.objects_listed}")
    if unreadable := report.unreadable.count():
        print(f"Unreadable objects: {unreadable}")
        report.unreadable.show(MAX_DISPLAY_ROWS, truncate=False)
    return max(_show_loads(report.loads), int(unreadable > 0))


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Apply a data set's pending load requests. Exits with 1 if any was rejected."""
    data = Dataset(spark, options.data)
    queue = LoadQueue(data.read(LOAD_REQUESTS), data.read(PARSED_TXNS))
    return _show_loads(apply_loads(_get_warehouse(spark, options), queue))


def retract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the ledger rows of statements that a folder no longer holds."""
    retract_unlisted(
        _get_warehouse(spark, options), list_folder(spark, options.folder)
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def star(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the dimensions and the facts from the ledgers, or with --update change only what differs."""
    if options.update:
        update_star(_get_warehouse(spark, options))
    else:
        rebuild_star(_get_warehouse(spark, options), collation=options.collation)


def marts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the three marts as views, and show their first rows."""
    for view in publish_marts(_get_warehouse(spark, options)).values():
        print(view)
        spark.table(view).show(MAX_DISPLAY_ROWS)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Open a warehouse with all its tables and views, and show the first rows of an SQL query on them."""
    reopen_and_register(
        spark, options.warehouse, _get_warehouse(spark, options).catalog.name
    )
    spark.sql(options.statement).show(MAX_DISPLAY_ROWS, truncate=False)


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the quality checks. Exits with 1 if any fails."""
    return _show_quality(check_warehouse(_get_warehouse(spark, options)))


def refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Extract and load a data set's archive, rebuild the star and the marts. Exits with 1 if a check fails."""
    data = Dataset(spark, options.data)
    report = refresh_all(
        _get_warehouse(spark, options),
        data.read(STATEMENT_FILES),
        data.read(STATEMENT_WORDS),
    )
    _show_loads(report.loads)
    return _show_quality(report.quality)


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream over a data set's tables until it has caught up, or for good with --every."""
    start, sources = STREAMS[options.name]
    inputs = sources(Dataset(spark, options.data))
    start(
        _get_warehouse(spark, options), *inputs, every=options.every
    ).awaitTermination()


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the folders of a table that a stream appends to. Run it while that stream is stopped."""
    warehouse = _get_warehouse(spark, options)
    table = TABLES[options.table]
    warehouse.create(table)
    warehouse.compact(table)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data set, and show its first rows or write them all."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status: 2 if it could not do its work."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return (
            options.command(
                SparkSession.getActiveSession() or build_session(options.master),
                options,
            )
            or 0
        )
    except JobError as error:
        logger.error("%s", error)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Command, **details) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **details,
        )
        subparser.set_defaults(command=command)
        return subparser

    on_warehouse = (
        mirror,
        words,
        ingest,
        load,
        retract,
        star,
        marts,
        sql,
        check,
        refresh,
        follow,
        compact,
    )
    jobs = {job: add(job) for job in on_warehouse}
    for job in jobs.values():
        job.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        job.add_argument(
            "--catalog",
            help=f"its SQL databases' prefix; by default its last one, or {DEFAULT_CATALOG}",
        )
    for lister in (add(files), jobs[mirror], jobs[words], jobs[ingest], jobs[retract]):
        lister.add_argument("--folder", required=True, help="the folder of statements")
    jobs[ingest].add_argument(
        "--all",
        action="store_true",
        help="load every statement, from the oldest to the newest",
    )
    jobs[sql].add_argument("statement")
    numbering = jobs[star].add_mutually_exclusive_group()
    numbering.add_argument(
        "--update",
        action="store_true",
        help="keep the members' ids and the unchanged facts",
    )
    numbering.add_argument(
        "--collation", help="number members in this Spark collation's order, such as ru"
    )
    jobs[compact].add_argument("table", choices=TABLES)
    jobs[follow].add_argument("name", choices=STREAMS)
    jobs[follow].add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )

    queries = all_queries()
    summaries = "\n".join(
        f"  {name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )
    named = add(
        query,
        epilog=f"queries:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    named.add_argument("name", choices=queries, metavar="name")
    named.add_argument("--output", help="a new folder for the result, as Parquet")
    for reader in (jobs[load], jobs[refresh], jobs[follow], named):
        reader.add_argument(
            "--data",
            required=True,
            help="a folder that holds each input table as <name>.parquet",
        )
    return parser


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse, options.catalog)
    return (
        warehouse
        if warehouse.catalog
        else Warehouse(spark, options.warehouse, DEFAULT_CATALOG)
    )


def _show_loads(loads: DataFrame) -> int:
    counts = (count("*").alias("requests"), F.sum("rows_sent").alias("rows_sent"))
    loads.groupBy("kind", "accepted").agg(*counts).orderBy("kind", "accepted").show()
    return int(not loads.filter("NOT accepted").isEmpty())


def _show_quality(report: QualityReport) -> int:
    if report.passed:
        print("All checks passed")
    else:
        report.results.filter("NOT passed").show(MAX_DISPLAY_ROWS, truncate=False)
    return int(not report.passed)
