"""Read a dataset: a folder that stores each input table as ``<table name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.tagging import union_tagged
from ledgerloom.schemas import DIMENSION_TABLES, FACTS, LEDGERS, Table
from ledgerloom.scratch import new_scratch_folder
from ledgerloom.sources.storage import literal_path, read_parquet
from ledgerloom.sources.warehouse import Warehouse

STREAM_OPTIONS = {
    # Process a large backlog in micro-batches of roughly this size.
    "maxBytesPerTrigger": 64 << 30,
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    "maxFileAge": "36500d",
}


class Dataset:
    """Read-only access to a dataset's tables, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's path, which may be a single file or a folder of files."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return read_parquet(self.spark, table.schema, self.path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        # The streaming file source rejects a plain path to a single file, but accepts a glob that matches one.
        pattern = f"{literal_path(self.folder)}/{{{table.name}.parquet}}"
        return (
            self.spark.readStream.schema(table.schema)
            .options(**STREAM_OPTIONS)
            .parquet(pattern)
        )

    def ledgers(self) -> DataFrame:
        """Return the union of both ledgers, tagged with a ``kind`` column."""
        return union_tagged(
            {kind: self.read(table) for kind, table in LEDGERS.items()}, "kind"
        )

    def ledger_stream(self) -> DataFrame:
        """Return the union of both ledgers as an append-only stream."""
        return union_tagged(
            {kind: self.stream(table) for kind, table in LEDGERS.items()}, "kind"
        )

    def facts(self) -> DataFrame:
        """Return the union of both stored fact tables, tagged with a ``kind`` column."""
        return union_tagged(
            {kind: self.read(table) for kind, table in FACTS.items()}, "kind"
        )

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the three stored dimension tables, keyed by name."""
        return {name: self.read(table) for name, table in DIMENSION_TABLES.items()}

    def trial_warehouse(self, *tables: Table, with_catalog: bool = False) -> Warehouse:
        """Create a warehouse in the shared scratch folder, seeded with the given tables from this dataset."""
        root = new_scratch_folder(self.spark, "warehouse").address
        warehouse = Warehouse(
            self.spark, root, root.rpartition("/")[2] if with_catalog else None
        )
        if tables:
            warehouse.publish(
                *(warehouse.adoption(table, self.path(table)) for table in tables)
            )
        return warehouse
