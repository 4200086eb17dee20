"""Register a warehouse's tables and views in the SQL catalog so that any SQL client can query them."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from ledgerloom.schemas import Table
from ledgerloom.sources.storage import literal_path


def build_empty_select(table: Table) -> str:
    """Build a SELECT statement that has the table's schema and returns no rows."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Catalog:
    """Manages one database per layer, named ``<name>_<layer>``, for the warehouse under ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(
                f"A catalog name may hold only letters, digits and underscores: {name!r}"
            )
        self.name = name
        self._spark, self._root = spark, root
        self._layers: set[str] = set()

    def name_of(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view, creating the layer's database if needed."""
        database = f"{self.name}_{layer}"
        if layer not in self._layers:
            # Dropping a database deletes its location, so keep that location separate from the table data.
            location = self._location(f"databases/{database}")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
            self._layers.add(layer)
        return f"{database}.{name}"

    def publish_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a view, and return its qualified name."""
        view = self.name_of(layer, name)
        self._spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view

    def expose(
        self, table: Table, folders_by_filter: Mapping[tuple[str, bool], Sequence[str]]
    ) -> None:
        """Register a table's folders as external tables, then repoint its view to them in a single statement.

        ``folders_by_filter`` is keyed by the row filter and whether the folders are adopted (referenced in place).
        """
        columns = ", ".join(table.schema.names)
        selects = []
        for (row_filter, is_adopted), folders in folders_by_filter.items():
            if is_adopted:
                sources = [
                    (self._adopted_files(table, folder), "true") for folder in folders
                ]
            else:
                sources = [self._own_files(table, folders)]
            selects += [
                f"SELECT {columns} FROM {source} WHERE {partition_filter} AND {row_filter}"
                for source, partition_filter in sources
            ]
        self.publish_view(
            table.layer,
            table.name,
            " UNION ALL ".join(selects) or build_empty_select(table),
        )

    def forget(self) -> None:
        """Drop views and external tables in the layers this instance used, as if the session ended. Files are kept."""
        for database in (f"{self.name}_{layer}" for layer in self._layers):
            for entry in self._spark.catalog.listTables(database):
                if object_type := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
                    entry.tableType
                ):
                    self._spark.sql(f"DROP {object_type} {database}.{entry.name}")

    def _adopted_files(self, table: Table, uri: str) -> str:
        external_table = self.name_of(
            table.layer, f"{table.name}_files_{_hash_uri(uri)}"
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({table.schema.toDDL()}) USING parquet "
            f"LOCATION {quoted(literal_path(uri))}"
        )
        return external_table

    def _own_files(self, table: Table, folders: Sequence[str]) -> tuple[str, str]:
        external_table = self.name_of(table.layer, f"{table.name}_files")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({table.schema.toDDL()}, part STRING) USING parquet "
            f"PARTITIONED BY (part) LOCATION {self._location(folders[0])}"
        )
        partitions = {
            quoted(_hash_uri(location)): location
            for location in map(self._location, folders)
        }
        partition_specs = " ".join(
            f"PARTITION (part = {part}) LOCATION {location}"
            for part, location in partitions.items()
        )
        self._spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_specs}"
        )
        return external_table, f"part IN ({', '.join(partitions)})"

    def _location(self, folder: str) -> str:
        return quoted(f"{self._root}/{folder}")


def _hash_uri(uri: str) -> str:
    return hashlib.sha256(uri.encode()).hexdigest()[:24]
