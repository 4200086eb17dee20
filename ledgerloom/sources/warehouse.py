"""A directory of Parquet tables with atomic multi-table commits.

Jobs stage their output in new directories and then commit it by writing a small manifest file that
lists the directories of each table. Nothing is overwritten or deleted, so a job that fails partway
leaves the tables unchanged, and running readers keep a consistent snapshot.
"""

import json
import logging
import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerloom.errors import ConcurrentWriteError, ConstraintError
from ledgerloom.schemas import Table
from ledgerloom.sources.catalog import Catalog, quoted, build_empty_select
from ledgerloom.sources.storage import Storage, has_uri_scheme, read_parquet

logger = logging.getLogger(__name__)

# Column added by ``Warehouse.locate`` with the path of each row's data file.
DATA_FILE_COLUMN = "data_file"

_ROUTE, _MONTH = "route", "year_month"
# Managed file paths are relative, starting at the layer, so the warehouse root can be moved.
_EXTERNAL_FILE_PATH_EXPR = "_metadata.file_path"
_MANAGED_FILE_PATH_EXPR = (
    "regexp_extract(_metadata.file_path, '.*/([^/]+/[^/]+/[0-9a-f]{32}/.+)', 1)"
)
# Serializes commits from streams in one application, even on file systems where a rename overwrites.
_MANIFEST_LOCK = threading.Lock()


@dataclass(frozen=True)
class Extent:
    """A subset of a table: the rows in the given data ``files`` that fall in the given ``months``."""

    files: tuple[str, ...] = ()
    months: tuple[int, ...] = ()

    @classmethod
    def of(cls, file_months: Collection[tuple[str, int]]) -> "Extent":
        """Build an extent covering the given (file, month) pairs."""
        return cls(*(tuple(sorted(set(values))) for values in zip(*file_months)))


@dataclass(frozen=True)
class Part:
    """One data directory of a table, holding a single ``month`` or, if that is None, any number of months.

    ``without`` lists the months overwritten in all of its files; ``withdrawn`` lists the extents
    overwritten in only some of them. Reads exclude both.
    """

    folder: str
    month: int | None = None
    without: tuple[int, ...] = ()
    withdrawn: tuple[Extent, ...] = ()

    def holds(self, file: str) -> bool:
        """Return whether a data file belongs to this part. A table has at most one external part."""
        return (
            has_uri_scheme(file)
            if has_uri_scheme(self.folder)
            else file.startswith(f"{self.folder}/")
        )

    def less_months(self, months: Collection[int]) -> "Part | None":
        """Return this part with ``months`` excluded, or None if its single month is among them."""
        if self.month is None:
            return replace(self, without=tuple(sorted({*self.without, *months})))
        return None if self.month in months else self


@dataclass(frozen=True)
class Change:
    """A staged, uncommitted write and the data it replaces.

    ``replaces`` lists the months to overwrite (None for the whole table). ``reduced`` maps existing
    parts to what remains of them after the change.
    """

    table: Table
    parts: tuple[Part, ...] = ()
    replaces: frozenset[int] | None = None
    reduced: Mapping[Part, Part | None] = field(default_factory=dict)

    def as_addition(self) -> "Change":
        """Return a copy of this change that appends its rows to the table."""
        return replace(self, replaces=frozenset())

    def applied_to(self, parts: tuple[Part, ...]) -> tuple[Part, ...]:
        """Return the table's parts after applying this change."""
        if self.replaces is None:
            return self.parts
        remaining_parts = (
            self.reduced.get(part, part.less_months(self.replaces)) for part in parts
        )
        return (*filter(None, remaining_parts), *self.parts)


@dataclass
class _Manifest:
    version: int
    tables: dict[str, tuple[Part, ...]]
    schemas: dict[str, str]
    marks: dict[str, int]
    catalog: str | None = None


class Warehouse:
    """A snapshot of the tables under ``root``, taken when this instance was created or last refreshed.

    If ``catalog`` is set, each layer's tables are also registered in the SQL database ``<catalog>_<layer>``.
    The name is saved in the manifest, so later jobs keep the catalog up to date without passing it again.
    Months are ``yyyyMM`` integers, such as 202403.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Storage(spark, root).address
        self._manifests = Storage(spark, f"{self.root}/manifests")
        self._seen = self._latest(0)
        catalog = catalog or self._seen.catalog
        self.catalog = Catalog(spark, catalog, self.root) if catalog else None
        self._exposed: dict[str, tuple[Part, ...]] = {}

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        with _MANIFEST_LOCK:
            self._seen = self._latest(self._seen.version)

    def create(self, *tables: Table) -> None:
        """Refresh, then create any missing ``tables`` as empty tables with their declared schemas."""
        self.refresh()
        for table in tables:
            declared = table.schema.simpleString()
            if (stored := self._seen.schemas.get(table.name, declared)) != declared:
                raise ConstraintError(
                    f"{table.name} is stored as {stored}, but declared as {declared}"
                )
        missing_tables = [table for table in tables if not self.has(table)]
        if missing_tables or (self.catalog and self.catalog.name != self._seen.catalog):
            self.publish(*(Change(table) for table in missing_tables))
        for table in tables:
            self._expose(table)

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._seen.tables

    def mark(self, name: str) -> int | None:
        """Return the progress marker last committed under ``name``, such as a stream's last batch ID."""
        return self._seen.marks.get(name)

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given months."""
        return self._scan(table, self._seen.tables[table.name], months)

    def locate(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Like ``read``, but add each row's data file path as ``DATA_FILE_COLUMN``."""
        return self._scan(
            table, self._seen.tables[table.name], months, DATA_FILE_COLUMN
        )

    def read_extent(self, table: Table, extent: Extent) -> DataFrame:
        """Read the rows of an extent without opening any other files."""
        parts = tuple(
            part
            for part in self._seen.tables[table.name]
            if any(map(part.holds, extent.files))
        )
        file_filter = (
            f"{DATA_FILE_COLUMN} IN ({', '.join(map(quoted, extent.files))})"
            if extent.files
            else "false"
        )
        return (
            self._scan(table, parts, extent.months, DATA_FILE_COLUMN)
            .filter(file_filter)
            .drop(DATA_FILE_COLUMN)
        )

    def read_change(self, change: Change) -> DataFrame:
        """Read a change's staged rows, so they can be validated or used before the commit."""
        return self._scan(change.table, change.parts, None)

    def replacement(self, table: Table, df: DataFrame) -> Change:
        """Stage a full overwrite of the table."""
        folder = self._new_folder(table)
        _conform_to_schema(df, table).write.parquet(self._address(folder))
        return Change(table, (Part(folder),))

    def addition(self, table: Table, df: DataFrame) -> Change:
        """Stage an append to the table."""
        return self.replacement(table, df).as_addition()

    def month_replacement(
        self, table: Table, df: DataFrame, months: Collection[int]
    ) -> Change:
        """Stage an overwrite of the given months. A month with no rows in ``df`` becomes empty."""
        parts = self._write_months({"all": table}, df, lit("all"))["all"]
        if unexpected_months := sorted(
            {part.month for part in parts}.difference(months)
        ):
            raise ConstraintError(
                f"Rows for {table.name} lie in months that are not being replaced: {unexpected_months}"
            )
        return Change(table, parts, frozenset(months))

    def replacements(
        self, tables: Mapping[str, Table], df: DataFrame, route: Column
    ) -> dict[str, Change]:
        """Stage full overwrites of several tables with the same schema in a single pass.

        ``route`` gives each row's key in ``tables``. The changes can be committed together or separately.
        """
        folder = self._new_folder(*tables.values())
        _conform_with_route(tables, df, route).write.partitionBy(_ROUTE).parquet(
            self._address(folder)
        )
        partition_dirs = Storage(self.spark, self._address(folder)).names(f"{_ROUTE}=*")
        parts = {
            name.removeprefix(f"{_ROUTE}="): (Part(f"{folder}/{name}"),)
            for name in partition_dirs
        }
        return {
            name: Change(table, parts.get(name, ())) for name, table in tables.items()
        }

    def extent_replacements(
        self,
        tables: Mapping[str, Table],
        df: DataFrame,
        route: Column,
        extents: Mapping[str, Extent],
        sort_columns: Sequence[str] = (),
        partitioned_by_date: bool = False,
    ) -> dict[str, Change]:
        """Like ``replacements``, but overwrite one extent of each table. The new rows may be in any month.

        Each file is sorted by ``sort_columns`` to enable data skipping on those columns. Set
        ``partitioned_by_date`` to skip the shuffle when ``df`` is already partitioned by date.
        """
        parts = self._write_months(tables, df, route, sort_columns, partitioned_by_date)
        return {
            name: Change(
                table, parts[name], frozenset(), self._reduced_by(table, extents[name])
            )
            for name, table in tables.items()
        }

    def adoption(self, table: Table, path: str) -> Change:
        """Stage external Parquet data as the table's contents. The data is never copied or modified."""
        return Change(table, (Part(Storage(self.spark, path).address),))

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table, commit immediately and return the stored rows."""
        self.publish(self.replacement(table, df))
        return self.read(table)

    def compact(self, table: Table) -> None:
        """Rewrite a table to merge the small directories left by repeated appends."""
        self.store(table, self.read(table).hint("rebalance"))

    def publish(self, *changes: Change, marks: Mapping[str, int] | None = None) -> None:
        """Commit all ``changes`` and ``marks`` atomically.

        Raises ``ConcurrentWriteError`` if another job has changed one of the tables since this snapshot.
        """
        with _MANIFEST_LOCK:
            while not self._try_to_publish(changes, marks or {}):
                logger.info("Another job published at the same moment; trying again")
        for change in changes:
            self._expose(change.table)

    def _write_months(
        self,
        tables: Mapping[str, Table],
        df: DataFrame,
        route: Column,
        sort_columns: Sequence[str] = (),
        partitioned_by_date: bool = False,
    ) -> dict[str, tuple[Part, ...]]:
        folder = self._new_folder(*tables.values())
        month = expr(_month_expr(next(iter(tables.values()))))
        with_month_df = _conform_with_route(tables, df, route).withColumn(_MONTH, month)
        # Rebalance for evenly sized files: large months are split and small ones are coalesced.
        partitioned_df = (
            with_month_df
            if partitioned_by_date
            else with_month_df.hint("rebalance", _ROUTE, _MONTH)
        )
        writer = partitioned_df.sortWithinPartitions(
            _ROUTE, _MONTH, *sort_columns
        ).write.partitionBy(_ROUTE, _MONTH)
        writer.parquet(self._address(folder))

        def list_parts(route_dir: str) -> tuple[Part, ...]:
            partition_dirs = Storage(self.spark, self._address(route_dir)).names(
                f"{_MONTH}=*"
            )
            return tuple(
                Part(f"{route_dir}/{name}", int(name.removeprefix(f"{_MONTH}=")))
                for name in partition_dirs
            )

        return {name: list_parts(f"{folder}/{_ROUTE}={name}") for name in tables}

    def _reduced_by(self, table: Table, extent: Extent) -> dict[Part, Part | None]:
        """Map each part with files in the extent to what remains after excluding the extent."""
        reduced = {}
        for part in self._seen.tables[table.name]:
            if not (files := tuple(filter(part.holds, extent.files))):
                continue
            replaced_files = {
                *files,
                *(
                    file
                    for previous in part.withdrawn
                    if part.month
                    for file in previous.files
                ),
            }
            if len(replaced_files) == len(
                read_parquet(
                    self.spark, table.schema, self._address(part.folder)
                ).inputFiles()
            ):
                reduced[part] = part.less_months(extent.months)
            else:
                reduced[part] = replace(
                    part, withdrawn=(*part.withdrawn, Extent(files, extent.months))
                )
        return reduced

    def _try_to_publish(
        self, changes: tuple[Change, ...], marks: Mapping[str, int]
    ) -> bool:
        manifest = self._latest(self._seen.version)
        names = sorted({change.table.name for change in changes})
        if conflicts := [
            name
            for name in names
            if manifest.tables.get(name) != self._seen.tables.get(name)
        ]:
            raise ConcurrentWriteError(
                f"Another job has changed {', '.join(conflicts)}; run this one again"
            )
        for change in changes:
            manifest.tables[change.table.name] = change.applied_to(
                manifest.tables.get(change.table.name, ())
            )
            manifest.schemas[change.table.name] = change.table.schema.simpleString()
        manifest.marks.update(marks)
        manifest.catalog = self.catalog.name if self.catalog else manifest.catalog
        manifest.version += 1
        if not self._manifests.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        ):
            return False
        self._seen.tables.update({name: manifest.tables[name] for name in names})
        self._seen.marks.update(marks)
        return True

    def _expose(self, table: Table) -> None:
        """Point the table's SQL catalog entry at its current directories."""
        parts = self._seen.tables[table.name]
        if self.catalog and self._exposed.get(table.name) != parts:
            self.catalog.expose(table, _group_folders_by_filter(table, parts, None))
            self._exposed[table.name] = parts

    def _scan(
        self,
        table: Table,
        parts: tuple[Part, ...],
        months: Collection[int] | None,
        file_column: str | None = None,
    ) -> DataFrame:
        scans = []
        for (condition, is_external), folders in _group_folders_by_filter(
            table, parts, months
        ).items():
            df = read_parquet(
                self.spark, table.schema, *map(self._address, folders)
            ).filter(condition)
            scans.append(
                (
                    df,
                    (
                        _EXTERNAL_FILE_PATH_EXPR
                        if is_external
                        else _MANAGED_FILE_PATH_EXPR
                    ),
                )
            )
        scans = scans or [(self.spark.sql(build_empty_select(table)), "''")]
        dfs = (
            df.withColumn(file_column, expr(path_expr)) if file_column else df
            for df, path_expr in scans
        )
        return reduce(DataFrame.union, dfs)

    def _new_folder(self, *tables: Table) -> str:
        return f"{tables[0].layer}/{'-'.join(sorted({table.name for table in tables}))}/{uuid.uuid4().hex}"

    def _address(self, folder: str) -> str:
        """Resolve a folder's URI. External paths are absolute; managed ones are relative so the root can move."""
        return folder if has_uri_scheme(folder) else f"{self.root}/{folder}"

    def _latest(self, version: int) -> _Manifest:
        """Load the latest manifest by exponential search from a known version. Versions are consecutive."""
        if not version and not self._manifests.exists(_manifest_name(1)):
            # Either the warehouse is new or its oldest manifests have been deleted.
            version = int(
                (self._manifests.last_name("[0-9]*.json") or "0").removesuffix(".json")
            )
        step = 1
        while step:
            if self._manifests.exists(_manifest_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if not version:
            return _Manifest(0, {}, {}, {})
        stored = json.loads(self._manifests.read_text(_manifest_name(version)))
        tables = {
            table: tuple(map(_parse_part, parts))
            for table, parts in stored["tables"].items()
        }
        return _Manifest(**stored | {"tables": tables})


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _parse_part(stored: dict) -> Part:
    withdrawn = (
        Extent(tuple(extent["files"]), tuple(extent["months"]))
        for extent in stored.get("withdrawn", ())
    )
    return Part(
        stored["folder"], stored["month"], tuple(stored["without"]), tuple(withdrawn)
    )


def _month_expr(table: Table) -> str:
    return f"year({table.date_column}) * 100 + month({table.date_column})"


def _month_filter(table: Table, months: Collection[int]) -> str:
    """Build a SQL predicate for the given months, using date ranges to allow Parquet predicate pushdown."""
    indexes = {month // 100 * 12 + month % 100 - 1 for month in months}
    starts = sorted(index for index in indexes if index - 1 not in indexes)
    ends = sorted(index + 1 for index in indexes if index + 1 not in indexes)

    def on_or_after(index: int) -> str:
        return f"{table.date_column} >= make_date({index // 12}, {index % 12 + 1}, 1)"

    return " OR ".join(
        f"({on_or_after(start)} AND NOT {on_or_after(end)})"
        for start, end in zip(starts, ends)
    )


def _group_folders_by_filter(
    table: Table, parts: tuple[Part, ...], months: Collection[int] | None
) -> dict[tuple[str, bool], list[str]]:
    """Group the folders for the requested months by their row filter and whether they are external."""
    groups: dict[tuple[str, bool], list[Part]] = {}
    for part in parts:
        if part.month is not None:
            condition = "true" if months is None or part.month in months else None
        elif months is None:
            condition = (
                f"NOT ({_month_filter(table, part.without)})"
                if part.without
                else "true"
            )
        else:
            months_to_read = set(months).difference(part.without)
            condition = _month_filter(table, months_to_read) if months_to_read else None
        if condition:
            groups.setdefault((condition, has_uri_scheme(part.folder)), []).append(part)
    return {
        (
            f"({condition}){_exclusion_filters(table, group, is_external)}",
            is_external,
        ): [part.folder for part in group]
        for (condition, is_external), group in groups.items()
    }


def _exclusion_filters(table: Table, parts: Sequence[Part], is_external: bool) -> str:
    """Build the ``AND NOT`` clauses that exclude overwritten extents.

    The clause for whole files references only their paths, so Spark can prune them without opening them.
    """

    def build_file_filter(files: Sequence[str]) -> str:
        return f"{_EXTERNAL_FILE_PATH_EXPR if is_external else _MANAGED_FILE_PATH_EXPR} IN ({', '.join(map(quoted, files))})"

    extents = [(part.month, extent) for part in parts for extent in part.withdrawn]
    exclusions = [
        f"{build_file_filter(extent.files)} AND ({_month_filter(table, extent.months)})"
        for month, extent in extents
        if not month
    ]
    if whole_files := [
        file for month, extent in extents if month for file in extent.files
    ]:
        exclusions.append(build_file_filter(whole_files))
    return "".join(f" AND NOT ({predicate})" for predicate in exclusions)


def _conform_with_route(
    tables: Mapping[str, Table], df: DataFrame, route: Column
) -> DataFrame:
    return _conform_to_schema(
        df.withColumn(_ROUTE, route), next(iter(tables.values())), _ROUTE
    )


def _conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Cast to the declared schema. Parquet does not enforce NOT NULL, so violations raise during the write."""
    expressions = []
    for column in table.schema:
        value = f"CAST({column.name} AS {column.dataType.simpleString()})"
        if not column.nullable:
            value = f"coalesce({value}, raise_error('{table.name}.{column.name} may not be null'))"
        expressions.append(f"{value} AS {column.name}")
    return df.selectExpr(*expressions, *extra_columns)
