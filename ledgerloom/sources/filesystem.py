"""List folders and fetch files inside Spark tasks.

This module and ``decoders`` are pickled by value and shipped to the executors, so they must not import
anything else from the library.
"""

import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyarrow import fs

LISTING_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("is_folder", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_micros", pa.int64()),
    ]
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20


@dataclass(frozen=True)
class StorageRoot:
    """A folder's fully qualified Hadoop URI (``address``), plus the endpoint and credentials if it is on S3."""

    address: str
    s3_options: Mapping[str, str | bool] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it, with a trailing '/'."""
        if self.address.startswith("file:"):
            filesystem = fs.LocalFileSystem()
            path = re.sub("^file:/+", "/", self.address)
        elif s3_match := re.match("s3[an]?://(.*)", self.address):
            filesystem = fs.S3FileSystem(**self.s3_options)
            path = s3_match[1]
        else:
            filesystem, path = fs.FileSystem.from_uri(self.address)
        return filesystem, path.rstrip("/") + "/"


def open_folders(
    batches: Iterator[pa.RecordBatch], root: StorageRoot, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand folders into their entries and pass files through. The final ``recursive`` pass fills in file metadata.

    Local or mounted folders are listed lazily by name, leaving size and modification time null until the entries
    are distributed across tasks. Object stores list a whole prefix at once, including that metadata.
    """
    filesystem, base_path = root.open()

    def to_entries(info: fs.FileInfo) -> Iterator[tuple]:
        if info.type in (fs.FileType.File, fs.FileType.Directory):
            yield info.path.removeprefix(base_path), not info.is_file, info.size, (
                info.mtime_ns or 0
            ) // 1000

    def list_entries(key: str) -> Iterator[tuple]:
        if isinstance(filesystem, fs.LocalFileSystem):
            local_entries = _scan(base_path + key, recursive)
            return (
                (path.removeprefix(base_path), is_folder, None, None)
                for path, is_folder in local_entries
            )
        infos = filesystem.get_file_info(
            fs.FileSelector(base_path + key, recursive=recursive, allow_not_found=True)
        )
        return (entry for info in infos for entry in to_entries(info))

    def expand_entries() -> Iterator[tuple]:
        for input_row in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            for entry in list_entries(input_row[0]) if input_row[1] else [input_row]:
                key, is_folder, size, _ = entry
                needs_metadata = recursive and not is_folder and size is None
                yield from (
                    to_entries(filesystem.get_file_info(base_path + key))
                    if needs_metadata
                    else [entry]
                )

    entries = expand_entries()
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(LISTING_SCHEMA))
        )


def fetch_contents(
    batches: Iterator[pa.RecordBatch], root: StorageRoot
) -> Iterator[pa.RecordBatch]:
    """Append each file's bytes as a ``content`` column, buffering only a few megabytes or one large file at a time."""
    filesystem, base_path = root.open()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for fetched_count, key in enumerate(batch["source_file"].to_pylist(), 1):
            with filesystem.open_input_stream(
                base_path + key, compression=None
            ) as stream:
                contents.append(stream.readall())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or fetched_count == len(batch):
                rows = batch.slice(fetched_count - len(contents), len(contents))
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _scan(folder: str, recursive: bool) -> Iterator[tuple[str, bool]]:
    if os.path.isdir(folder):
        with os.scandir(folder) as entries:
            for entry in entries:
                if recursive and entry.is_dir():
                    yield from _scan(entry.path, recursive)
                else:
                    yield entry.path, entry.is_dir()
