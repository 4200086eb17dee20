"""Access folders and small files on any file system that the Spark session is configured for."""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def has_uri_scheme(path: str) -> bool:
    """Return whether a path starts with a URI scheme such as ``file:`` or ``s3a:``."""
    return re.match(r"[A-Za-z][\w+.-]*:/", path) is not None


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files or folders with an explicit schema, dropping extra columns added by partition discovery."""
    df = spark.read.schema(schema).parquet(*map(literal_path, paths))
    return df if df.columns == schema.names else df.select(*schema.names)


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration that Spark's readers use: application settings with session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class Storage:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(folder)
        self._files = path.getFileSystem(get_hadoop_conf(spark))
        self._folder = self._files.makeQualified(path)

    @property
    def address(self) -> str:
        """The folder's fully qualified URI."""
        return self._folder.toString()

    @property
    def real_address(self) -> str:
        """The folder's URI with mount points and symlinks resolved, or ``address`` if the folder does not exist."""
        return (
            self._files.resolvePath(self._folder).toString()
            if self._files.exists(self._folder)
            else self.address
        )

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._files.exists(self._path(self._folder, name))

    def names(self, pattern: str) -> list[str]:
        """List the names in the folder that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_path = self._path(self._folder, f"_draft_{uuid.uuid4().hex}")
        target_path = self._path(self._folder, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        if not self._files.exists(target_path):
            raise OSError(f"Could not create {name} in {self.address}")
        return False

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._files.globStatus(
                self._path(f"{literal_path(self.address)}/{pattern}")
            )
            or []
        )


class ScratchFolder(Storage):
    """A uniquely named temporary folder. Only these folders support deletion, as they cannot hold unrelated data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}_{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._folder, True)
