"""Give executors access to a folder using the Spark session's storage configuration."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from ledgerloom.sources.filesystem import StorageRoot
from ledgerloom.sources.storage import Storage, get_hadoop_conf

# Maps Hadoop S3A config keys (without their prefix) to the equivalent Arrow S3FileSystem options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def reach(spark: SparkSession, folder: str) -> StorageRoot:
    """Resolve a folder through the session's mount table, if any, and return its URI and connection options."""
    uri = (
        folder
        if re.match("s3[an]?://", folder)
        else Storage(spark, folder).real_address
    )
    if bucket_match := re.match("s3[an]?://([^/]+)", uri):
        return StorageRoot(uri, s3_options(get_hadoop_conf(spark).get, bucket_match[1]))
    return StorageRoot(uri)


def s3_options(
    get_conf: Callable[[str], str | None], bucket: str
) -> dict[str, str | bool]:
    """Build Arrow S3 options for a bucket from the Hadoop configuration. Per-bucket settings override global ones."""

    def get_s3a_conf(key: str) -> str:
        return (
            get_conf(f"fs.s3a.bucket.{bucket}.{key}") or get_conf(f"fs.s3a.{key}") or ""
        )

    options: dict[str, str | bool] = {
        option: get_s3a_conf(key)
        for key, option in _S3_OPTIONS.items()
        if get_s3a_conf(key)
    }
    if get_s3a_conf("connection.ssl.enabled").lower() == "false":
        options["scheme"] = "http"
    if get_s3a_conf("endpoint") and get_s3a_conf("path.style.access").lower() != "true":
        options["force_virtual_addressing"] = True
    if not get_s3a_conf("access.key"):
        if role_arn := get_s3a_conf("assumed.role.arn"):
            options["role_arn"] = role_arn
        elif "Anonymous" in get_s3a_conf("aws.credentials.provider").partition(",")[0]:
            options["anonymous"] = True
    return options
