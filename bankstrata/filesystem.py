"""File system operations missing from the DataFrame API, for any Hadoop-compatible URL."""

import threading
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# A lease that is not renewed within this time expires, and its run is assumed to have crashed.
LEASE_SECONDS = 120

# Snappy, Spark's default, cannot compress the row hashes, which make up most of a stored row.
PARQUET_OPTIONS = {"compression": "zstd"}


class ConcurrentRunError(RuntimeError):
    """Raised when an operation cannot start because another run is already performing it."""


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the normalised, fully qualified URL of a location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, in sorted order."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


@contextmanager
def lease(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold an exclusive lease on `folder`, using a lease file renewed in the background.

    Raises `ConcurrentRunError` if another lease is active. The lease file is created before
    checking for others, so if two runs start simultaneously, at least one detects the conflict.
    """
    file_system, lease_path = resolve_hadoop_path(spark, f"{folder}/{uuid4().hex}")
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(LEASE_SECONDS / 6):
            file_system.create(lease_path, True).close()

    file_system.create(lease_path, False).close()
    renewal_thread = threading.Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        lease_files = file_system.listStatus(lease_path.getParent())
        mtimes = {
            status.getPath().getName(): status.getModificationTime()
            for status in lease_files
        }
        expiry_cutoff_ms = mtimes.pop(lease_path.getName()) - 1_000 * LEASE_SECONDS
        if any(mtime > expiry_cutoff_ms for mtime in mtimes.values()):
            raise ConcurrentRunError(f"Another run holds {folder}")
        yield
    finally:
        released.set()
        renewal_thread.join()
        file_system.delete(lease_path, False)


def stage_folder(
    df: DataFrame, staging_dir: str, target_dir: str
) -> Callable[[], None]:
    """Write `df` to a new subdirectory of `staging_dir`.

    Returns a callback that commits the write by moving the subdirectory into `target_dir`.
    """
    spark, dir_name = df.sparkSession, uuid4().hex
    df.write.options(**PARQUET_OPTIONS).parquet(f"{staging_dir}/{dir_name}")

    def commit() -> None:
        file_system, staged_path = resolve_hadoop_path(
            spark, f"{staging_dir}/{dir_name}"
        )
        _, target_path = resolve_hadoop_path(spark, f"{target_dir}/{dir_name}")
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(staged_path, target_path):
            raise OSError(f"Could not move {staging_dir}/{dir_name} into {target_dir}")

    return commit
