"""Storage helpers for large intermediate tables in the shared scratch directory and binary files written by tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from rentloom.operators.scratch import scratch_path, unique_suffix
from rentloom.session import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, where it survives executor loss, and read it back."""
    return write_table(df, scratch_path(df.sparkSession, label))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Shuffle files from the write are cleaned up immediately."""
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchWorkspace:
    """A context manager that provides a new scratch directory for temporary tables and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_path(spark, "workspace")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the workspace directory and all tables in it."""
        file_system, path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame in this workspace and read it back."""
        return write_table(df, f"{self._folder}/{label}-{unique_suffix()}")


def write_scratch_file(
    spark: SparkSession, label: str, extension: str, content: bytes
) -> str:
    """Write a small file to the shared scratch directory and return its URI."""
    file_system, path = _resolve_hadoop_path(
        spark, scratch_path(spark, label) + extension
    )
    stream = file_system.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(path).toString()


def create_output_directory(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its URI. Raise ``FileExistsError`` rather than overwrite an existing one."""
    file_system, path = _resolve_hadoop_path(spark, output_dir)
    if file_system.exists(path):
        raise FileExistsError(f"The output folder {output_dir} exists already.")
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed or retried task leaves no partial file at ``uri``."""
    file_system, path = _resolve_arrow_path(uri)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{unique_suffix()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_arrow_path(uri)
    return file_system.open_input_file(path)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path.

    Python tasks cannot access Hadoop's file systems. Arrow supports the same storage, but uses the ``s3`` scheme
    instead of ``s3a`` or ``s3n``.
    """
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", uri)))
