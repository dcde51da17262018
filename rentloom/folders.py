"""Directory utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_uri(spark: SparkSession, directory: str) -> str:
    """Return a directory's fully qualified URI. Writers and the catalog resolve relative paths differently."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.makeQualified(path).toString()


def ensure_directory(
    spark: SparkSession, directory: str, temporary: bool = False
) -> str:
    """Create a directory if it is missing. With ``temporary``, a newly created one is deleted on application exit."""
    fs, path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(path):
        fs.mkdirs(path)
        if temporary:
            fs.deleteOnExit(path)
    return directory


def list_subdirectories(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate subdirectories."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory()
    )


def move_directory(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within the same file system. The target must not already exist."""
    fs, path = _get_filesystem_and_path(spark, source)
    if not fs.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a DataFrame, including empty files that the scan skips.

    Reuses the file listing that Spark already holds for query planning. The listing stays in the JVM.
    """
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")


def _get_filesystem_and_path(
    spark: SparkSession, directory: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
