"""Readers for the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentloom.schemas import INPUT_SCHEMAS, as_ddl


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema. Raises an error if the path does not exist."""
    return spark.read.schema(as_ddl(INPUT_SCHEMAS[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_non_empty_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``read_input``, but also raise ``FileNotFoundError`` if the directory contains no files.

    A failed upstream delivery leaves an empty directory, which must not cause downstream tables to be emptied.
    """
    df = read_input(spark, data_dir, table)
    if df.isEmpty() and not df.inputFiles():
        raise FileNotFoundError(f"No files were delivered for {table} in {data_dir}.")
    return df
