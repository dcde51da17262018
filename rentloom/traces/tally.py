"""Grouped row counts, the output format for traces of row-level rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_columns(
    df: DataFrame, *columns: Column | str, **aliased_columns: Column
) -> DataFrame:
    """Group by the given columns and return each distinct combination with its ``row_count``."""
    group_keys = [
        *columns,
        *(column.alias(name) for name, column in aliased_columns.items()),
    ]
    return df.groupBy(*group_keys).agg(F.count("*").alias("row_count"))
