"""Top-N selection and deduplication by key.

Spark plans a small limit on ``row_number`` as a window group limit that also runs before the shuffle.
Each map task therefore emits at most ``n`` rows per key, however skewed the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``. Null keys form their own group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row per key, including any null values."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")
