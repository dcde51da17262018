"""Join and union helpers.

None of these joins forces a broadcast. Spark broadcasts a side only when its size is under the session's
threshold; otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` using null-safe equality, keeping the key columns from ``left_df``.

    Also use this to join a group's aggregate back to its rows. Null-safe join keys give the aggregate
    its own exchange, without which AQE would not split a skewed group.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
