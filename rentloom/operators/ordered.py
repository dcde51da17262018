"""Running sums and lag values for keys that are too large for a single window partition.

The caller supplies ``block``, an expression that is non-decreasing in the sort order, such as
``log_bucket``. Windows are then partitioned by key and block, and only one summary row per block goes
through the per-key window. Pass ``block=None`` to use a plain window when keys are known to be small.

Using a block reads the input twice, so pass a materialized DataFrame or the output of an aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.operators.joins import null_safe_join
from rentloom.operators.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 128


def log_bucket(value: Column | str) -> Column:
    """Return a ``block`` expression for a numeric sort column: log-scale buckets, each under one percent wide."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def with_balanced_blocks(df: DataFrame, range_columns: Sequence[str]) -> DataFrame:
    """Range-partition by the key and sort columns and add a ``block`` ID, about one task in size regardless of skew.

    Range boundaries are sampled, so the result is materialized to keep them consistent for downstream steps.
    """
    return materialize(
        df.repartitionByRange(*range_columns).withColumn(
            "block", F.spark_partition_id()
        ),
        "blocks",
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    block: Column | None,
) -> DataFrame:
    """Add ``running_<column>``, the cumulative sum including the current row, and ``total_<column>`` per key.

    ``order`` must be unique within a key, and the summed columns must not be null.
    """
    if block is None:
        key_window = Window.partitionBy(*keys)
        running_window = key_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.select(
            "*",
            *(
                F.sum(name).over(running_window).alias(f"running_{name}")
                for name in columns
            ),
            *(F.sum(name).over(key_window).alias(f"total_{name}") for name in columns),
        )

    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block)
    block_sums_df = blocked_df.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    block_offsets_df = with_running_sums(
        block_sums_df, keys, "_block", columns, None
    ).selectExpr(
        *block_keys,
        *(f"running_{name} - {name} AS _before_{name}" for name in columns),
        *(f"total_{name} AS _total_{name}" for name in columns),
    )
    within_block_df = with_running_sums(blocked_df, block_keys, order, columns, None)
    return null_safe_join(within_block_df, block_offsets_df, block_keys).selectExpr(
        *df.columns,
        *(f"_before_{name} + running_{name} AS running_{name}" for name in columns),
        *(f"_total_{name} AS total_{name}" for name in columns),
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    block: Column | None,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row of the same key, or null for its first row.

    ``order`` is ascending and must be unique within a key.
    """
    values = F.struct(*columns)
    if block is None:
        return df.withColumn(
            "previous", F.lag(values).over(Window.partitionBy(*keys).orderBy(*order))
        )

    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block)
    last_rows_df = blocked_df.groupBy(*block_keys).agg(
        F.max_by(values, F.struct(*order)).alias("_last")
    )
    previous_block_df = last_rows_df.select(
        *block_keys,
        F.lag("_last")
        .over(Window.partitionBy(*keys).orderBy("_block"))
        .alias("_carried"),
    )
    within_block_df = with_previous_row(blocked_df, block_keys, order, columns, None)
    return null_safe_join(within_block_df, previous_block_df, block_keys).select(
        *df.columns, F.coalesce("previous", "_carried").alias("previous")
    )
