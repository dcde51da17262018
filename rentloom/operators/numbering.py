"""Generate row IDs and gap-free surrogate keys without shuffling all rows into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_row_id(df: DataFrame, output_column: str) -> DataFrame:
    """Add a unique, non-consecutive row ID. The result is materialized so that task retries cannot change the IDs."""
    return materialize(
        df.withColumn(output_column, F.monotonically_increasing_id()), "identified"
    )


def with_sequential_id(
    df: DataFrame,
    output_column: str,
    order: Sequence[Column | str] = (),
    after: int = 0,
) -> DataFrame:
    """Prepend a column of consecutive IDs starting at ``after + 1``.

    Each task numbers its own rows, offset by the sizes of the preceding partitions. If ``order`` is given,
    it should be unique; the IDs then follow it and are deterministic across runs. Otherwise the rows
    are not shuffled at all, so duplicate rows cannot cause skew.
    """
    row_ids_df = with_row_id(df.orderBy(*order) if order else df, "_row_id")
    partition_id = F.shiftright("_row_id", _POSITION_BITS)
    # Safe to collect: one count per task of the write above, which is less than Spark itself tracks for those tasks.
    sizes = dict(row_ids_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=after + 1,
        )
    )
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return row_ids_df.select(
        (offset + F.col("_row_id") % 2**_POSITION_BITS).alias(output_column),
        *df.columns,
    )
