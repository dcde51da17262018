"""Exact percentiles and ranks that never collect a group's values into a single task.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in one task's memory.
This module counts value frequencies, sums them by narrow value bucket, and sorts only the few buckets
that contain a target position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.joins import null_safe_join
from rentloom.operators.ordered import log_bucket, with_running_sums
from rentloom.operators.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Return one row per key with its row count in ``count_col`` and one percentile column per fraction.

    With a group's ``n`` values sorted and indexed from 0, fraction ``p`` lies at ``p * (n - 1)`` and
    is interpolated linearly. ``value_col`` must not contain nulls; null keys form their own group.
    """
    positions = {
        name: f"({fraction!r}D * (_size - 1))" for name, fraction in fractions.items()
    }
    frequencies = _count_value_frequencies(df, keys, value_col).withColumn(
        "_band", log_bucket(value_col)
    )

    bucket_counts = frequencies.groupBy(*keys, "_band").agg(F.sum("rows").alias("rows"))
    target_buckets = (
        with_running_sums(bucket_counts, keys, "_band", ["rows"], None)
        .selectExpr(
            *keys,
            "_band",
            "running_rows - rows AS _start",
            "running_rows AS _end",
            "total_rows AS _size",
        )
        .filter(
            " OR ".join(
                f"(_start <= ceil({pos}) AND floor({pos}) < _end)"
                for pos in positions.values()
            )
        )
    )
    # Each group has at most two buckets per fraction left, so it now fits in a single partition.
    candidates = null_safe_join(
        frequencies, target_buckets, [*keys, "_band"]
    ).repartition(*keys)
    cumulative_counts = with_running_sums(
        candidates, [*keys, "_band"], value_col, ["rows"], None
    )

    def value_at(index: str) -> str:
        return f"min({value_col}) FILTER (WHERE _start + running_rows > {index})"

    def interpolate(pos: str) -> str:
        lower = value_at(f"floor({pos})")
        upper = value_at(f"ceil({pos})")
        weight = f"({pos} - floor({pos}))"
        return f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"

    return (
        cumulative_counts.groupBy(*keys, "_size")
        .agg(*(F.expr(interpolate(pos)).alias(name) for name, pos in positions.items()))
        .withColumnRenamed("_size", count_col)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, median_col: str, count_col: str
) -> DataFrame:
    """Return one row per key with its row count in ``count_col`` and its median in ``median_col``."""
    return exact_percentiles(df, keys, value_col, {median_col: 0.5}, count_col)


def collect_global_percentiles(
    df: DataFrame, value_col: str, fractions: Sequence[float]
) -> list[float | None]:
    """Collect the exact percentiles of an entire column to the driver. Each is ``None`` if ``df`` is empty."""
    named_fractions = {
        f"_fraction_{i}": fraction for i, fraction in enumerate(fractions)
    }
    row = exact_percentiles(
        df.withColumn("_all", F.isnotnull(value_col)),
        ["_all"],
        value_col,
        named_fractions,
        "_rows",
    ).first()
    return [row[name] if row else None for name in named_fractions]


def compute_average_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Return one row per key and distinct value with its 1-based rank. Ties get their average rank."""
    cumulative_counts = with_running_sums(
        _count_value_frequencies(df, keys, value_col),
        keys,
        value_col,
        ["rows"],
        log_bucket(value_col),
    )
    return cumulative_counts.selectExpr(
        *keys, value_col, f"running_rows - (rows - 1) / 2 AS {rank_col}"
    )


def _count_value_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the occurrences of each value per key. The result is materialized so the input is scanned only once."""
    return materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("rows")), "frequencies"
    )
