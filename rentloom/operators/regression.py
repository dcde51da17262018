"""Grouped least squares regression from sufficient statistics aggregated within each partition.

MLlib fits one model per call. Here a single pass over the data covers every city or every fold,
and only one small matrix per group is shuffled, regardless of the group's row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Singular values below this fraction of the largest one are treated as zero.
_RANK_TOLERANCE = 1e-11


def compute_moment_matrices(df: DataFrame, group: Column, values: Column) -> DataFrame:
    """Sum the outer products of the array ``values`` per integer ``group``, flattened into ``moments``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            groups = batch["group"].to_numpy()
            matrix = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            unique_groups = np.unique(groups)
            products = [
                (submatrix.T @ submatrix).ravel()
                for submatrix in (matrix[groups == key] for key in unique_groups)
            ]
            yield pa.record_batch({"group": unique_groups, "products": products})

    return (
        df.select(
            group.cast("bigint").alias("group"),
            values.cast("array<double>").alias("values"),
        )
        .mapInArrow(compute_partial_sums, "group bigint, products array<double>")
        .select("group", F.posexplode("products").alias("cell", "product"))
        .groupBy("group", "cell")
        .agg(F.sum("product").alias("total"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "total")))["total"].alias(
                "moments"
            )
        )
    )


def fit_ridge_regressions(
    df: DataFrame, group_col: str, features: Column, label: Column, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression per group, returning ``row_count`` and ``coefficients`` (intercept, then one per feature).

    The fit minimises the squared residuals plus ``penalty`` times the squared coefficients, excluding the
    intercept. Features are not scaled, and inputs must not contain nulls.
    """

    @F.pandas_udf("array<double>")
    def solve(moments: pd.Series) -> pd.Series:
        matrices = np.stack(moments)
        num_coefs = int(np.sqrt(matrices.shape[1])) - 1
        matrices = matrices.reshape(-1, num_coefs + 1, num_coefs + 1)
        penalty_matrix = np.diag([0.0] + [penalty] * (num_coefs - 1))
        solutions = np.linalg.solve(
            matrices[:, :num_coefs, :num_coefs] + penalty_matrix,
            matrices[:, :num_coefs, num_coefs:],
        )
        return pd.Series(list(solutions[:, :, 0]))

    values = F.concat(F.array(F.lit(1.0)), features, F.array(label))
    return compute_moment_matrices(df, F.col(group_col), values).select(
        F.col("group").alias(group_col),
        F.col("moments")[0].cast("bigint").alias("row_count"),
        solve("moments").alias("coefficients"),
    )


def with_two_way_residuals(
    panel: DataFrame, unit_col: str, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_net``, the residual of each column after removing unit and period fixed effects.

    The panel must have at most one row per unit and period, may be unbalanced, and is scanned several times.
    Demeaning by unit removes the many unit effects exactly (Frisch-Waugh-Lovell). That leaves one
    equation per period, so the size of the system is bounded by the number of calendar periods.
    """
    periods = sorted(
        period for (period,) in panel.select(period_col).distinct().collect()
    )
    if not periods:
        return panel.withColumns(
            {f"{name}_net": F.lit(None).cast("double") for name in columns}
        )

    unit_window = Window.partitionBy(unit_col)

    def demeaned_dummy(period: Column) -> Column:
        unit_mean = F.array_contains("_periods", period).cast("int") / F.size(
            "_periods"
        )
        return (period == F.col(period_col)).cast("int") - unit_mean

    demeaned = (
        panel.withColumns(
            {
                f"{name}_net": F.col(name) - F.avg(name).over(unit_window)
                for name in columns
            }
        )
        .withColumn("_periods", F.collect_set(period_col).over(unit_window))
        .withColumn("_dummies", F.transform(F.lit(periods), demeaned_dummy))
    )

    values = F.concat("_dummies", F.array(*(f"{name}_net" for name in columns)))
    num_periods = len(periods)
    moments = np.reshape(
        compute_moment_matrices(demeaned, F.lit(0), values).first().moments,
        (num_periods + len(columns), -1),
    )
    effects = np.linalg.lstsq(
        moments[:num_periods, :num_periods],
        moments[:num_periods, num_periods:],
        rcond=_RANK_TOLERANCE,
    )[0]

    def fitted_value(period_effects: np.ndarray) -> Column:
        terms = F.zip_with(
            "_dummies",
            F.lit(period_effects.tolist()),
            lambda dummy, effect: dummy * effect,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    residuals = {
        f"{name}_net": F.col(f"{name}_net") - fitted_value(effect)
        for name, effect in zip(columns, effects.T)
    }
    return demeaned.withColumns(residuals).drop("_periods", "_dummies")
