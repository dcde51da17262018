"""Tests for generic operators against brute-force references, covering nulls, ties and skewed keys."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentloom.operators import scratch
from rentloom.operators.components import with_connected_component
from rentloom.operators.constraints import (
    ConstraintViolation,
    TableConstraints,
    enforce_constraints,
)
from rentloom.operators.joins import null_safe_join
from rentloom.operators.numbering import with_sequential_id
from rentloom.operators.ordered import with_previous_row, with_running_sums
from rentloom.operators.quantiles import (
    exact_percentiles,
    compute_average_ranks,
    collect_global_percentiles,
)
from rentloom.operators.regression import fit_ridge_regressions, with_two_way_residuals
from tests import brute_force
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def keyed_values():
    """Return (key, value) rows with a hot key, a null key, a single-row key, ties, and mixed signs and magnitudes."""
    rng = random.Random(1)
    rows = [("hot", float(rng.randrange(1990, 2010))) for _ in range(600)]
    rows += [
        (
            rng.choice(["a", "b", None]),
            rng.lognormvariate(0, 6) * rng.choice([-1, 0, 1, 1]),
        )
        for _ in range(300)
    ]
    return [*rows, ("single", 7.0)]


def test_percentiles_match_numpy(spark, keyed_values):
    fractions = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "most": 1.0}
    values_by_key = defaultdict(list)
    for key, value in keyed_values:
        values_by_key[key].append(value)
    result_df = exact_percentiles(
        make_df(spark, "key string, value double", keyed_values),
        ["key"],
        "value",
        fractions,
        "n",
    )
    expected = [
        (key, len(values), *np.quantile(values, list(fractions.values())).tolist())
        for key, values in values_by_key.items()
    ]
    assert_same_rows(result_df, expected)


def test_global_percentiles_are_null_for_empty_input(spark):
    assert collect_global_percentiles(
        make_df(spark, "value double", [(1,), (2,)]), "value", [0.5, 1]
    ) == [1.5, 2]
    assert collect_global_percentiles(
        make_df(spark, "value double", []), "value", [0.5]
    ) == [None]


def test_tied_values_get_average_rank(spark, keyed_values):
    pdf = pd.DataFrame(keyed_values, columns=["key", "value"])
    expected_ranks = pdf.groupby("key", dropna=False)["value"].rank()
    result_df = compute_average_ranks(
        make_df(spark, "key string, value double", keyed_values),
        ["key"],
        "value",
        "rank",
    )
    assert_same_rows(
        result_df, {(*row, rank) for row, rank in zip(keyed_values, expected_ranks)}
    )


@pytest.mark.parametrize("block_size", [None, 7])
def test_running_sums_and_previous_rows_span_block_boundaries(spark, block_size):
    rng = random.Random(2)
    series = {
        key: [
            (step, rng.randrange(-5, 9))
            for step in sorted(rng.sample(range(-50, 200), 40))
        ]
        for key in ("a", None)
    }
    df = make_df(
        spark,
        "key string, step int, amount int",
        [(key, *item) for key in series for item in series[key]],
    )
    block = F.floor(F.col("step") / block_size) if block_size else None
    expected_sums, expected_previous = [], []
    for key, items in series.items():
        amounts = [amount for _, amount in items]
        for index, item in enumerate(items):
            expected_sums.append((key, *item, sum(amounts[: index + 1]), sum(amounts)))
            expected_previous.append(
                (key, *item, amounts[index - 1] if index else None)
            )
    assert_same_rows(
        with_running_sums(df, ["key"], "step", ["amount"], block), expected_sums
    )
    assert_same_rows(
        with_previous_row(df, ["key"], ["step"], ["amount"], block).select(
            *df.columns, "previous.amount"
        ),
        expected_previous,
    )


def test_sequential_ids_are_contiguous_for_duplicate_rows_across_partitions(spark):
    skewed_df = (
        spark.range(1000, numPartitions=9)
        .where("id < 100 OR id > 700")
        .select(F.lit("same").alias("value"))
    )
    assert sorted(
        row_id for row_id, _ in rows_of(with_sequential_id(skewed_df, "n", after=10))
    ) == list(range(11, 410))


def test_ordered_sequential_ids_are_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("(id * 37) % 500 AS value").repartition(5)
    assert_same_rows(
        with_sequential_id(df, "n", order=["value"]),
        [(value + 1, value) for value in range(500)],
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(
        spark, "a string, b double", [("x", None), (None, -0.0), ("y", 1)]
    )
    right_df = make_df(
        spark,
        "a string, b double, found int",
        [("x", None, 1), (None, 0.0, 2), ("y", None, 3)],
    )
    assert_same_rows(
        null_safe_join(left_df, right_df, ["a", "b"], "left"),
        [("x", None, 1), (None, 0.0, 2), ("y", 1.0, None)],
    )


def test_all_constraint_violations_are_reported(spark):
    child_df = make_df(
        spark, "key int, parent int", [(1, 1), (1, 2), (None, 3), (2, 3)]
    )
    parent_rows = [(1, "a", None), (4, "a", None), (5, "a ", None), (6, None, "a")]
    parent_df = make_df(spark, "parent int, street string, code string", parent_rows)
    parent_constraints = TableConstraints(
        "parents", "parent", unique=(("street", "code"),)
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(
            {
                parent_constraints: parent_df,
                TableConstraints(
                    "rows", "key", parents=(parent_constraints,)
                ): child_df,
            }
        )
    assert exc_info.value.violations == {
        "rows: repeated key": 1,
        "rows: missing required value": 1,
        "rows: unknown parent": 2,
        "parents: repeated street, code": 1,
    }


@pytest.mark.parametrize("edges_per_task", [100, 100_000])
def test_connected_components_handle_long_chains_and_large_stars(spark, edges_per_task):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(800)] + [
        (900, node) for node in range(900, 1200)
    ]
    edges += [
        (rng.randrange(1300, 1700), rng.randrange(1300, 1700)) for _ in range(200)
    ]
    edges_df = make_df(spark, "source bigint, target bigint", edges + edges[:10])
    result_df = with_connected_component(
        spark.range(1750).toDF("node"), edges_df, edges_per_task
    )
    node_labels = rows_of(result_df.select("node", "component"))
    assert brute_force.group_nodes_by_label(
        node_labels
    ) == brute_force.find_connected_components(range(1750), edges)


def test_ridge_regression_matches_penalised_least_squares(spark):
    rng = np.random.default_rng(5)
    samples_by_key = {1: rng.normal(size=(200, 3)), 2: rng.normal(size=(1, 3))}
    df = make_df(
        spark,
        "key bigint, a double, b double, y double",
        [(key, *row) for key in samples_by_key for row in samples_by_key[key]],
    )
    result_df = fit_ridge_regressions(
        df.repartition(3), "key", F.array("a", "b"), F.col("y"), penalty=4
    )
    assert len(rows_of(result_df)) == len(samples_by_key)
    for key, row_count, coefficients in rows_of(result_df):
        design_matrix = np.vstack(
            [
                np.column_stack([np.ones(row_count), samples_by_key[key][:, :2]]),
                [[0, 2, 0], [0, 0, 2]],
            ]
        )
        assert coefficients == pytest.approx(
            np.linalg.lstsq(design_matrix, [*samples_by_key[key][:, 2], 0, 0])[0],
            abs=1e-10,
        )


def test_two_way_residuals_match_least_squares_on_unbalanced_disconnected_panel(spark):
    rng = np.random.default_rng(6)
    cells = [
        (unit, period)
        for unit in range(12)
        for period in range(8)
        if (unit < 8) == (period < 5) and rng.random() < 0.7
    ]
    values = rng.normal(size=len(cells))
    design_matrix = np.array(
        [[*np.eye(12)[unit], *np.eye(8)[period]] for unit, period in cells]
    )
    residuals = values - design_matrix @ np.linalg.lstsq(design_matrix, values)[0]
    panel_df = make_df(
        spark,
        "unit int, period int, x double",
        [(*cell, value) for cell, value in zip(cells, values)],
    )
    result_df = with_two_way_residuals(panel_df, "unit", "period", ["x"]).drop("x")
    assert_same_rows(
        result_df,
        [(*cell, residual) for cell, residual in zip(cells, residuals.tolist())],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = scratch.materialize(
        spark.range(3, numPartitions=1), "probe"
    ).inputFiles()
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert os.path.normpath(checkpoint_dir.removeprefix("file:")) in file_path


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(sparkContext=fake_context, conf={}), "probe"
        )
