"""Connected components of large graphs.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), sped up by merging all nodes that are connected within a task. Each iteration
hash-partitions the edges on both endpoints, so high-degree nodes do not cause skew.
The expected number of iterations is logarithmic in the graph's size, regardless of its diameter.
The first iteration is always distributed, so only an already contracted graph runs in a single task.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.scratch import materialize

EDGES_PER_TASK = 1_000_000


def with_connected_component(
    nodes_df: DataFrame, edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` ID that two nodes share if and only if a path connects them.

    ``nodes_df`` needs a unique bigint ``node`` column. ``edges_df`` needs ``source`` and ``target`` and is undirected.
    """
    mappings: list[DataFrame] = []
    for seed in itertools.count():
        edges_df = materialize(
            edges_df.where("source != target").select("source", "target"), "edges"
        )
        task_count = math.ceil(edges_df.count() / edges_per_task)
        if task_count == 0:
            break
        if seed == 0:
            task_count = max(
                task_count, edges_df.sparkSession.sparkContext.defaultParallelism, 2
            )
        roots_df = _find_local_roots(edges_df, task_count, seed)
        if task_count == 1:
            # No need to materialize: the last mapping is read only once, when composed with the previous one.
            mappings.append(roots_df)
            break
        roots_df = materialize(roots_df, "roots")
        min_roots_df = roots_df.groupBy("node").agg(
            F.min_by("root", F.xxhash64("root", F.lit(seed))).alias("root")
        )
        mappings.append(materialize(min_roots_df, "merges"))
        contracted_df = _replace_with_roots(
            _replace_with_roots(roots_df, "node", mappings[-1]), "root", mappings[-1]
        )
        edges_df = contracted_df.selectExpr(
            "least(node, root) AS source", "greatest(node, root) AS target"
        ).distinct()

    # Later iterations have fewer nodes, so compose the node-to-root mappings in reverse order.
    while len(mappings) > 1:
        later_mapping_df = mappings.pop()
        mappings[-1] = materialize(
            _replace_with_roots(mappings[-1], "root", later_mapping_df), "merges"
        )
    labelled_df = nodes_df.withColumn("component", F.col("node"))
    return (
        _replace_with_roots(labelled_df, "component", mappings[0])
        if mappings
        else labelled_df
    )


def _replace_with_roots(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with its root from ``mapping_df``. Unmapped nodes are left unchanged."""
    joined_df = df.join(
        mapping_df.selectExpr(f"node AS {column}", "root AS _merged"), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _find_local_roots(edges_df: DataFrame, task_count: int, seed: int) -> DataFrame:
    """Hash the edges into buckets and map each node to the lowest-hash node it can reach within each bucket."""

    def find_roots(pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.concatenate([pdf["source"], pdf["target"]])
        hashes = np.concatenate([pdf["source_hash"], pdf["target_hash"]])
        nodes = pd.Index(pd.unique(endpoints[np.argsort(hashes)]))
        source, target = nodes.get_indexer(endpoints).reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[source] != root[target]).any():
            np.minimum.at(
                root,
                np.maximum(root[source], root[target]),
                np.minimum(root[source], root[target]),
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "root": nodes[root]})

    bucketed_df = edges_df.selectExpr(
        "*",
        f"xxhash64(source, {seed}) AS source_hash",
        f"xxhash64(target, {seed}) AS target_hash",
        f"pmod(xxhash64(source, target, {seed}), {task_count}) AS share",
    )
    return bucketed_df.groupBy("share").applyInPandas(
        find_roots, "node bigint, root bigint"
    )
