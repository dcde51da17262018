"""Materialization of intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rentloom.folders import ensure_directory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_PROCESS_SUBDIR = f"rentloom-{uuid4().hex}"


def unique_suffix() -> str:
    """Return a short random string that is safe to use in paths and SQL identifiers."""
    return uuid4().hex[:16]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's subdirectory of the cluster's checkpoint directory.

    Only that subdirectory is deleted when the application exits.
    """
    scratch_dir = ensure_directory(
        spark,
        f"{_get_checkpoint_dir(spark).rstrip('/')}/{_PROCESS_SUBDIR}",
        temporary=True,
    )
    return f"{scratch_dir}/{label}-{unique_suffix()}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back.

    This truncates the lineage and freezes non-deterministic values. Downstream steps also get
    column pruning and accurate size statistics for Spark's choice of join strategy.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a block, so a micro-batch loads and updates its state only once."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentloom-"))
    return sc.getCheckpointDir()
