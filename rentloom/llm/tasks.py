"""Helpers for running Python functions on executors over Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentloom.llm.arrays import iter_bounded_slices, find_run_boundaries, stable_argsort
from rentloom.llm.storage import write_scratch_file
from rentloom.llm.words import combine

# Small enough for a chunk's word arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Sending a batch to Python keeps several copies of it in memory, all outside the executor heap.
BATCH_BYTES = 8 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless it is already configured, and ship this package to the executors.

    The limit is left set because operators are lazy: a result is only computed when the caller writes it.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    package = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    # A package imported from an archive was passed via --py-files and is already on the executors.
    if package.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in sorted(package.rglob("*.py")):
                zip_file.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        spark.sparkContext.addPyFile(
            write_scratch_file(spark, package.name, ".zip", archive.getvalue())
        )
    _initialized_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Prepare the session and apply ``func`` with ``mapInArrow``."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Prepare the session and apply ``func`` per group with ``applyInArrow``. The caller must bound group sizes."""
    prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(chunk, texts)`` for row slices with about ``chunk_bytes`` of ``text``. Null text is treated as empty."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in iter_bounded_slices(sizes + 1, chunk_bytes):
            chunk = batch[row_slice]
            yield chunk, [
                text or b""
                for text in chunk["text"].cast(pa.large_binary()).to_pylist()
            ]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def pack_by_block(blocks: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row of arrays per ``block``, which shuffles far less data than one row per entry."""
    order = stable_argsort(blocks)
    offsets = find_run_boundaries(blocks[order])
    packed = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"block": blocks[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def pack_by_document(
    doc_ids: np.ndarray, block_count: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Like ``pack_by_block``, but hash-partitioned by ``doc_ids``, which becomes the first array column."""
    unsigned_ids = doc_ids.view(np.uint64)
    return pack_by_block(
        hash_to_block(combine(unsigned_ids, unsigned_ids), block_count),
        doc_ids=doc_ids,
        **columns,
    )


def sum_by_document(blocks: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` per ``doc_id`` over rows produced by ``pack_by_document``."""

    def sum_block(block: pa.Table) -> pa.Table:
        entries = pa.table(
            {
                "doc_id": flatten_list_array(block["doc_ids"]),
                value_col: flatten_list_array(block[value_col]),
            }
        )
        sums = entries.group_by("doc_id", use_threads=False).aggregate(
            [(value_col, "sum")]
        )
        return pa.table(
            {
                "doc_id": sums["doc_id"],
                value_col: sums[f"{value_col}_sum"].cast(pa.float64()),
            }
        )

    return map_groups(
        blocks, ["block"], sum_block, f"doc_id bigint, {value_col} double"
    )


def hash_to_block(hashes: np.ndarray, block_count: int) -> np.ndarray:
    """Partition 64-bit hashes by their upper 32 bits, leaving the lower 32 to distinguish them within a block."""
    return (((hashes.view(np.uint64) >> 32) * np.uint64(block_count)) >> 32).view(
        np.int64
    )
