"""Small synthetic test corpora, including edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "row findings block count digest content spans start grade weight a.b".split()
)

EDGE_CASE_ROWS: list[Document] = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\v\f\r"),
    (9003, "one"),
    (9004, "ONE"),
    (9005, "Ünï cödé 漢字 🙂 İ ǅ J̌ KK \x00 " + "x" * 70),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (9007, "one id with a lesser text"),
    (9007, "one id with the greater text"),
    (None, "a row without an id"),
    (-(2**63), "the lowest id"),
    (2**63 - 1, "the highest id"),
]


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns in ``CLASHING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names, which operators must tolerate and leave unchanged."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def texts_by_id(rows: Iterable[Document]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, in ID order, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
