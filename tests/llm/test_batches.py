"""Tests for the size limit on Arrow batches passed to Python. All texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentloom.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    map_batches,
    prepare_session,
)

TEXT_BYTES = 1 << 16


@pytest.fixture
def long_texts(spark):
    """Return one partition with several batches of text, in a new session that no operator has configured."""
    ids_df = spark.newSession().range(3 * BATCH_BYTES // TEXT_BYTES, numPartitions=1)
    return ids_df.select(
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    )


def test_batch_size_limit_applies_when_caller_triggers_action(long_texts):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    batch_sizes = [
        row.bytes
        for row in map_batches(long_texts, get_batch_sizes, "bytes bigint").collect()
    ]
    assert (
        sum(batch_sizes) >= 3 * BATCH_BYTES
        and max(batch_sizes) <= BATCH_BYTES + 2 * TEXT_BYTES
    )


def test_batch_size_limit_applies_to_arrow_udfs(long_texts):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    prepare_session(long_texts.sparkSession)
    assert (
        long_texts.select(F.max(batch_bytes("text"))).first()[0]
        <= BATCH_BYTES + 2 * TEXT_BYTES
    )


def test_prepare_session_preserves_existing_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "12345")
    prepare_session(session)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "12345"
