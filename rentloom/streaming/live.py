"""Base classes for streaming tables: checkpointing, state store configuration and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentloom.session import session_settings
from rentloom.sources.keyed_table import KeyedTable
from rentloom.sources.store import Table, TableStore

_STATE_STORE = "spark.sql.streaming.stateStore"
# State never expires in these streams, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A table maintained by streaming from the input table ``source`` and upserting by ``key``."""

    source: ClassVar[str]
    table: ClassVar[Table]
    key: ClassVar[tuple[str, ...]]

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.rows = KeyedTable(store, self.table, self.key)

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``changes``. Implementations must be idempotent."""
        self.rows.merge(batch, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.rows.read()

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. ``every`` is the trigger interval; without it, the query stops once caught up.

        The number of state partitions is fixed on first start and defaults to the session's shuffle partitions.
        """
        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        checkpoint_path = f"{self.store.root}/checkpoints/{self.table.name}"
        writer = self.changes(stream).writeStream.option(
            "checkpointLocation", checkpoint_path
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # A query copies the session config at startup, so the original settings can be restored immediately.
        with session_settings(spark, settings):
            return self._launch(writer)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.outputMode("update").foreachBatch(self.apply).start()


class AppendOnlyTable(LiveTable):
    """A streaming table with immutable rows, appended through Spark's exactly-once file sink."""

    def read(self) -> DataFrame:
        self.store.spark.catalog.refreshTable(self.store.name_of(self.table))
        return self.store.read(self.table)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        self.store.create_layers(self.table.layer)
        append_writer = (
            writer.format("parquet")
            .outputMode("append")
            .option("path", self.store.folder_of(self.table))
        )
        return append_writer.toTable(self.store.name_of(self.table))
