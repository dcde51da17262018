"""Streaming upserts on plain Parquet, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.joins import null_safe_join
from rentloom.operators.scratch import cached
from rentloom.sources.store import Table, TableStore

TOMBSTONE_COLUMN = "is_deleted"


class KeyedTable:
    """A merge-on-read table in which each key's rows come from the latest batch that wrote that key.

    Each batch is committed atomically, in a single catalog operation, as one partition of ``<name>_changes``.
    The view ``<name>`` exposes the current rows. Once ``max_batches`` partitions have accumulated,
    the next batch compacts them into its own partition to keep reads cheap.
    """

    def __init__(
        self, store: TableStore, table: Table, key: Sequence[str], max_batches: int = 32
    ) -> None:
        self.store = store
        self.table = table
        self.key = list(key)
        self.max_batches = max_batches
        self._changes = Table(
            table.layer, f"{table.name}_changes", partition_by="batch_id"
        )

    def exists(self) -> bool:
        """Return whether any batch has been merged into the table."""
        return self.store.exists(self.table)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.store.read(self.table)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, replacing all existing rows for its keys. A row with ``is_deleted`` true deletes its key.

        Batch IDs must be consecutive, starting at 0. Replaying the last batch after a crash is idempotent.
        """
        if TOMBSTONE_COLUMN not in batch_df.columns:
            batch_df = batch_df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        existing_partitions = self.store.partitions(self._changes)
        last_batch_id = max(map(int, existing_partitions), default=-1)
        if batch_id == last_batch_id:
            # Force evaluation, because a stateful query commits its state only if its output is computed.
            batch_df.write.format("noop").mode("append").save()
        elif batch_id != last_batch_id + 1:
            name = self.store.name_of(self.table)
            raise RuntimeError(
                f"{name} expects batch {last_batch_id + 1}, not {batch_id}; its checkpoint does not match it."
            )
        elif len(existing_partitions) < self.max_batches:
            self.store.put_partition(self._changes, batch_id, batch_df)
        else:
            with cached(batch_df):
                self.store.put_partition(
                    self._changes, batch_id, self._with_untouched_rows(batch_df)
                )
            self.store.forget_partitions(self._changes, existing_partitions)
        if not self.exists():
            self._create_view(batch_df)

    def _with_untouched_rows(self, batch_df: DataFrame) -> DataFrame:
        unchanged_rows = null_safe_join(
            self.read(), batch_df.select(*self.key), self.key, "left_anti"
        )
        return batch_df.unionByName(
            unchanged_rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )

    def _create_view(self, batch_df: DataFrame) -> None:
        columns = ", ".join(
            name for name in batch_df.columns if name != TOMBSTONE_COLUMN
        )
        self.store.spark.sql(f"""CREATE VIEW {self.store.name_of(self.table)} AS
                SELECT {columns}
                FROM (SELECT *, rank() OVER (PARTITION BY {", ".join(self.key)} ORDER BY batch_id DESC) AS age
                      FROM {self.store.name_of(self._changes)})
                WHERE age = 1 AND NOT {TOMBSTONE_COLUMN}""")
