"""Catalog tables in layered namespaces, updated with the write-audit-publish pattern.

New data is always written to a new directory and fully registered as an external table, called a segment.
Readers query a view over one base segment plus any change segments, and publishing redefines that view in a
single catalog operation. As a result, readers see either the old rows or the new ones, a failed write or audit
has no effect, and a table can be rebuilt from itself. Data files are never deleted; ``unused_folders`` lists the
directories that can be cleaned up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from rentloom.folders import resolve_uri, ensure_directory, list_subdirectories
from rentloom.operators.scratch import scratch_path, unique_suffix

LAYERS = ("raw", "staging", "warehouse", "mart")
MAX_CHANGE_SEGMENTS = 16

_COMPRESSION = "zstd"
_RUN_PROPERTY = "rentloom.run_id"
_SOURCES_PROPERTY = "rentloom.sources"


@dataclass(frozen=True)
class Table:
    """A table's layer, name and optional date or integer partition column."""

    layer: str
    name: str
    partition_by: str | None = None


@dataclass(frozen=True)
class Draft:
    """A full or incremental table update that has been written but not yet published.

    ``sources`` optionally lists the upstream table versions that the data was derived from.
    """

    spark: SparkSession
    table: Table
    path: str
    schema: StructType
    sources: Sequence[str] = ()

    @property
    def version(self) -> str:
        """The version ID that ``TableStore.versions_of`` reports once this draft is published."""
        return _version_from_path(self.path)

    @cached_property
    def rows(self) -> DataFrame:
        """The draft's rows, read back from storage."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )


class TableStore:
    """Manage the tables under a root directory. ``prefix`` isolates the namespaces of different stores."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = resolve_uri(spark, root)
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the shared checkpoint directory, scoped to the application's lifetime."""
        return cls(
            spark, scratch_path(spark, "store"), prefix=f"scratch_{unique_suffix()}_"
        )

    def name_of(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"{self.prefix}{table.layer}.{table.name}"

    def folder_of(self, table: Table) -> str:
        """Return the base directory for all of the table's files."""
        return f"{self.root}/{table.layer}/{table.name}"

    def create_layers(self, *layers: str) -> None:
        """Create the namespaces that do not exist yet."""
        for layer in layers:
            location = _quote_literal(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
            )

    def exists(self, table: Table) -> bool:
        """Return whether the table has been published."""
        return self.spark.catalog.tableExists(self.name_of(table))

    def read(self, table: Table) -> DataFrame:
        """Read the published rows. Raises an error if the table has not been published."""
        return self.spark.table(self.name_of(table))

    def run_of(self, table: Table) -> str | None:
        """Return the ID of the run that last replaced the table, if any."""
        segments = self._segments(table)
        return (
            self._describe(segments[0])["table_properties"][_RUN_PROPERTY]
            if segments
            else None
        )

    def versions_of(self, *tables: Table) -> list[str]:
        """Return the version IDs of all drafts that make up the published tables. They change on every publish."""
        return [
            _version_from_path(self._describe(segment)["location"])
            for table in tables
            for segment in self._segments(table)
        ]

    def follows(self, table: Table, *sources: Table) -> bool:
        """Return whether the table was built from the current versions of ``sources`` and is unmodified since."""
        recorded_sources = [
            self._describe(name)["table_properties"].get(_SOURCES_PROPERTY)
            for name in self._segments(table)
        ]
        return recorded_sources == [json.dumps(sorted(self.versions_of(*sources)))]

    def write_draft(
        self,
        table: Table,
        df: DataFrame,
        clustered: bool = False,
        sources: Sequence[str] = (),
    ) -> Draft:
        """Write an unpublished draft that can be audited before it becomes visible to readers.

        Set ``clustered`` to skip rebalancing when tasks are already evenly sized and hold few partition values each.
        """
        path = self._new_folder(table)
        if table.partition_by and not clustered:
            # Rebalancing keeps the file count per partition low while still splitting large partitions across tasks.
            df = df.hint("rebalance", table.partition_by)
        df.write.parquet(path, partitionBy=table.partition_by, compression=_COMPRESSION)
        return Draft(self.spark, table, path, df.schema.toNullable(), tuple(sources))

    def publish(self, *drafts: Draft, run_id: str | None = None) -> None:
        """Replace each table's contents with its draft, in the given order, using only catalog operations."""
        run_id = run_id or unique_suffix()
        prepared = [
            (draft, self._segments(draft.table), self._register(draft, run_id))
            for draft in drafts
        ]
        for draft, old_segments, segment in prepared:
            self._define(
                draft.table,
                f"SELECT {', '.join(draft.schema.names)} FROM {segment}",
                replace=bool(old_segments),
            )
        self._unregister(
            [segment for _, old_segments, _ in prepared for segment in old_segments]
        )

    def publish_changes(
        self,
        draft: Draft,
        key: Sequence[str] = (),
        max_changes: int = MAX_CHANGE_SEGMENTS,
    ) -> None:
        """Atomically append or upsert a draft's rows without rewriting the table, creating the table if needed.

        With a ``key``, the rows replace all existing rows that have the same key. Key columns must be non-null and
        the same on every call for a table. Change segments are compacted into one when their count exceeds
        ``max_changes``, which keeps reads cheap.
        """
        table = draft.table
        column_names = draft.schema.names
        if not self.exists(table):
            self.publish(draft)
            return
        base_segment, *change_segments = [
            *self._segments(table),
            self._register(draft, unique_suffix()),
        ]
        segments_to_compact = (
            change_segments if len(change_segments) > max_changes else []
        )
        if segments_to_compact:
            compacted = self.write_draft(
                table,
                self.spark.sql(_latest_rows_query(change_segments, column_names, key)),
            )
            change_segments = [self._register(compacted, unique_suffix())]
        base_query = f"SELECT {', '.join(column_names)} FROM {base_segment}"
        if key:
            base_query += f" ANTI JOIN ({_latest_rows_query(change_segments, key, key=())}) USING ({', '.join(key)})"
        self._define(
            table,
            f"{base_query} UNION ALL {_latest_rows_query(change_segments, column_names, key)}",
            replace=True,
        )
        self._unregister(segments_to_compact)

    def replace(
        self, table: Table, df: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Replace a table's contents and return the stored rows."""
        draft = self.write_draft(table, df)
        self.publish(draft, run_id=run_id)
        return draft.rows

    def append(self, table: Table, df: DataFrame) -> None:
        """Atomically append rows, matching columns by name. Creates the table if it does not exist."""
        aligned_df = df.to(self.read(table).schema) if self.exists(table) else df
        self.publish_changes(self.write_draft(table, aligned_df))

    def put_partition(self, table: Table, partition_value: int, df: DataFrame) -> None:
        """Atomically add or overwrite one integer partition in a single catalog operation.

        ``df`` must omit the partition column. Columns are matched by name, and the table is created if needed.
        """
        path = self._new_folder(table)
        df.write.parquet(path)
        if not self.exists(table):
            schema = StructType(
                [*df.schema, StructField(table.partition_by, LongType())]
            ).toNullable()
            self.publish(
                Draft(
                    self.spark,
                    table,
                    ensure_directory(self.spark, self._new_folder(table)),
                    schema,
                )
            )
        (segment,), partition_spec = self._segments(table), _partition_clause(
            table, str(partition_value)
        )
        if self.spark.sql(f"SHOW PARTITIONS {segment} {partition_spec}").collect():
            self.spark.sql(
                f"ALTER TABLE {segment} {partition_spec} SET LOCATION {_quote_literal(path)}"
            )
        else:
            self.spark.sql(
                f"ALTER TABLE {segment} ADD {partition_spec} LOCATION {_quote_literal(path)}"
            )
        self.spark.catalog.refreshTable(segment)

    def partitions(self, table: Table) -> list[str]:
        """Return the table's partition values as strings, or an empty list if the table does not exist."""
        partitions_per_segment = (
            self.spark.sql(f"SHOW PARTITIONS {segment}").collect()
            for segment in self._segments(table)
        )
        return [
            row.partition.partition("=")[2]
            for rows in partitions_per_segment
            for row in rows
        ]

    def forget_partitions(self, table: Table, values: Sequence[str]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        if values:
            (segment,) = self._segments(table)
            self.spark.sql(
                f"ALTER TABLE {segment} DROP {', '.join(_partition_clause(table, value) for value in values)}"
            )

    def unused_folders(self, table: Table) -> list[str]:
        """List the directories of old versions and abandoned drafts. A running job's draft is listed too."""
        locations = [
            self._describe(segment)["location"] for segment in self._segments(table)
        ]
        in_use = {
            part
            for path in [*locations, *self.read(table).inputFiles()]
            for part in path.split("/")
        }
        table_dir = self.folder_of(table)
        versions = [
            name
            for name in list_subdirectories(self.spark, table_dir)
            if not name.startswith("_")
        ]
        return [
            f"{table_dir}/{version}" for version in versions if version not in in_use
        ]

    def _new_folder(self, table: Table) -> str:
        return f"{self.folder_of(table)}/{unique_suffix()}"

    def _describe(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )

    def _segments(self, table: Table) -> list[str]:
        """Return the external tables backing the published view, oldest first."""
        if not self.exists(table):
            return []
        name = self.name_of(table)
        segments = re.findall(
            rf"{re.escape(name)}__\w+", self._describe(name).get("view_text", "")
        )
        if not segments:
            raise ValueError(
                f"{name} was not published by a store; changing it could delete its files."
            )
        return list(dict.fromkeys(segments))

    def _register(self, draft: Draft, run_id: str) -> str:
        table = draft.table
        segment = f"{self.name_of(draft.table)}__{unique_suffix()}"
        self.create_layers(table.layer)
        partitioned_by = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        properties = {
            _RUN_PROPERTY: run_id,
            _SOURCES_PROPERTY: json.dumps(sorted(draft.sources)),
        }
        properties_sql = ", ".join(
            f"{_quote_literal(name)} = {_quote_literal(value)}"
            for name, value in properties.items()
        )
        self.spark.sql(
            f"""CREATE TABLE {segment} ({draft.schema.toDDL()}) USING parquet {partitioned_by}
                LOCATION {_quote_literal(draft.path)} TBLPROPERTIES ({properties_sql})"""
        )
        if table.partition_by:
            self.spark.sql(f"ALTER TABLE {segment} RECOVER PARTITIONS")
        return segment

    def _define(self, table: Table, query: str, replace: bool) -> None:
        # Avoid CREATE OR REPLACE, which would drop the view first.
        self.spark.sql(
            f"{'ALTER' if replace else 'CREATE'} VIEW {self.name_of(table)} AS {query}"
        )

    def _unregister(self, segments: Sequence[str]) -> None:
        """Drop segments from the catalog. They are external tables, so their files are not deleted."""
        for segment in segments:
            self.spark.sql(f"DROP TABLE {segment}")


def _latest_rows_query(
    segments: Sequence[str], column_names: Sequence[str], key: Sequence[str]
) -> str:
    """Build a query that unions the segments. With a key, keep only each key's rows from its latest segment."""
    select_list = ", ".join(column_names)
    if not key:
        return " UNION ALL ".join(
            f"SELECT {select_list} FROM {segment}" for segment in segments
        )
    union_query = " UNION ALL ".join(
        f"SELECT {select_list}, {n} AS _change FROM {name}"
        for n, name in enumerate(segments)
    )
    ranked_query = f"SELECT *, rank() OVER (PARTITION BY {', '.join(key)} ORDER BY _change DESC) AS _age FROM ({union_query})"
    return f"SELECT {select_list} FROM ({ranked_query}) WHERE _age = 1"


def _version_from_path(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def _partition_clause(table: Table, value: str) -> str:
    return f"PARTITION ({table.partition_by} = {_quote_literal(value)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
