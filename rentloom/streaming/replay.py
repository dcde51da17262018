"""Load streaming tables from a landing directory (the inbox) and backfill them from historical data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.folders import ensure_directory, move_directory, list_subdirectories
from rentloom.functions.dates import to_hour_index
from rentloom.operators.scratch import unique_suffix
from rentloom.schemas import INPUT_SCHEMAS, as_ddl
from rentloom.sources.inputs import read_input
from rentloom.streaming.live import LiveTable

# The arrival timestamp column of each input table.
ARRIVAL_TIMES = {
    "raw_listings": "loaded_at",
    "listing_pages": "fetched_at",
    "listing_feed": "received_at",
}
MAX_BATCH_BYTES = 64 * 2**30
ROWS_PER_STATE_PARTITION = 50_000_000


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the input table's declared schema."""
    reader = spark.readStream.schema(as_ddl(INPUT_SCHEMAS[table_name])).option(
        "recursiveFileLookup", True
    )
    # By default, Spark skips files with a timestamp more than a week older than that of the newest file.
    return reader.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    ).parquet(inbox_path)


def get_inbox_path(live_table: LiveTable) -> str:
    """Return the landing directory that a streaming table reads from."""
    return f"{live_table.store.root}/inboxes/{live_table.table.name}"


def process_deliveries(
    live_table: LiveTable,
    deliveries: Iterable[DataFrame],
    state_partitions: int | None = None,
) -> DataFrame:
    """Write each delivery to the table's inbox and run the stream until it catches up, then return the table.

    The stream stops after every delivery and restarts from its checkpoint, as a scheduled job would.
    """
    for delivery in deliveries:
        delivery.write.mode("append").parquet(get_inbox_path(live_table))
        live_table.start(
            _read_inbox_stream(live_table), state_partitions=state_partitions
        ).awaitTermination()
    return live_table.read()


def backfill(
    live_table: LiveTable, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Backfill a new streaming table by replaying the full history of its source in arrival order.

    A single write partitions the history into deliveries, whose directories are then moved into the inbox one at a
    time. The stream is stopped and restarted from its checkpoint before the last delivery.
    """
    spark = live_table.store.spark
    if live_table.store.exists(live_table.table):
        raise ValueError(
            f"{live_table.store.name_of(live_table.table)} exists already; a second backfill would count rows twice."
        )
    history = read_input(spark, data_dir, live_table.source)
    arrival_hour = to_hour_index(ARRIVAL_TIMES[live_table.source])
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    row_count, cutoff_hours = history.select(
        F.count("*"), F.percentile_approx(arrival_hour, quantiles)
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_STATE_PARTITION
    )
    if not row_count:
        return process_deliveries(live_table, [history], num_partitions)

    # Rows with a null arrival time are assigned to the first delivery.
    delivery_index = sum(
        (
            F.when(arrival_hour > cutoff, 1).otherwise(0)
            for cutoff in (cutoff_hours or [])[:-1]
        ),
        F.lit(0),
    )
    inbox_path = ensure_directory(spark, get_inbox_path(live_table))
    staging_path = f"{inbox_path}-{unique_suffix()}"
    history.withColumn("delivery", delivery_index).write.parquet(
        staging_path, partitionBy="delivery"
    )
    *earlier_ids, last_id = sorted(
        int(name.partition("=")[2]) for name in list_subdirectories(spark, staging_path)
    )

    def move_to_inbox(delivery_id: int) -> None:
        move_directory(
            spark,
            f"{staging_path}/delivery={delivery_id}",
            f"{inbox_path}/history-{delivery_id}",
        )

    query = live_table.start(
        _read_inbox_stream(live_table),
        every="0 seconds",
        state_partitions=num_partitions,
    )
    try:
        for delivery_id in earlier_ids:
            move_to_inbox(delivery_id)
            query.processAllAvailable()
    finally:
        query.stop()
    move_to_inbox(last_id)
    live_table.start(
        _read_inbox_stream(live_table), state_partitions=num_partitions
    ).awaitTermination()
    return live_table.read()


def _read_inbox_stream(live_table: LiveTable) -> DataFrame:
    return read_inbox(
        live_table.store.spark, get_inbox_path(live_table), live_table.source
    )
