"""Streaming tables of listings and their activity, built from the listing feed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from rentloom.functions.dates import from_microseconds, to_microseconds
from rentloom.market.feed import with_listing_details
from rentloom.operators.scratch import cached
from rentloom.sources.keyed_table import KeyedTable
from rentloom.sources.store import Table, TableStore
from rentloom.streaming.live import LiveTable

QUIET_DAYS = 30


def clean_messages(feed: DataFrame) -> DataFrame:
    """Drop messages with a null ``listing_id`` or ``modified_date`` and add the cleaned listing details."""
    return with_listing_details(
        feed.where("listing_id IS NOT NULL AND modified_date IS NOT NULL")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id`` across all micro-batches.

    Streaming deduplication shuffles every row, so duplicates are first dropped within each Arrow batch.
    This prevents a burst of redeliveries from skewing a single task.
    """

    def deduplicate_chunks(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            yield chunk.take(np.unique(chunk["message_id"], return_index=True)[1])

    return messages.mapInArrow(deduplicate_chunks, messages.schema).dropDuplicates(
        ["message_id"]
    )


class CurrentListings(LiveTable):
    """The most recently modified message per listing. Messages without a listing ID go to ``quarantine``."""

    source = "listing_feed"
    table = Table("live", "current_listings")
    key = ("listing_id",)

    def __init__(self, store: TableStore) -> None:
        super().__init__(store)
        self.quarantine = KeyedTable(
            store, Table("audit", "messages_without_listing"), ["message_id"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        detail_columns = (
            "name",
            "images_count",
            "verified",
            "rent",
            "bedrooms",
            "postal_fsa",
        )
        row = F.struct("listing_id", "message_id", "modified_date", *detail_columns)
        # Group messages without a listing ID by message ID, so only their duplicates are collapsed.
        fallback_key = F.when(F.isnull("listing_id"), F.col("message_id")).alias(
            "own_message"
        )
        latest = F.max_by(row, F.struct("modified_date", "message_id"))
        return (
            with_listing_details(stream)
            .groupBy("listing_id", fallback_key)
            .agg(latest.alias("newest"))
            .select("newest.*")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.rows.merge(batch.where("listing_id IS NOT NULL"), batch_id)
            self.quarantine.merge(batch.where("listing_id IS NULL"), batch_id)


class WeeklyRents(LiveTable):
    """Message counts and asking rent statistics per postal area, in seven-day sliding windows starting each midnight."""

    source = "listing_feed"
    table = Table("live", "weekly_rents")
    key = ("window_start", "postal_fsa")

    def changes(self, stream: DataFrame) -> DataFrame:
        metrics = {
            "message_count": F.count("*"),
            "priced_count": F.count("rent"),
            "avg_rent": F.avg("rent"),
            "min_rent": F.min("rent"),
            "max_rent": F.max("rent"),
        }
        return (
            deduplicate_messages(
                clean_messages(stream).select(
                    "message_id", "modified_date", "postal_fsa", "rent"
                )
            )
            .groupBy(F.window("modified_date", "7 days", "1 day"), "postal_fsa")
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "postal_fsa",
                *metrics,
            )
        )


class ActivityPeriods(LiveTable):
    """Each listing's edits, sessionized into periods that end after more than ``QUIET_DAYS`` of inactivity.

    Spark's session windows need a watermark to emit output. Instead, the state store keeps each listing's periods
    (about twelve per year at most), so an arbitrarily late message can extend a period or merge two. Messages are
    pre-aggregated into short periods before the shuffle by listing, so a hot key does not overload a task.
    """

    source = "listing_feed"
    table = Table("live", "activity_periods")
    key = ("listing_id",)

    def changes(self, stream: DataFrame) -> DataFrame:
        max_gap_micros = QUIET_DAYS * 24 * 3600 * 1_000_000
        period_columns = ("first", "last", "messages")

        def pre_aggregate(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for chunk in chunks:
                # Buckets are as wide as the maximum gap, so messages in one bucket always belong to the same period.
                event_times = chunk.groupby(
                    [
                        "listing_id",
                        (chunk["moment"] // max_gap_micros).rename("stretch"),
                    ]
                )["moment"]
                yield event_times.agg(
                    first="min", last="max", messages="size"
                ).reset_index("listing_id")

        def merge_periods(
            key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            unmerged_periods = (
                np.frombuffer(state.get[0], "<i8").reshape(-1, 3).tolist()
                if state.exists
                else []
            )
            for chunk in chunks:
                unmerged_periods += map(
                    list, zip(*(chunk[name].tolist() for name in period_columns))
                )
            periods = []
            for start, end, message_count in sorted(unmerged_periods):
                if periods and start <= periods[-1][1] + max_gap_micros:
                    periods[-1] = (
                        periods[-1][0],
                        max(periods[-1][1], end),
                        periods[-1][2] + message_count,
                    )
                else:
                    periods.append((start, end, message_count))
            state.update((np.array(periods, "<i8").tobytes(),))
            yield pd.DataFrame(
                [(*key, *period) for period in periods],
                columns=["listing_id", *period_columns],
            )

        event_time = to_microseconds("modified_date").alias("moment")
        schema = "listing_id string, first bigint, last bigint, messages bigint"
        return (
            deduplicate_messages(
                clean_messages(stream).select("message_id", "listing_id", event_time)
            )
            .mapInPandas(pre_aggregate, schema)
            .groupBy("listing_id")
            .applyInPandasWithState(
                merge_periods, schema, "periods binary", "update", "NoTimeout"
            )
            .select(
                "listing_id",
                from_microseconds("first").alias("first_modified"),
                from_microseconds("last").alias("last_modified"),
                F.col("messages").alias("message_count"),
            )
        )

    def read(self) -> DataFrame:
        """Return the periods, with ``is_quiet`` computed relative to the latest edit across all listings.

        The flag is derived at read time because a micro-batch can change it for listings that are not in that batch.
        """
        periods = self.rows.read()
        max_modified = periods.agg(F.max("last_modified")).scalar()
        return periods.withColumn(
            "is_quiet",
            F.expr(f"last_modified + INTERVAL {QUIET_DAYS} DAYS") < max_modified,
        )
