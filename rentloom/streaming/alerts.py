"""Streaming rent drop and bargain alerts on the listing feed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from rentloom.functions.dates import (
    to_day_index,
    from_microseconds,
    month_start,
    to_microseconds,
)
from rentloom.market.benchmarks import MIN_PEERS
from rentloom.operators.selection import first_per_key
from rentloom.sources.keyed_table import TOMBSTONE_COLUMN
from rentloom.sources.store import Table, TableStore
from rentloom.streaming.listings import clean_messages, deduplicate_messages
from rentloom.streaming.live import AppendOnlyTable, LiveTable

HISTORY_SHARDS = 4096
_BYTES_PER_PLACEHOLDER = 2048


class RentDropAlerts(LiveTable):
    """Alerts for messages that lower a listing's rent by at least 5% from its previous priced message.

    A late message changes the predecessor of the next message, so the state store keeps all priced messages in
    event-time order. One history per listing and day evaluates every message except the day's first. An additional
    cross-day history per listing evaluates those, using the first and last message of each day. Even for a hot key,
    a history therefore holds at most one day's messages or two messages per day.

    The memory and time overhead of a state entry in a Python worker far exceeds that of one history. Histories
    are therefore hashed into shards with one state entry each, and a micro-batch loads only the shards it touches.
    """

    source = "listing_feed"
    table = Table("live", "rent_drop_alerts")
    key = ("message_id",)

    def __init__(self, store: TableStore, shards: int = HISTORY_SHARDS) -> None:
        """``shards`` is fixed on first start. More shards make small batches cheaper and large ones more expensive."""
        super().__init__(store)
        self.shards = shards

    def changes(self, stream: DataFrame) -> DataFrame:
        history_dtype = np.dtype(
            [("moment", "<i8"), ("message_id", "<i8"), ("day", "<i8"), ("rent", "<f8")]
        )
        alert_ddl = "listing_id string, message_id bigint, moment bigint, old_rent double, new_rent double"
        output_schema = StructType.fromDDL(f"{alert_ddl}, {TOMBSTONE_COLUMN} boolean")
        state_schema = "shards int, listing_ids array<string>, scopes array<int>, histories array<binary>"
        output_columns = output_schema.names
        cross_day_scope = np.iinfo(np.int32).min
        shards = self.shards

        def assign_scopes(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for chunk in chunks:
                messages = chunk.drop_duplicates("message_id").sort_values(
                    ["moment", "message_id"]
                )
                has_earlier, has_later = (
                    messages.duplicated(["listing_id", "day"], keep)
                    for keep in ("first", "last")
                )
                yield messages.assign(scope=messages["day"])
                yield messages[~(has_earlier & has_later)].assign(scope=cross_day_scope)

        def find_rent_drops(messages: list[tuple], scope: int) -> set[tuple]:
            return {
                (message_id, event_time, old_rent, rent)
                for (_, _, old_day, old_rent), (
                    event_time,
                    message_id,
                    day,
                    rent,
                ) in zip(messages, messages[1:])
                if 20 * rent <= 19 * old_rent
                and (scope != cross_day_scope or day != old_day)
            }

        def merge_history(
            history: list[tuple], new_messages: set[tuple], scope: int
        ) -> list[tuple]:
            messages = sorted(new_messages.union(history))
            if scope != cross_day_scope:
                return messages
            last_per_day, first_per_day = (
                {row[2]: row for row in rows}.values()
                for rows in (messages, reversed(messages))
            )
            return sorted({*first_per_day, *last_per_day})

        def update_shard(
            key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            initial_shards, listing_ids, scopes, serialized_histories = (
                state.get if state.exists else (shards, [], [], [])
            )
            if initial_shards != shards:
                raise ValueError(
                    f"The stream was started with {initial_shards} shards, not {shards}."
                )
            histories = dict(zip(zip(listing_ids, scopes), serialized_histories))
            incoming = defaultdict(set)
            output_rows = []
            for chunk in chunks:
                for row in zip(
                    *(
                        chunk[name].tolist()
                        for name in ("listing_id", "scope", *history_dtype.names)
                    )
                ):
                    incoming[row[:2]].add(row[2:])
            for (listing_id, scope), new_messages in incoming.items():
                history = np.frombuffer(
                    histories.get((listing_id, scope), b""), history_dtype
                ).tolist()
                messages = merge_history(history, new_messages, scope)
                histories[listing_id, scope] = np.array(
                    messages, history_dtype
                ).tobytes()
                old_alerts, new_alerts = find_rent_drops(
                    history, scope
                ), find_rent_drops(messages, scope)
                output_rows += [
                    (listing_id, *alert, alert in old_alerts)
                    for alert in old_alerts ^ new_alerts
                ]
            state.update(
                (shards, *map(list, zip(*histories)), list(histories.values()))
            )
            # A worker buffers updated state until it has a full Arrow batch of output. Alerts are rare, so pad the
            # output with placeholder rows in proportion to the state size to fill the batch and bound memory use.
            output_rows += [(None, 0, 0, 0.0, 0.0, False)] * (
                1 + sum(map(len, histories.values())) // _BYTES_PER_PLACEHOLDER
            )
            yield pd.DataFrame(output_rows, columns=output_columns)

        priced = (
            clean_messages(stream)
            .where("rent IS NOT NULL")
            .select(
                *("listing_id", "message_id", "rent"),
                to_microseconds("modified_date").alias("moment"),
                to_day_index("modified_date").alias("day"),
            )
        )
        scoped = priced.mapInPandas(
            assign_scopes, f"{priced.schema.toNullable().toDDL()}, scope int"
        )
        grouped = scoped.withColumn(
            "shard", F.pmod(F.xxhash64("listing_id", "scope"), shards)
        ).groupBy("shard")
        alert_changes = grouped.applyInPandasWithState(
            update_shard, output_schema, state_schema, "update", "NoTimeout"
        )
        return alert_changes.where("listing_id IS NOT NULL")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A corrected alert arrives as a tombstone plus a new alert, and the new alert takes precedence.
        alert_changes = first_per_key(batch, ["message_id"], [TOMBSTONE_COLUMN]).select(
            *(
                "message_id",
                "listing_id",
                from_microseconds("moment").alias("modified_date"),
                "old_rent",
                "new_rent",
            ),
            F.expr("1 - new_rent / old_rent").alias("drop_share"),
            TOMBSTONE_COLUMN,
        )
        self.rows.merge(alert_changes, batch_id)


class BargainAlerts(AppendOnlyTable):
    """Alerts for messages priced at least 20% below the previous month's median for their area and bedroom count."""

    source = "listing_feed"
    table = Table("live", "bargain_alerts")
    key = ("message_id",)

    def __init__(self, store: TableStore, percentiles: DataFrame) -> None:
        """``percentiles`` is the output of ``rent_percentiles``. Materialize it, since every micro-batch reads it."""
        super().__init__(store)
        self.benchmarks = percentiles.where(f"listing_count >= {MIN_PEERS}").selectExpr(
            "add_months(month_start, 1) AS month_start",
            "postal_fsa",
            "bedrooms",
            "p50 AS benchmark_rent",
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        alerts = (
            clean_messages(stream)
            .withColumn("month_start", month_start("modified_date"))
            .join(self.benchmarks, ["month_start", "postal_fsa", "bedrooms"])
            .where("5 * rent <= 4 * benchmark_rent")
            .select(
                "message_id",
                "listing_id",
                "modified_date",
                "postal_fsa",
                "bedrooms",
                "rent",
                "benchmark_rent",
            )
            .withColumn("discount", F.expr("1 - rent / benchmark_rent"))
        )
        # Deduplicate last so the state store holds only alerts rather than every message.
        return deduplicate_messages(alerts)
