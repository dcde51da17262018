"""Test live tables with late, duplicate and out-of-order data, restarting the query after each micro-batch."""

from __future__ import annotations

import gc
import random
import zlib
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import GroupedData

from rentloom.market.data import MarketData
from rentloom.models.stored import train_and_publish_rent_model
from rentloom.session import session_settings
from rentloom.streaming.alerts import BargainAlerts, RentDropAlerts
from rentloom.streaming.listings import ActivityPeriods, CurrentListings, WeeklyRents
from rentloom.streaming.loads import CrawledListings, RentSummary
from rentloom.streaming.replay import backfill, process_deliveries
from rentloom.streaming.scores import FairRentScores
from tests.builders import (
    make_response_body,
    make_input_df,
    make_listing,
    make_feed_message,
    make_listing_node,
    page,
    make_df,
)
from tests.comparing import assert_same_rows

START = datetime(2024, 3, 1)


def days_after_start(days: float) -> datetime:
    return START + timedelta(days=days)


def run_micro_batches(live_table, *batches):
    return process_deliveries(
        live_table,
        [
            make_input_df(live_table.store.spark, live_table.source, rows)
            for rows in batches
        ],
    )


def crash_before_checkpoint_commit(live_table, rows, monkeypatch):
    """Run a micro-batch that fails after writing its output but before committing the checkpoint."""

    def apply_and_crash(batch_df, batch_id):
        type(live_table).apply(live_table, batch_df, batch_id)
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_table, "apply", apply_and_crash)
        run_micro_batches(live_table, rows)


def test_deduplication_prefers_earlier_page_even_if_it_arrives_last(store):
    live_table = CrawledListings(store)
    second_page = page(
        1,
        2,
        make_response_body(
            [make_listing_node("a", 200), None, make_listing_node("b", 300)]
        ),
    )
    malformed_page = page(1, 3, "oops")
    result_df = run_micro_batches(
        live_table,
        [second_page, malformed_page],
        [
            page(
                1,
                1,
                make_response_body(
                    [
                        make_listing_node("c"),
                        make_listing_node("a", 100),
                        make_listing_node("a", 150),
                    ]
                ),
            ),
            second_page,
            malformed_page,
        ],
    )
    expected = [("a", 1, 1, 100.0), ("b", 2, 2, 300.0), ("c", 1, 0, 1000.0)]
    assert_same_rows(
        result_df.select("listing_id", "page_no", "edge_no", "rent_min"), expected
    )
    assert_same_rows(
        live_table.quarantine.read().select("page_no", "edge_no", "reason"),
        [(2, 1, "no_id"), (3, None, "bad_page")],
    )


def test_summary_counts_duplicate_rows_but_not_replayed_batches(
    store, tiny_dir, monkeypatch
):
    live_table = RentSummary(store)
    row = make_listing("a", loaded_at=days_after_start(0))
    crash_before_checkpoint_commit(
        live_table,
        [
            row,
            make_listing("b", loaded_at=days_after_start(40)),
            make_listing("c", loaded_at=None),
        ],
        monkeypatch,
    )
    result_df = run_micro_batches(
        live_table, [row, make_listing("d", rent=4000, loaded_at=days_after_start(0))]
    )
    assert_same_rows(
        result_df.select("full_date", "listing_count", "avg_rent"),
        [
            (days_after_start(0).date(), 3, 2000.0),
            (days_after_start(40).date(), 1, 1000.0),
        ],
    )
    with pytest.raises(ValueError, match="exists already"):
        backfill(live_table, tiny_dir)


def test_older_message_never_overwrites_newer_message(store):
    live_table = CurrentListings(store)
    null_id_message = make_feed_message(9, None, days_after_start(1))
    result_df = run_micro_batches(
        live_table,
        [
            make_feed_message(2, "a", days_after_start(5), name="kept"),
            make_feed_message(3, "b", days_after_start(5), name="replaced"),
            make_feed_message(4, "c", None),
            null_id_message,
        ],
        [
            make_feed_message(5, "a", days_after_start(1)),
            make_feed_message(6, "a", None),
            make_feed_message(7, "b", days_after_start(5), rent=None),
            null_id_message,
        ],
    )
    expected = [("a", 2, "kept", 1000.0), ("b", 7, None, None), ("c", 4, None, 1000.0)]
    assert_same_rows(
        result_df.select("listing_id", "message_id", "name", "rent"), expected
    )
    assert_same_rows(live_table.quarantine.read().select("message_id"), [(9,)])


def test_late_messages_insert_update_and_retract_alerts(store, monkeypatch):
    live_table = RentDropAlerts(store)
    rents_by_listing = {
        "withdrawn": (1000, 940),
        "corrected": (1000, 800),
        "added": (1000, 1000),
        "kept": (1000, 950),
    }
    first_batch = [
        make_feed_message(
            10 * listing_index + rent_index,
            listing_id,
            days_after_start(20 * rent_index),
            rents[rent_index],
        )
        for listing_index, (listing_id, rents) in enumerate(rents_by_listing.items())
        for rent_index in (0, 1)
    ]
    late_batch = [
        make_feed_message(100, "withdrawn", days_after_start(9), 970),
        make_feed_message(101, "corrected", days_after_start(9), 900),
        make_feed_message(102, "added", days_after_start(9), 2000),
    ]
    run_micro_batches(live_table, first_batch)
    crash_before_checkpoint_commit(live_table, late_batch, monkeypatch)
    result_df = run_micro_batches(
        live_table,
        [
            *first_batch[1::2],
            make_feed_message(103, "kept", days_after_start(9), rent=None),
        ],
    )
    expected = [
        (101, 1000.0, 900.0),
        (11, 900.0, 800.0),
        (21, 2000.0, 1000.0),
        (31, 1000.0, 950.0),
    ]
    assert_same_rows(result_df.select("message_id", "old_rent", "new_rent"), expected)


def test_alert_is_retracted_when_duplicate_and_late_message_share_a_batch(store):
    initial_message = make_feed_message(1, "a", days_after_start(0), 1000)
    rent_drop_message = make_feed_message(2, "a", days_after_start(2), 940)
    assert run_micro_batches(
        RentDropAlerts(store),
        [initial_message, rent_drop_message],
        [rent_drop_message, make_feed_message(3, "a", days_after_start(1), 970)],
    ).isEmpty()


def test_groups_without_alerts_do_not_accumulate_dataframes_in_python_worker(
    spark, store, monkeypatch
):
    original_apply = GroupedData.applyInPandasWithState

    def apply_with_memory_check(grouped_data, state_func, *args):
        def checked_state_func(key, pdf_iter, state):
            if zlib.crc32(repr(key).encode()) % 50 == 0:
                gc.collect()
                dataframe_count = sum(
                    type(obj) is pd.DataFrame for obj in gc.get_objects()
                )
                if dataframe_count > 200:
                    raise MemoryError(f"the worker holds {dataframe_count} frames")
            yield from state_func(key, pdf_iter, state)

        return original_apply(grouped_data, checked_state_func, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", apply_with_memory_check)
    messages = [
        *(
            make_feed_message(message_id, f"l{message_id}", days_after_start(0))
            for message_id in range(300)
        ),
        make_feed_message(300, "l7", days_after_start(1), 900),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        result_df = process_deliveries(
            RentDropAlerts(store),
            [make_input_df(spark, "listing_feed", messages)],
            state_partitions=1,
        )
    assert_same_rows(
        result_df.select("message_id", "old_rent", "new_rent"), [(300, 1000.0, 900.0)]
    )


def test_listings_in_same_shard_are_isolated_and_shard_count_cannot_change(store):
    first_batch = [
        make_feed_message(1, "a", days_after_start(0), 1000),
        make_feed_message(2, "b", days_after_start(0.5), 500),
        make_feed_message(3, "a", days_after_start(2), 940),
    ]
    result_df = run_micro_batches(
        RentDropAlerts(store, shards=1),
        first_batch,
        [
            make_feed_message(4, "a", days_after_start(1), 970),
            make_feed_message(5, "b", days_after_start(0.6), 400),
        ],
    )
    assert_same_rows(
        result_df.select("message_id", "old_rent", "new_rent"), [(5, 500.0, 400.0)]
    )
    with pytest.raises(StreamingQueryException, match="started with 1 shards"):
        run_micro_batches(
            RentDropAlerts(store, shards=2),
            [
                make_feed_message(message_id, f"l{message_id}", days_after_start(3))
                for message_id in range(10, 30)
            ],
        )


def test_bargain_alerts_use_previous_month_median_and_are_deduplicated(spark, store):
    percentiles_df = make_df(
        spark,
        "month_start date, postal_fsa string, bedrooms int, listing_count bigint, p50 double",
        [(date(2024, 2, 1), "M5V", 1, 3, 1000), (date(2024, 3, 1), "M5V", 1, 2, 9000)],
    )
    bargain_message = make_feed_message(1, "a", days_after_start(3), 800)
    result_df = run_micro_batches(
        BargainAlerts(store, percentiles_df),
        [
            bargain_message,
            make_feed_message(2, "a", days_after_start(4), 801),
            make_feed_message(3, "a", days_after_start(40), 100),
        ],
        [bargain_message, make_feed_message(4, "a", days_after_start(1), 500)],
    )
    assert_same_rows(result_df.select("message_id", "discount"), [(1, 0.2), (4, 0.5)])


def test_message_is_counted_once_in_each_of_seven_sliding_windows(store):
    # The windows span a daylight saving time transition in the session time zone.
    midnight_message = make_feed_message(1, "a", days_after_start(10), 1000)
    result_df = run_micro_batches(
        WeeklyRents(store),
        [midnight_message],
        [
            midnight_message,
            make_feed_message(2, "b", days_after_start(9.999), rent=None),
        ],
    )
    expected = [
        (days_after_start(3), days_after_start(10), 1, 0),
        *(
            (days_after_start(start_day), days_after_start(start_day + 7), 2, 1)
            for start_day in range(4, 10)
        ),
        (days_after_start(10), days_after_start(17), 1, 1),
    ]
    assert_same_rows(
        result_df.select("window_start", "window_end", "message_count", "priced_count"),
        expected,
    )


def test_late_message_merges_two_activity_periods(store, monkeypatch):
    live_table = ActivityPeriods(store)
    just_past_gap = days_after_start(30) + timedelta(microseconds=1)
    first_batch = [
        make_feed_message(1, "a", days_after_start(0)),
        make_feed_message(2, "a", days_after_start(60)),
        make_feed_message(3, "b", days_after_start(0)),
        make_feed_message(4, "b", just_past_gap),
    ]
    assert run_micro_batches(live_table, first_batch).count() == 4
    crash_before_checkpoint_commit(
        live_table,
        [
            make_feed_message(5, "a", days_after_start(30)),
            make_feed_message(6, "a", days_after_start(30)),
        ],
        monkeypatch,
    )
    expected = [
        ("a", days_after_start(0), days_after_start(60), 4, False),
        ("b", days_after_start(0), days_after_start(0), 1, True),
        ("b", just_past_gap, just_past_gap, 1, False),
    ]
    assert_same_rows(run_micro_batches(live_table, first_batch), expected)


def test_hot_listing_alerts_within_and_across_days_are_independent_of_arrival_order(
    store,
):
    rng = random.Random(6)
    updates = sorted(
        (
            days_after_start(rng.randrange(12) / 3),
            2**60 + index,
            rng.randrange(900, 1100),
        )
        for index in range(90)
    )
    consecutive_pairs = zip(updates, updates[1:])
    expected = [
        (message_id, event_time, old_rent, new_rent)
        for (_, _, old_rent), (event_time, message_id, new_rent) in consecutive_pairs
        if 20 * new_rent <= 19 * old_rent
    ]
    messages = [
        make_feed_message(message_id, "busy", event_time, rent)
        for event_time, message_id, rent in rng.sample(updates, len(updates))
    ]
    result_df = run_micro_batches(
        RentDropAlerts(store), messages[:10], messages[5:40], messages[30:]
    )
    assert_same_rows(
        result_df.select("message_id", "modified_date", "old_rent", "new_rent"),
        expected,
    )


def test_backfill_of_empty_source_returns_empty_table(spark, store, tmp_path):
    make_input_df(spark, "listing_feed", []).write.parquet(
        f"{tmp_path}/listing_feed.parquet"
    )
    assert backfill(ActivityPeriods(store), str(tmp_path)).isEmpty()


def test_scoring_requires_only_stored_model_and_returns_null_without_training_rows(
    spark, store, tiny_dir
):
    market_data = MarketData(spark, tiny_dir)
    train_and_publish_rent_model(market_data.latest.limit(0), market_data.areas, store)
    sparse_message = make_feed_message(
        2, "a", None, rent=None, address=None, beds_range=None, property_type="igloo"
    )
    assert_same_rows(
        run_micro_batches(
            FairRentScores(store), [make_feed_message(1, "a", days_after_start(0))]
        ),
        [(1, "a", 1000.0, None, None)],
    )
    train_and_publish_rent_model(market_data.latest, market_data.areas, store)
    result_df = run_micro_batches(
        FairRentScores(store),
        [
            sparse_message,
            sparse_message,
            make_feed_message(1, "a", days_after_start(0)),
            make_feed_message(3, None, days_after_start(0)),
        ],
    )
    assert_same_rows(
        result_df.selectExpr("message_id", "fair_rent > 0", "value_ratio"),
        [(1, None, None), (2, True, None)],
    )
