"""Score incoming listing messages with a fair rent model published by another job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.properties import property_group
from rentloom.functions.ranges import clean_room_range, clean_size_range, unpack_pair
from rentloom.functions.text import normalize_category, normalize_postal_code
from rentloom.market.feed import with_listing_details
from rentloom.models.stored import StoredRentModel
from rentloom.sources.store import Table, TableStore
from rentloom.streaming.listings import deduplicate_messages
from rentloom.streaming.live import AppendOnlyTable


class FairRentScores(AppendOnlyTable):
    """The asking rent and the stored model's predicted fair rent for every message with a listing ID."""

    source = "listing_feed"
    table = Table("live", "fair_rent_scores")
    key = ("message_id",)

    def __init__(self, store: TableStore) -> None:
        super().__init__(store)
        self.model = StoredRentModel(store)

    def changes(self, stream: DataFrame) -> DataFrame:
        features = with_listing_details(stream.filter("listing_id IS NOT NULL")).select(
            *("message_id", "listing_id", "rent", "postal_fsa"),
            normalize_postal_code("address.postal_code").alias("postal_code"),
            property_group(normalize_category("property_type")).alias("property_group"),
            clean_room_range(*unpack_pair("beds_range")).midpoint.alias("beds_avg"),
            clean_room_range(*unpack_pair("baths_range")).midpoint.alias("bath_avg"),
            clean_size_range(*unpack_pair("size_range")).midpoint.alias("size_avg"),
            F.to_date("received_at").alias("last_seen"),
        )
        scored = self.model.with_fair_rent(deduplicate_messages(features))
        return scored.selectExpr(
            "message_id",
            "listing_id",
            "rent",
            "fair_rent",
            "rent / fair_rent AS value_ratio",
        )
