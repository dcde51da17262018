"""SCD Type 2 listing history: the versions and validity intervals that a full refresh discards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.ordered import (
    with_balanced_blocks,
    with_previous_row,
    with_running_sums,
)
from rentloom.operators.scratch import materialize
from rentloom.sources.store import Table

VERSION_HISTORY = Table("warehouse", "listing_version_history")

VERSIONED_COLUMNS = (
    "listing_name",
    "property_type",
    "rent_min_clean",
    "rent_max_clean",
    "verified",
)


def build_listing_versions(staged: DataFrame) -> DataFrame:
    """Return one row per run of consecutive loads in which a listing's ``VERSIONED_COLUMNS`` are unchanged.

    Rows are deduplicated map-side and the windows are partitioned by block, so no task processes an entire listing.
    """
    loads = staged.filter("loaded_at IS NOT NULL").select(
        "listing_id", "loaded_at", *VERSIONED_COLUMNS
    )
    loads = with_balanced_blocks(loads.distinct(), ["listing_id", "loaded_at"])
    block_asc = F.col("block")
    block_desc = -F.col("block")

    lagged = with_previous_row(
        loads, ["listing_id"], ["loaded_at"], VERSIONED_COLUMNS, block_asc
    )
    is_changed = ~F.struct(*VERSIONED_COLUMNS).eqNullSafe(F.col("previous"))
    flagged = lagged.withColumns(
        {"starts": is_changed.cast("int"), "loads": F.lit(1)}
    ).drop("previous")
    flagged = materialize(flagged, "versions")
    cumulative_counts = with_running_sums(
        flagged, ["listing_id"], "loaded_at", ["starts", "loads"], block_asc
    )

    # In descending order, the previous row is the next version, so the lag acts as a lead.
    version_starts = materialize(cumulative_counts.filter("starts = 1"), "versions")
    versions = with_previous_row(
        version_starts,
        ["listing_id"],
        [-F.col("running_loads")],
        ["loaded_at", "running_loads"],
        block_desc,
    )
    return versions.selectExpr(
        "listing_id",
        "CAST(running_starts AS int) AS version_no",
        *VERSIONED_COLUMNS,
        "loaded_at AS valid_from",
        "previous.loaded_at AS valid_to",
        "previous IS NULL AS is_current",
        "coalesce(previous.running_loads, total_loads + 1) - running_loads AS load_count",
    )
