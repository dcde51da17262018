"""Tests for building resolution, relisting chains and hotspots, checked against brute-force pairwise linkage."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from math import floor

import numpy as np
import pandas as pd

from rentloom.geography import linkage
from rentloom.plans.dimensions import LOCATION_KEY
from rentloom.short_stays.jobs import short_stay_hotspots
from tests.brute_force import find_connected_components, group_nodes_by_label
from tests.builders import latest, make_listing, staged
from tests.comparing import assert_same_rows, get_reference_rows, rows_of


def pairwise_equality_matrix(*columns: pd.Series) -> np.ndarray:
    """Return a boolean matrix marking row pairs that are equal in all columns. Nulls never match."""
    codes = [pd.factorize(column)[0] for column in columns]
    return np.all([(code[:, None] == code) & (code >= 0) for code in codes], axis=0)


def test_zero_coordinates_and_incomplete_match_keys_do_not_link_buildings(spark):
    rows = [
        make_listing("a", street="1 Elm", longitude=0, latitude=0),
        make_listing("b", street="2 Oak", longitude=0, latitude=0),
        make_listing("c", street="2 OAK", longitude=0, latitude=5),
        make_listing("d", street="3 Ash", postal_code="m5v", longitude=0, latitude=5),
        make_listing(
            "e", street="3 ash", postal_code="m5v", longitude=7, latitude=None
        ),
        make_listing("f", street=None, longitude=7, latitude=None),
    ]
    result_df = linkage.resolve_buildings(staged(spark, rows)).select(
        "street", "min_listing_id"
    )
    assert_same_rows(
        result_df,
        [
            ("1 Elm", "a"),
            ("2 Oak", "b"),
            ("2 OAK", "b"),
            ("3 Ash", "b"),
            ("3 ash", "e"),
            (None, "f"),
        ],
    )


def test_relistings_chain_within_four_weeks_of_latest_end_date(spark):
    observed_days = {"a": (0, 100), "b": (1, 2), "c": (128, 128), "d": (157, 160)}
    rows = [
        make_listing(listing_id, loaded_at=datetime(2024, 1, 1) + timedelta(days))
        for listing_id in observed_days
        for days in observed_days[listing_id]
    ]
    chains_df = linkage.chain_relistings(
        latest(
            spark, [*rows, make_listing("e", size=None), make_listing("f", size=None)]
        )
    )
    assert dict(rows_of(chains_df.select("listing_id", "chain_id"))) == {
        "a": "a",
        "b": "a",
        "c": "a",
        "d": "d",
        "e": "e",
        "f": "f",
    }


def test_hotspots_match_brute_force_on_sample_data(spark, sample_dir):
    stays = get_reference_rows(
        "short_stay_months", sample_dir, "month_start", "longitude", "latitude"
    )
    stays_per_cell = Counter(
        (month, floor(256 * x), floor(256 * y))
        for month, x, y in stays
        if x is not None
    )
    cells_per_month = Counter(month for month, _, _ in stays_per_cell)
    stays_per_month = Counter(month for month, _, _ in stays_per_cell.elements())
    dense_cells = {
        cell
        for cell, count in stays_per_cell.items()
        if count * cells_per_month[cell[0]] >= 2 * stays_per_month[cell[0]]
    }
    neighbour_pairs = [
        ((month, x, y), (month, x + dx, y + dy))
        for month, x, y in dense_cells
        for dx, dy in product((-1, 0, 1), repeat=2)
    ]
    expected = [
        (
            *cell,
            stays_per_cell[cell],
            *min(component)[1:],
            len(component),
            sum(stays_per_cell[member] for member in component),
        )
        for component in find_connected_components(
            dense_cells, (pair for pair in neighbour_pairs if pair[1] in dense_cells)
        )
        for cell in component
    ]
    assert_same_rows(short_stay_hotspots(spark, sample_dir), expected)
