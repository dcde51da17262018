"""Test the row-level cleaning, parsing and validation functions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentloom.functions import dates, geo, properties, ranges, rules, text
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of


def assert_expression_results(spark, data_type, expression, expected):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(rows_of(input_df.select("value", expression(F.col("value"))))) == expected
    )


def test_blank_to_null_trims_only_ascii_spaces(spark):
    cases = {" a b ": "a b", "  ": None, "": None, None: None, "\ta": "\ta", " ": " "}
    assert_expression_results(spark, "string", text.blank_to_null, cases)


def test_blank_postal_code_normalizes_to_empty_string(spark):
    assert_expression_results(
        spark,
        "string",
        text.normalize_postal_code,
        {" m5v  1a1": "M5V1A1", " ": "", None: None, "n/a": "N/A"},
    )


def test_postal_fsa_requires_three_characters(spark):
    assert_expression_results(
        spark,
        "string",
        text.postal_fsa,
        {"M5V1A1": "M5V", "M5V": "M5V", "M5": None, "": None, "🏠🏠": None},
    )


def test_parse_price_accepts_only_plain_positive_decimals(spark):
    valid_cases = {"$1,250.00": 1250.0, " $99 ": 99.0, "1 000.5": 1000.5}
    invalid_cases = dict.fromkeys(
        ["$0.00", "on request", "1e3", "-5", ".5", "5.", "5\n", "٣", "NaN", "", None]
    )
    assert_expression_results(
        spark, "string", text.parse_price, valid_cases | invalid_cases
    )


def test_distinct_terms_extracts_unique_alphabetic_tokens(spark):
    cases = {
        "Cozy 2BR, cozy & Rénové!": ["cozy", "rénové"],
        "近地铁 a-b": ["近地铁"],
        "12": [],
    }
    assert_expression_results(spark, "string", text.distinct_terms, cases)


def test_parse_wall_clock_drops_utc_offset_and_returns_null_for_invalid_input(spark):
    base_time = datetime(2024, 2, 29, 12, 30, 5)
    valid_cases = {
        "2024-02-29T12:30:05": base_time,
        "2024-02-29 12:30:05": base_time,
        "2024-02-29T12:30:05Z": base_time,
        "2024-02-29T12:30:05-05:00": base_time,
        "2024-02-29T12:30:05+0530": base_time,
        "2024-02-29T12:30:05+23:59": base_time,
        "2024-02-29T12:30:05.250731999": base_time.replace(microsecond=250731),
        "2024-02-29T12:30:05.250731+00:00": base_time.replace(microsecond=250731),
        "2024-02-29T12:30": base_time.replace(second=0),
        "2024-02-29T12": datetime(2024, 2, 29, 12),
        "2024-02-29T12Z": datetime(2024, 2, 29, 12),
        "2024-02-29T12-05": datetime(2024, 2, 29, 12),
        "2024-02-29T12:30:05,5": base_time.replace(microsecond=500_000),
        "2024-02-29T123005+0100": base_time,
        "2024-02-29": datetime(2024, 2, 29),
        # This local time does not exist in the test session's time zone (DST gap).
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid_inputs = [
        "",
        "n/a",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29Z",
        "2024-02-29T25:00:00",
        "2023-02-29T12:30:05",
        "0000-01-01T12:30:05",
        "2024-02-29T12:30:05+24:00",
        "2024-02-29T12:30:05\n",
        "2024-02-29T",
        "2024-02-29T12:",
        "2024-02-29T12:3005",
        "2024-02-29T12:30:05,",
        "x2024-02-29",
        " 2024-02-29",
        "2024-02-29\n",
    ]
    assert_expression_results(
        spark,
        "string",
        dates.parse_wall_clock,
        valid_cases | dict.fromkeys([*invalid_inputs, None]),
    )


def test_timestamps_round_trip_through_microseconds_including_dst_gap(spark):
    timestamps = [
        (datetime(2024, 3, 10, 2, 30, 0, 1),),
        (datetime(1, 1, 1),),
        (datetime(9999, 12, 31, 23, 59, 59),),
    ]
    micros_df = make_df(spark, "at timestamp_ntz", timestamps).select(
        dates.to_microseconds("at").alias("number")
    )
    assert_same_rows(micros_df.select(dates.from_microseconds("number")), timestamps)


def test_date_key_uses_calendar_year(spark):
    assert_expression_results(
        spark,
        "date",
        dates.date_key,
        {date(2024, 12, 30): 20241230, date(2027, 1, 1): 20270101},
    )


def test_only_null_property_type_maps_to_unknown_group(spark):
    cases = {
        "main_floor": "house",
        "shared_room": "room",
        "loft": "other",
        "unknown": "other",
        None: "unknown",
    }
    assert_expression_results(spark, "string", properties.property_group, cases)


def test_bedrooms_are_rounded_down_and_capped(spark):
    assert_expression_results(
        spark,
        "double",
        ranges.bedroom_class,
        {0.0: 0, 1.5: 1, 4.0: 4, 1e300: 4, -1.0: None, None: None},
    )


def test_clean_rent_range_handles_all_bound_combinations(spark):
    expected = {
        (2000, 3000): (2500, "range", False),
        (3000, 2000): (None, "unknown", True),
        (1, 1800): (1800, "upper_bound_only", False),
        (None, 1800): (1800, "upper_bound_only", False),
        (1700, 1): (1700, "lower_bound_only", False),
        (1700, None): (1700, "lower_bound_only", False),
        (-100, 0): (-50, "range", False),
        (1, 1): (None, "unknown", False),
        (None, None): (None, "unknown", False),
    }
    rent_range = ranges.rent_range(F.col("low"), F.col("high"))
    result_df = make_df(spark, "low double, high double", expected).select(
        "*", rent_range.midpoint, rent_range.bound_type, rent_range.is_inverted
    )
    assert {row[:2]: row[2:] for row in rows_of(result_df)} == expected


RANGE_BOUNDS = st.none() | st.sampled_from([-1.0, 0.0, 1.0]) | st.floats(-1e9, 1e9)


@settings(max_examples=10, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(RANGE_BOUNDS, RANGE_BOUNDS), min_size=20, max_size=60))
def test_size_midpoint_lies_within_valid_bounds(spark, pairs):
    size_range = ranges.clean_size_range(F.col("low"), F.col("high"))
    result_df = make_df(spark, "low double, high double", pairs).select(
        "*", size_range.midpoint, size_range.is_inverted
    )
    for low, high, midpoint, is_inverted in rows_of(result_df):
        valid_bounds = [
            bound for bound in (low, high) if bound is not None and bound > 0
        ]
        assert is_inverted == (valid_bounds != sorted(valid_bounds))
        assert (
            midpoint is None
            if is_inverted or not valid_bounds
            else valid_bounds[0] <= midpoint <= valid_bounds[-1]
        )


def test_first_matching_rule_determines_rejection_reason(spark):
    rejection_rules = {"negative": "value < 0", "small": "value < 10"}
    assert_expression_results(
        spark,
        "int",
        lambda _: rules.first_rejection_reason(rejection_rules),
        {-1: "negative", 5: "small", 20: None},
    )
    assert_expression_results(
        spark,
        "int",
        lambda _: rules.passes_all_rules(rejection_rules),
        {-1: False, 5: False, 20: True},
    )


def test_invalid_points_have_both_coordinates_set_to_null(spark):
    valid_points = [(180, -85), (0, 1)]
    invalid_points = [(0, 0), (181, 0), (10, 86), (None, 5), (5, None)]
    points_df = make_df(
        spark, "longitude double, latitude double", valid_points + invalid_points
    )
    assert rows_of(points_df.withColumns(geo.clean_coordinates())) == valid_points + [
        (None, None)
    ] * len(invalid_points)


def test_haversine_distance_handles_antimeridian_and_antipodal_points(spark):
    schema = (
        "longitude double, latitude double, to_longitude double, to_latitude double"
    )
    pairs_df = make_df(
        spark, schema, [(179.5, 0, -179.5, 0), (10, 20, -170, -20), (None, 0, 0, 0)]
    )
    distances = [
        metres
        for (metres,) in rows_of(
            pairs_df.select(geo.distance_m(geo.Point.of(), geo.Point.of("to_")))
        )
    ]
    assert distances == [
        pytest.approx(geo.METRES_PER_DEGREE),
        pytest.approx(180 * geo.METRES_PER_DEGREE),
        None,
    ]
