"""Tests for label boundaries, calendar arithmetic, rounding and distances."""

import math
from datetime import UTC, datetime

import pytest

from skytally.functions import clock
from skytally.functions.geo import distance_m
from skytally.functions.labels import CleaningRules, congestion_level
from skytally.functions.measures import round_half_up
from skytally.operators.cleaning import filter_airborne, clean
from skytally.schemas import DOUBLE, LONG, TIMESTAMP, struct
from tests.builders import DAY, make_df, make_report
from tests.comparing import rows


def get_cleaned_values(spark, column, row_overrides, rules=CleaningRules.JOB):
    cleaned_df = clean(
        make_df(spark, [make_report(**overrides) for overrides in row_overrides]), rules
    )
    return [row[column] for row in rows(cleaned_df)]


def evaluate_column(spark, column, input_type, inputs):
    result_df = make_df(spark, [{"x": x} for x in inputs], struct(x=input_type)).select(
        column.alias("y")
    )
    return [row["y"] for row in rows(result_df)]


def test_speed_category_lower_bounds_are_inclusive(spark):
    speeds = [
        {"velocity": v} for v in (-1.0, 49.75, 50.0, 199.75, 200.0, 349.75, 350.0, None)
    ]
    common_labels = ["SLOW", "SLOW", "NORMAL", "NORMAL", "FAST", "FAST", "VERY_FAST"]
    assert get_cleaned_values(spark, "speed_category", speeds) == [
        *common_labels,
        "UNKNOWN",
    ]
    assert get_cleaned_values(
        spark, "speed_category", speeds, CleaningRules.CONSOLE
    ) == [*common_labels, "VERY_FAST"]


def test_altitude_zones(spark):
    altitudes = [
        {"baro_altitude": altitude}
        for altitude in (-10.0, 2999.0, 3000.0, 9000.0, 12000.0)
    ]
    ground_flags = [{"on_ground": True, "baro_altitude": None}, {"on_ground": None}]
    cases = [*altitudes, *ground_flags, {"baro_altitude": None}]
    common_labels = ["LOW", "LOW", "MEDIUM", "HIGH", "VERY_HIGH", "GROUND", "HIGH"]
    assert get_cleaned_values(spark, "altitude_zone", cases) == [
        *common_labels,
        "UNKNOWN",
    ]
    assert get_cleaned_values(spark, "altitude_zone", cases, CleaningRules.CONSOLE) == [
        *common_labels,
        "VERY_HIGH",
    ]


def test_overlapping_regions_resolve_to_first_match(spark):
    expected = {
        (-70, 12): "NORTH_AMERICA",
        (-70, 9): "SOUTH_AMERICA",
        (10, 35): "EUROPE",
        (10, 34.75): "AFRICA",
        (120, -10): "ASIA",
        (120, -10.25): "OCEANIA",
        (57, 25): "OTHER",
        (180, 90): "OTHER",
        (-180, -90): "OTHER",
    }
    positions = [{"longitude": x, "latitude": y} for x, y in expected]
    assert get_cleaned_values(spark, "geographic_region", positions) == list(
        expected.values()
    )


def test_only_the_job_rules_flag_negative_speed(spark):
    speeds = [{"velocity": -1.0}, {"velocity": None}]
    assert get_cleaned_values(spark, "data_quality_flag", speeds) == [
        "INVALID_SPEED",
        "VALID",
    ]
    assert get_cleaned_values(
        spark, "data_quality_flag", speeds, CleaningRules.CONSOLE
    ) == ["VALID", "VALID"]


def test_cleaning_drops_reports_with_null_required_fields_or_invalid_coordinates(spark):
    null_cases = [
        {name: None} for name in ("icao24", "origin_country", "longitude", "latitude")
    ]
    out_of_range_cases = [{"longitude": 180.25}, {"latitude": -90.25}]
    valid_cases = [{"icao24": ""}, {"time": None}]
    assert get_cleaned_values(
        spark, "icao24", null_cases + out_of_range_cases + valid_cases
    ) == ["", "a00001"]


def test_airborne_filter_excludes_null_ground_flag(spark):
    row_overrides = [
        {"on_ground": None},
        {"on_ground": True},
        {"velocity": -1.0},
        {"velocity": None},
    ]
    airborne_df = filter_airborne(
        clean(make_df(spark, [make_report(**overrides) for overrides in row_overrides]))
    )
    assert [row["velocity"] for row in rows(airborne_df)] == [None]


def test_week_starts_on_sunday(spark):
    times = [{"time": 0}, {"time": 7 * DAY - 1}, {"time": None}]
    assert get_cleaned_values(spark, "day_of_week", times) == [2, 1, None]
    assert get_cleaned_values(spark, "hour_of_day", times) == [0, 23, None]


def test_calendar_arithmetic_uses_utc_including_before_epoch(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 2, 29, 0, 0, 0, 0, UTC),
        datetime(2024, 3, 10, 2, 30, 7, 999_999, UTC),
    ]
    assert evaluate_column(spark, clock.utc_date("x"), TIMESTAMP, times) == [
        t.date() for t in times
    ]
    assert evaluate_column(spark, clock.format_compact_utc("x"), TIMESTAMP, times) == [
        f"{time:%Y%m%d_%H%M%S}" for time in times
    ]


def test_congestion_level_boundaries(spark):
    levels = evaluate_column(
        spark, congestion_level("x"), LONG, [50, 51, 200, 201, 500, 501]
    )
    assert levels == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "VERY_HIGH"]


def test_round_half_up_rounds_ties_away_from_zero(spark):
    numbers = [0.5, 1.5, 2.5, -2.5, 0.49999999999999994, 1e300, None, -0.2]
    result = evaluate_column(spark, round_half_up("x"), DOUBLE, numbers)
    assert result == [1, 2, 3, -3, 0, 1e300, None, 0]
    assert math.copysign(1, result[-1]) == 1


@pytest.mark.parametrize(
    ("a", "b", "degrees"),
    [
        ((179.5, 0), (-179.5, 0), 1),
        ((0, 89), (180, 89), 2),
        ((10, 20), (-170, -20), 180),
    ],
)
def test_distance_handles_antimeridian_poles_and_antipodes(spark, a, b, degrees):
    points = (f"struct({x}D AS longitude, {y}D AS latitude)" for x, y in (a, b))
    (metres,) = spark.range(1).select(distance_m(*points)).first()
    assert metres == pytest.approx(6_371_000 * math.radians(degrees))
