"""Tests for reports and tracks on small datasets with hand-calculated expected results."""

import pytest

from skytally.operators import congestion, dashboard, quality, tracks
from skytally.operators.cleaning import clean
from skytally.schemas import RAW
from tests.builders import timestamp_at, make_df, make_report
from tests.comparing import rows, values

AMERICA = {
    "origin_country": "Y",
    "longitude": -100.0,
    "latitude": 40.0,
    "velocity": 250.0,
}
TRAFFIC = [
    make_report(0, icao24="a1", velocity=100.0, baro_altitude=1000.0),
    make_report(3600, icao24="a1", velocity=200.0, baro_altitude=2001.0),
    make_report(0, icao24="a2", velocity=None, baro_altitude=None),
    make_report(0, icao24="a3", **AMERICA),
    make_report(0, icao24="a4", on_ground=True, **AMERICA),
    make_report(0, icao24="a5", on_ground=None, **AMERICA),
    make_report(0, icao24="a6", **AMERICA | {"velocity": -1.0}),
]
EXPECTED_TRAFFIC = {
    congestion.top_countries: [("X", 3, 2, 540, 1501), ("Y", 1, 1, 900, 10000)],
    congestion.hourly_traffic: [(0, 3, 2, 630, 5500), (1, 1, 1, 720, 2001)],
    congestion.region_altitude_traffic: [
        ("EUROPE", "LOW", 2, 1, 540),
        ("EUROPE", "UNKNOWN", 1, 1, None),
        ("NORTH_AMERICA", "HIGH", 1, 1, 900),
    ],
    congestion.route_congestion: [
        ("X", "EUROPE", 3, 540, 1501, "LOW"),
        ("Y", "NORTH_AMERICA", 1, 900, 10000, "LOW"),
    ],
    congestion.speed_distribution: [
        ("HIGH", "FAST", 1, 900, 900, 900),
        ("LOW", "FAST", 1, 720, 720, 720),
        ("LOW", "NORMAL", 1, 360, 360, 360),
    ],
}


@pytest.mark.parametrize("build", EXPECTED_TRAFFIC, ids=lambda build: build.__name__)
def test_congestion_reports(spark, build):
    actual = rows(build(clean(make_df(spark, TRAFFIC))))
    assert [tuple(row.values()) for row in actual] == EXPECTED_TRAFFIC[build]


def test_heatmap_and_column_profile_return_zero_counts_for_empty_input(spark):
    empty_df = make_df(spark, [])
    assert (
        values(dashboard.weekday_hour_heatmap(clean(empty_df)), "flight_count")
        == [(0,)] * 168
    )
    assert values(quality.column_profile(empty_df)) == [
        (name, 0, 0, 0, 0, None, None) for name in sorted(RAW.names)
    ]


@pytest.fixture
def day_of_flying(spark):
    """Build reports for a two-degree equatorial trip, then a second takeoff followed by loss of contact."""

    def make_position(time, longitude, **overrides):
        return make_report(time, longitude=longitude, latitude=0.0, **overrides)

    reports = [
        make_position(3000, 0.5, on_ground=True, callsign="TAXI"),
        make_position(3500, 0.5, callsign="", baro_altitude=None),
        make_position(3550, 0.6, on_ground=None, squawk=""),
        make_position(5300, 60.0, stamp=5301, squawk="7500"),
        make_position(5300, 1.5, stamp=5302, squawk="7700"),
        make_position(7100, 2.5, baro_altitude=300.0, squawk="7700"),
        make_position(7800, 2.5, on_ground=True, squawk="7600"),
        make_position(8400, 2.5, callsign="TST200"),
        make_position(10201, 22.5, callsign=None),
    ]
    return make_df(spark, reports[::-1] * 2)


def test_legs_end_on_landing_or_reporting_gap(day_of_flying):
    assert values(tracks.flight_legs(day_of_flying).drop("icao24")) == [
        (timestamp_at(3500), timestamp_at(7100), 3, 222.39, 10000, "TST100"),
        (timestamp_at(8400), timestamp_at(8400), 1, 0, 10000, "TST200"),
        (timestamp_at(10201), timestamp_at(10201), 1, 0, 10000, None),
    ]


def test_routes_include_only_ground_to_ground_legs(day_of_flying):
    assert values(tracks.leg_routes(day_of_flying)) == [(0, 0, 2, 0, 1, 1, 80)]


def test_takeoff_or_landing_requires_two_reports_within_ten_minutes(day_of_flying):
    movements = tracks.takeoffs_and_landings(day_of_flying)
    assert values(movements, "event_time", "movement", "callsign") == [
        (timestamp_at(3500), "TAKEOFF", ""),
        (timestamp_at(8400), "TAKEOFF", "TST200"),
    ]


def test_position_jumps_ignore_superseded_positions(day_of_flying):
    assert values(tracks.position_jumps(day_of_flying).drop("icao24")) == [
        (7, 1, pytest.approx(20 * 111_194.93 / 1801), timestamp_at(10201))
    ]


def test_squawk_change_ends_emergency_episode(day_of_flying):
    assert values(tracks.emergency_squawk_episodes(day_of_flying).drop("icao24")) == [
        (timestamp_at(5300), timestamp_at(7100), "7700", 2),
        (timestamp_at(7800), timestamp_at(7800), "7600", 1),
    ]
