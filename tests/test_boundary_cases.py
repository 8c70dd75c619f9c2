"""Boundary-case tests for queries, using small inputs and hand-computed expected results."""

import json
from datetime import date

import pytest

from skytally.queries import all_queries
from skytally.sources import landed
from tests.builders import (
    DAY,
    timestamp_at,
    make_delivery,
    make_envelope,
    write_landing_file,
    make_poll,
    record,
    make_report,
    make_state,
)
from tests.comparing import values

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
AFRICA = {"latitude": 34.99}


@pytest.fixture
def result(spark, tmp_path):
    def run_query(
        name: str, raw: list[dict] = (), **other_tables: list[dict]
    ) -> list[tuple]:
        for table_name, rows in {"flights_raw": raw, **other_tables}.items():
            table = getattr(landed, table_name.upper())
            write_landing_file(
                tmp_path / name / f"{table_name}.parquet", list(rows), table.schema
            )
        return values(all_queries()[name](spark, str(tmp_path / name)))

    return run_query


def make_audit_entry(
    time: float, pipeline: str, count: int | None, status: str, error: str | None = None
):
    columns = (
        "execution_timestamp",
        "pipeline",
        "record_count",
        "status",
        "error_message",
    )
    return dict(zip(columns, (timestamp_at(time), pipeline, count, status, error)))


def test_active_positions_do_not_fall_back_to_older_reports(result):
    landed_reports = [
        make_report(0, icao24="a"),
        make_report(1, icao24="a", on_ground=True),
    ]
    tied_reports = [
        make_report(1, icao24="b", callsign=callsign, velocity=None)
        for callsign in ("Z", None, "A")
    ]
    actual = result(
        "active_positions",
        [*landed_reports, *tied_reports, make_report(2, icao24="b", latitude=91.0)],
    )
    assert actual == [("b", "Z", "X", timestamp_at(1), 10, 50, 10000, None, 90)]


def test_top_three_route_shares_use_total_hourly_traffic(result):
    counts = {"D": 51, "C": 50, "B": 1, "A": 1}
    raw = [
        make_report(3599, origin_country=country)
        for country, n in counts.items()
        for _ in range(n)
    ]
    assert result("busiest_routes_by_hour", [*raw, make_report(None)]) == [
        ("EUROPE", 0, 1, "D", 51, 1, 51 / 103, "MEDIUM"),
        ("EUROPE", 0, 2, "C", 50, 1, 50 / 103, "LOW"),
        ("EUROPE", 0, 3, "A", 1, 1, 1 / 103, "LOW"),
    ]


def test_grid_congestion_breaks_peak_ties_by_earliest_slot(result):
    observations = [
        (899, "a"),
        (899, "a"),
        (900, "a"),
        (1799, "b"),
        (1800, "a"),
        (1800, "c"),
    ]
    raw = [
        make_report(time, icao24=address, longitude=-0.5)
        for time, address in observations
    ]
    assert result(
        "grid_congestion", [*raw, make_report(longitude=180.0, latitude=90.0)]
    ) == [
        (-1, 50, 6, 3, "LOW", 2, timestamp_at(900)),
        (180, 90, 1, 1, "LOW", 1, timestamp_at(0)),
    ]


def test_traffic_trend_lookback_is_exactly_one_day(result):
    raw = [
        make_report(0),
        make_report(0, icao24="b"),
        make_report(DAY),
        make_report(DAY + 3600),
    ]
    assert result("region_traffic_trend", raw) == [
        ("EUROPE", timestamp_at(0), 2, 0, 0, False),
        ("EUROPE", timestamp_at(DAY), 1, 2, 2 / 24, True),
        ("EUROPE", timestamp_at(DAY + 3600), 1, 0, 1 / 24, True),
    ]


def test_cube_distinguishes_null_hour_from_subtotal(result):
    actual = result(
        "traffic_cube",
        [make_report(0, velocity=100.0), make_report(None, velocity=None)],
    )
    assert len(actual) == 8 * 2 + 8
    assert [*actual[:3], actual[-1]] == [
        (0, "X", "EUROPE", "HIGH", None, 1, 1, None),
        (0, "X", "EUROPE", "HIGH", 0, 1, 1, 360),
        (1, "X", "EUROPE", "HIGH", None, 2, 1, 360),
        (15, None, None, None, None, 2, 1, 360),
    ]


def test_region_transitions_ignore_gaps_over_thirty_minutes(result):
    raw = [
        make_report(0, latitude=35.0),
        make_report(1800, on_ground=None, **AFRICA),
        make_report(3601),
    ]
    assert result("region_transitions", raw) == [("EUROPE", "AFRICA", 1, 1)]


def test_airfield_movements_are_attributed_to_ground_position(result):
    ground_flags = {0: True, 600: False, 3500: False, 3600: True, 4201: False}
    raw = [
        make_report(t, on_ground=on_ground, longitude=10.0 if on_ground else 11.0)
        for t, on_ground in ground_flags.items()
    ]
    assert result("airfield_activity", raw) == [(10, 50, 1, 1, 1, timestamp_at(0))]


def test_coverage_gaps_are_over_two_and_at_most_thirty_minutes(result):
    raw = [make_report(time) for time in (0, 120, 1920, 3721)]
    assert result("coverage_gaps", raw) == [(10, 50, 2, 1, 1800 / 1920, 1800)]


def test_callsigns_conflict_only_within_a_slot(result):
    observations = [
        (899, "a", "ONE"),
        (900, "b", "ONE"),
        (900, "a", "TWO"),
        (1799, "b", "TWO"),
    ]
    observations += [(0, "a", ""), (0, "b", "")]
    raw = [
        make_report(time, icao24=address, callsign=callsign)
        for time, address, callsign in observations
    ]
    assert result("callsign_conflicts", raw) == [
        ("TWO", 1, 2, timestamp_at(900), timestamp_at(900))
    ]


def test_occupancy_intervals_are_split_by_hour_and_end_exclusive(result):
    crossing_reports = [
        make_report(3000, icao24="a"),
        make_report(4200, icao24="a", **AFRICA),
    ]
    other_reports = [
        make_report(4200, icao24="b"),
        make_report(4300.5, icao24="b"),
        make_report(4000, icao24="single"),
    ]
    assert result("airspace_occupancy", crossing_reports + other_reports) == [
        ("EUROPE", timestamp_at(0), 600, 1, 1, timestamp_at(3000)),
        ("EUROPE", timestamp_at(3600), 700.5, 2, 1, timestamp_at(3600)),
    ]


def test_rows_flagged_valid_can_still_be_filtered_out(result):
    raw = [
        make_report(),
        make_report(on_ground=None),
        make_report(latitude=None),
        make_report(velocity=-0.1),
    ]
    raw += [
        make_report(longitude=None, latitude=None),
        make_report(icao24=None, velocity=-1.0),
    ]
    assert [row[2:] for row in result("quality_flag_counts", raw)] == [
        ("INVALID", 1, 0, 0),
        ("INVALID_SPEED", 1, 1, 0),
        ("NO_POSITION", 1, 0, 0),
        ("VALID", 3, 2, 1),
    ]


def test_duplicate_conflicts_use_null_safe_comparison(result):
    matching = [
        make_report(0, velocity=None),
        make_report(0, velocity=None, ingestion_source="streaming"),
    ]
    conflicting = [make_report(1), make_report(1), make_report(1, velocity=None)]
    raw = [*matching, *conflicting, make_report(2), make_report(None)]
    assert result("duplicate_report_stats", raw) == [(MONDAY, 6, 3, 2, 1, 1, 3)]


def test_cleaning_rule_sets_differ_in_three_cases(result):
    report_with_nulls = make_report(velocity=None, baro_altitude=None, on_ground=None)
    raw = [
        report_with_nulls,
        make_report(velocity=-1.0),
        make_report(baro_altitude=None, on_ground=True),
    ]
    assert result("cleaning_variant_diff", raw) == [
        ("altitude_zone", "UNKNOWN", "VERY_HIGH", 1, 0, 1),
        ("data_quality_flag", "INVALID_SPEED", "VALID", 1, 1, 1),
        ("speed_category", "UNKNOWN", "VERY_FAST", 1, 0, 1),
    ]


def test_only_strictly_older_versions_get_stale_labels(result):
    raw = [make_report(stamp=1, velocity=199.0), make_report(stamp=2, velocity=200.0)]
    raw.append(make_report(stamp=2, velocity=10.0))
    assert result("stale_labels_after_refresh", raw) == [
        ("speed_category", "NORMAL", "FAST", 1)
    ]


def test_envelope_check_uses_first_delivery(result):
    message_fields = {"attributes": {"flight_count": "1"}, "message_id": 1}
    deliveries = [
        make_delivery(0, make_envelope(record()), **message_fields),
        make_delivery(1, make_envelope(), **message_fields),
    ]
    deliveries.append(
        make_delivery(2, json.dumps({"flights": []}), attributes={"flight_count": "?"})
    )
    assert result("envelope_delivery_check", envelope_messages=deliveries) == [
        (1, 2, timestamp_at(0.5), timestamp_at(10.5), 1, 1, 1, True),
        (102, 1, timestamp_at(20.5), timestamp_at(20.5), 0, None, None, False),
    ]


def test_log_summary_sums_successes_and_breaks_error_ties_alphabetically(result):
    log = [
        make_audit_entry(1, "job", 4, "SUCCESS"),
        make_audit_entry(2, "job", None, "SUCCESS"),
    ]
    log += [
        make_audit_entry(3, "job", 9, "FAILED", error)
        for error in ("b", "a", None, None)
    ]
    log.append(make_audit_entry(DAY, "job", 0, "WARNING", "empty"))
    assert result("activity_log_summary", activity_log=log) == [
        (MONDAY, "job", 6, 2, 0, 4, 4, timestamp_at(2), "a"),
        (TUESDAY, "job", 1, 0, 1, 0, 0, None, None),
    ]


def test_reconciliation_includes_unmatched_hours_from_both_sides(result):
    log = [
        make_audit_entry(3600, "stream_subscriber", 2, "SUCCESS"),
        make_audit_entry(0, "batch_ingestion", 1, "FAILED"),
    ]
    assert result(
        "audit_reconciliation", [make_report(stamp=3599)], activity_log=log
    ) == [
        (timestamp_at(0), "batch", 1, 0, 0, 1),
        (timestamp_at(3600), "streaming", 0, 1, 2, -2),
    ]


def test_five_failed_polls_reach_the_stop_limit(result):
    polls = [
        make_poll(n, http_status={4: 200}.get(n), fetched_at=timestamp_at(n * 999))
        for n in range(10)
    ]
    assert result("poll_outages", api_snapshots=polls) == [
        (
            1,
            0,
            timestamp_at(0),
            timestamp_at(3 * 999),
            4,
            timestamp_at(4 * 999),
            False,
            False,
        ),
        (1, 5, timestamp_at(5 * 999), timestamp_at(9 * 999), 5, None, True, False),
    ]


def test_lag_percentiles_are_not_interpolated(result):
    raw = [make_report(1, stamp=1 + lag) for lag in (-1, 0, 600, 600.5)]
    assert result("ingestion_lag", raw) == [(MONDAY, "batch", 4, 0, 600.5, 600.5, 1, 1)]


def test_anomalies_score_above_ninety_nine_percent_of_rows(result):
    outliers = [make_report(time, icao24="odd", velocity=251.5) for time in (7, None)]
    assert result("anomalous_aircraft", [make_report()] * 198 + outliers) == [
        ("odd", 2, 2, 0.25, timestamp_at(7))
    ]


def test_model_drift_includes_empty_clusters(result):
    slow_features = {"velocity": 80.0, "baro_altitude": 1000.0, "vertical_rate": -5.0}
    actual = result(
        "daily_model_drift",
        [make_report(DAY - 1), make_report(DAY, **slow_features), make_report(None)],
    )
    assert len(actual) == 10
    assert (actual[0], actual[3]) == (
        (MONDAY, 1, 0, 0, 0.5, None),
        (MONDAY, 4, 1, 1, 0.5, 0),
    )


def test_scatter_bins_round_down(result):
    raw = [
        make_report(velocity=80.0, baro_altitude=altitude, vertical_rate=-5.0)
        for altitude in (-20, -100)
    ]
    assert result("cluster_scatter", raw) == [(80, -500, 1, 2, pytest.approx(0.25))]


def test_union_counts_reports_exclusive_to_each_source(result):
    actual = result(
        "union_sources",
        [make_report(0), make_report(0), make_report(None)],
        api_snapshots=[make_poll(1, [make_state(0), make_state(1)])],
        envelope_messages=[make_delivery(1, make_envelope(record(2), record(2)))],
        flat_messages=[make_delivery(1, record(3, icao24=None))],
    )
    assert actual == [("batch", 2, 2, 1), ("envelope", 2, 1, 1), ("stored", 3, 1, 0)]


def test_late_arriving_version_replaces_report_and_labels(result):
    raw = [make_report(0), make_report(0, stamp=3 * DAY, velocity=49.0)]
    raw += [make_report(None), make_report(None, stamp=DAY)]
    actual = [(row[3], row[15], row[16]) for row in result("incremental_clean", raw)]
    assert actual == [
        (None, timestamp_at(DAY), "FAST"),
        (timestamp_at(0), timestamp_at(3 * DAY), "SLOW"),
    ]
