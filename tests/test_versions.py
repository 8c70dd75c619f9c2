"""Tests for deduplicating and refreshing report versions."""

from random import Random

from skytally.operators import versions
from skytally.operators.cleaning import filter_valid_reports
from skytally.schemas import RAW
from tests.awkward_tables import generate_edge_case_reports
from tests.builders import timestamp_at, make_df, make_report
from tests.comparing import assert_results_equal, values

OLD = make_report(
    0, stamp=5, callsign="OLD", velocity=40.0, baro_altitude=1000.0, longitude=10.0
)
NEW = make_report(
    0, stamp=20, callsign="NEW", velocity=210.0, baro_altitude=None, longitude=11.0
)
LATER_REPORT = make_report(15, stamp=20, longitude=12.0)
OLD_UNTIMED_REPORT = make_report(None, stamp=5, callsign="OLD", longitude=13.0)
NEW_UNTIMED_REPORT = make_report(None, stamp=20, callsign="NEW", longitude=14.0)
ALL_REPORTS = [OLD, NEW, LATER_REPORT, OLD_UNTIMED_REPORT, NEW_UNTIMED_REPORT]


def test_refresh_copies_nulls_and_leaves_labels_stale(spark):
    refreshed_df = versions.refresh_versions(make_df(spark, ALL_REPORTS))
    assert refreshed_df.count() == len(ALL_REPORTS)
    columns = (
        *versions.REFRESHED_COLUMNS,
        "longitude",
        "speed_category",
        "altitude_zone",
    )
    assert values(refreshed_df.filter("refreshed"), *columns) == [
        ("NEW", 210.0, None, timestamp_at(20), 10.0, "SLOW", "LOW")
    ]


def test_latest_versions_deduplicates_null_timestamps(spark):
    assert values(
        versions.latest_versions(make_df(spark, ALL_REPORTS)), "longitude"
    ) == [(11,), (12,), (14,)]


def test_first_arrivals_treats_null_timestamps_as_new(spark, monkeypatch):
    incoming_df = make_df(
        spark,
        [
            NEW,
            LATER_REPORT,
            LATER_REPORT | {"longitude": 15.0},
            NEW_UNTIMED_REPORT,
            NEW_UNTIMED_REPORT,
        ],
    )
    incoming_df = incoming_df.selectExpr(
        "*", "monotonically_increasing_id() AS arrival"
    )
    for broadcast_limit in (1000, 0):
        monkeypatch.setattr(versions, "MAX_BROADCAST_ROWS", broadcast_limit)
        new_df = versions.first_arrivals(
            incoming_df, make_df(spark, [OLD, OLD, OLD_UNTIMED_REPORT])
        )
        assert values(new_df, "longitude") == [(12,), (14,), (14,)]


def test_hot_key_refresh_matches_window_refresh(spark, monkeypatch):
    reports = filter_valid_reports(
        make_df(spark, generate_edge_case_reports(Random(1), 800))
    )
    window_result = versions.refresh_versions(reports).toArrow()
    for max_hot_keys in (100_000, 5):
        monkeypatch.setattr(versions, "MAX_HOT_KEYS", max_hot_keys)
        assert_results_equal(
            versions.refresh_versions(reports, hot_key_rows=2), window_result
        )


def test_hot_key_stays_distributed_across_partitions(spark):
    skewed_df = make_df(
        spark, [make_report(0, stamp=i) for i in range(4000)]
    ).repartition(16)
    refreshed_df = versions.refresh_versions(skewed_df, hot_key_rows=100)
    partition_timestamps = values(
        refreshed_df.selectExpr("spark_partition_id()", "ingestion_timestamp")
    )
    assert len({partition_id for partition_id, _ in partition_timestamps}) == 16
    assert {timestamp for _, timestamp in partition_timestamps} == {timestamp_at(3999)}


def test_version_resolution_is_order_independent_and_idempotent(spark):
    reports = generate_edge_case_reports(Random(2), 500)
    latest_df = versions.latest_versions(make_df(spark, reports))
    assert_results_equal(
        versions.latest_versions(make_df(spark, reports[::-1] * 2)), latest_df
    )
    assert_results_equal(versions.latest_versions(latest_df), latest_df)
    refreshed_df = versions.refresh_versions(
        filter_valid_reports(make_df(spark, reports))
    )
    assert (
        versions.refresh_versions(refreshed_df.select(RAW.names))
        .filter("refreshed")
        .isEmpty()
    )
