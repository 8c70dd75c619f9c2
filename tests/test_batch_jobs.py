"""Tests for batch job idempotency, crash recovery and audit logging."""

import json

import pytest

from skytally.plans import cleaning, ingest, maintenance, reporting
from skytally.plans.cleaning import DuplicateStrategy
from skytally.plans.setup import import_raw, set_up
from skytally.schemas import ARCHIVE_FILE, DELIVERY, SNAPSHOT
from skytally.sources.folded import AggregatedTable
from skytally.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    timestamp_at,
    make_delivery,
    make_envelope,
    make_df,
    write_landing_file,
    make_poll,
    record,
    make_report,
    make_state,
)
from tests.comparing import rows, values
from tests.crashing import InjectedFailure, inject_failure

POLLS = [
    make_poll(1, [make_state(0), make_state(1)]),
    make_poll(2, [make_state(velocity="n/a", squawk=None)]),
    make_poll(3, []),
]
LATER_POLL = make_poll(4, [make_state(2)])


def run_batch_ingest(warehouse, polls):
    """Ingest the polls and return the raw row count, audited poll IDs and archived poll IDs."""
    ingest.ingest_snapshots(warehouse, make_df(warehouse.spark, polls, SNAPSHOT))
    audited = values(warehouse.audit.read().dropna(subset="poll_id"), "poll_id")
    archived = values(warehouse.archive.read(), "poll_id")
    return (
        warehouse.raw.read().count(),
        [n for (n,) in audited],
        [n for (n,) in archived],
    )


def test_setup_rejects_database_of_another_warehouse(spark, warehouse, tmp_path):
    set_up(warehouse)
    with pytest.raises(RuntimeError, match="another folder"):
        set_up(Warehouse(spark, str(tmp_path / "other"), warehouse.database))


def test_setup_registers_existing_datasets_in_catalog(spark, warehouse):
    warehouse.store("numbers", spark.range(3))
    set_up(warehouse)
    assert values(spark.sql(f"SELECT sum(id) FROM {warehouse.database}.numbers")) == [
        (3,)
    ]


def test_rerun_ingests_only_new_polls(warehouse):
    assert run_batch_ingest(warehouse, POLLS) == (2, [1, 2, 3], [1, 1, 2])
    assert run_batch_ingest(warehouse, POLLS) == (2, [1, 2, 3], [1, 1, 2])
    assert len(warehouse.raw.loads()) == 1
    assert run_batch_ingest(warehouse, [*POLLS, LATER_POLL]) == (
        3,
        [1, 2, 3, 4],
        [1, 1, 2, 4],
    )


@pytest.mark.parametrize(("table", "step"), [("raw", "append"), ("audit", "commit")])
def test_retry_after_crash_ingests_exactly_once(warehouse, table, step):
    with inject_failure(getattr(warehouse, table), step), pytest.raises(
        InjectedFailure
    ):
        run_batch_ingest(warehouse, POLLS)
    assert values(warehouse.audit.read(), "status", "record_count") == [("FAILED", 0)]
    assert run_batch_ingest(warehouse, [*POLLS, LATER_POLL]) == (
        3,
        [1, 2, 3, 4],
        [1, 1, 2, 4],
    )


def test_archive_failure_does_not_block_ingestion(warehouse):
    with inject_failure(warehouse.archive, "add"):
        assert run_batch_ingest(warehouse, POLLS) == (2, [1, 2, 3], [])
    assert run_batch_ingest(warehouse, POLLS) == (2, [1, 2, 3], [1, 1, 2])


def test_archive_preserves_raw_records(spark, warehouse):
    same_second_poll = make_poll(9, [make_state()], fetched_at=timestamp_at(30.9))
    ingest.archive_snapshots(
        warehouse, make_df(spark, [*POLLS, same_second_poll], SNAPSHOT)
    )
    archive_name = "batch/flights_20240101_000030.json"
    assert values(warehouse.archive.find(archive_name, poll_id=2), "squawk") == [
        (None,)
    ]
    assert values(warehouse.archive.find(archive_name, poll_id=9), "squawk") == [
        ("0421",)
    ]
    lines_df = spark.read.text(warehouse.archive.folder.path)
    archived_records = [json.loads(line) for (line,) in values(lines_df, "value")]
    invalid_record = record(stamp=30.000002, velocity="n/a", squawk=None)
    assert {
        "poll_id": 2,
        "archive_name": archive_name,
    } | invalid_record in archived_records


def test_backfill_is_idempotent_and_records_skip_reasons(spark, warehouse):
    import_raw(warehouse, make_df(spark, [make_report(None), make_report(0)]))
    valid_json = json.dumps([record(None), record(0), record(0, stamp=9)])
    # The corrupt files are synthetic test data.
    contents = {
        "a": valid_json,
        "copy": valid_json,
        "cut": valid_json[:50],
        "odd": json.dumps([record(icao24=None)]),
    }
    files = [{"object_path": path, "content": text} for path, text in contents.items()]
    archive_df = make_df(spark, files, ARCHIVE_FILE)
    for expected in ([make_report(0, stamp=9)], []):
        assert rows(ingest.backfill_from_archive(warehouse, archive_df)) == expected
    assert values(warehouse.dataset("skipped_archive_files").read()) == [
        ("cut", "BAD_JSON"),
        ("odd", "MISSING_REQUIRED: icao24"),
    ]


def test_repeated_merge_inserts_only_reports_with_null_time_position(spark, warehouse):
    deliveries_df = make_df(
        spark, [make_delivery(1, make_envelope(record(0), record(None)))], DELIVERY
    )
    assert ingest.merge_envelopes(warehouse, deliveries_df).count() == 2
    assert values(
        ingest.merge_envelopes(warehouse, deliveries_df), "time_position"
    ) == [(None,)]


def test_cleaning_with_latest_strategy_drops_older_duplicates(spark, warehouse):
    import_raw(
        warehouse,
        make_df(
            spark,
            [make_report(stamp=1), make_report(stamp=2), make_report(latitude=None)],
        ),
    )
    (latest,) = rows(
        cleaning.rebuild_cleaned(warehouse, repeats=DuplicateStrategy.LATEST)
    )
    assert latest["ingestion_timestamp"] == timestamp_at(2) and latest[
        "processed_at"
    ] > timestamp_at(2)
    assert values(warehouse.audit.read(), "pipeline", "record_count") == [
        (cleaning.DEDUPLICATE_STEP, 1),
        (cleaning.TRANSFORM_STEP, 2),
    ]


def test_failed_cleaning_is_audited(warehouse):
    with inject_failure(warehouse, "store"), pytest.raises(InjectedFailure):
        cleaning.rebuild_cleaned(warehouse)
    assert values(warehouse.audit_trail().drop("execution_timestamp")) == [
        (cleaning.WHOLE_JOB, 0, "FAILED", "crashed in store")
    ]


def test_export_overwrites_previous_export(spark, warehouse):
    for country in ("Old", "New"):
        cleaning.rebuild_cleaned(
            warehouse, make_df(spark, [make_report(origin_country=country)])
        )
        reporting.export_congestion_reports(warehouse)
    export = warehouse.export(reporting.CONGESTION_EXPORT).current()
    assert [
        row.value for row in spark.read.text((export / "top_countries").path).collect()
    ] == [
        "origin_country,total_flights,unique_aircraft,avg_speed_kmh,avg_altitude_m",
        "New,1,1,828.0,10000.0",
    ]


def test_daily_loads_resume_after_crash_without_double_counting(spark, warehouse):
    raw_df = make_df(
        spark,
        [
            make_report(0, callsign="FIRST"),
            make_report(DAY, callsign="NEWEST"),
            make_report(1, stamp=3 * DAY, callsign="LATE"),
            make_report(4 * DAY, callsign=""),
        ],
    )
    import_raw(warehouse, raw_df)
    with inject_failure(AggregatedTable, "next_version", after_calls=1), pytest.raises(
        InjectedFailure
    ):
        maintenance.summarize_daily_loads(warehouse)
    for _ in range(2):
        summary_df = maintenance.summarize_daily_loads(warehouse)
        assert values(summary_df, "report_count", "last_callsign") == [(4, "NEWEST")]


def test_daily_loads_include_late_arriving_rows(spark, warehouse):
    def run_daily_jobs():
        timestamps = values(
            maintenance.clean_daily_loads(warehouse), "ingestion_timestamp"
        )
        return timestamps, values(
            maintenance.summarize_daily_loads(warehouse), "report_count"
        )

    import_raw(warehouse, make_df(spark, [make_report(0), make_report(10)]), "morning")
    assert run_daily_jobs() == ([(timestamp_at(5),), (timestamp_at(15),)], [(2,)])
    import_raw(warehouse, make_df(spark, [make_report(0, stamp=50_000)]), "afternoon")
    warehouse.raw.compact()
    archive_files = [{"object_path": "a", "content": json.dumps([record(20)])}]
    ingest.backfill_from_archive(warehouse, make_df(spark, archive_files, ARCHIVE_FILE))
    assert (
        run_daily_jobs()
        == run_daily_jobs()
        == ([(timestamp_at(15),), (timestamp_at(25),), (timestamp_at(50_000),)], [(4,)])
    )


@pytest.mark.parametrize(("table", "step"), [("raw", "append"), ("faulty", "commit")])
def test_valid_records_are_recovered_exactly_once_after_crash(
    spark, warehouse, table, step
):
    rejected_poll = make_poll(
        9, [None, make_state(1, icao24=None), make_state(2)[:5], make_state(3)]
    )
    redelivered_envelope = make_envelope(record(4), record(5, on_ground="maybe"))
    deliveries = [
        make_delivery(delivery_id, redelivered_envelope, message_id=7)
        for delivery_id in (2, 1)
    ]
    inputs = make_df(spark, [POLLS[0], rejected_poll], SNAPSHOT), make_df(
        spark, deliveries, DELIVERY
    )
    with inject_failure(getattr(warehouse, table), step), pytest.raises(
        InjectedFailure
    ):
        ingest.recover_records(warehouse, *inputs)
    ingest.recover_records(warehouse, *inputs)
    assert ingest.recover_records(warehouse, *inputs).isEmpty()
    assert values(warehouse.raw.read(), "time_position") == [
        (timestamp_at(3),),
        (timestamp_at(4),),
    ]
    assert values(warehouse.recovered.read(), "source_id", "record_index") == [
        (1, 0),
        (9, 3),
    ]
    expected_reasons = [("MISSING_REQUIRED: icao24",), ("UNFIT_VALUE: on_ground",)]
    assert values(warehouse.faulty.read(), "reason") == expected_reasons
    assert values(warehouse.audit.read(), "record_count") == [(0,), (1,), (1,)]


@pytest.fixture
def landing(tmp_path) -> str:
    streaming_poll = LATER_POLL | {"poll_mode": "streaming"}
    return write_landing_file(tmp_path / "landing", [*POLLS, streaming_poll], SNAPSHOT)
