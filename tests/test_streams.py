"""Check that streaming results are independent of micro-batch boundaries, crashes and restarts."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from skytally.behaviour.model import BASELINE_MODEL, load_model
from skytally.schemas import DELIVERY, SNAPSHOT
from skytally.sources.landed import (
    API_SNAPSHOTS,
    ENVELOPE_MESSAGES,
    FLIGHTS_RAW,
    stream_response_files,
)
from skytally.streaming import live, online_model, running
from skytally.streaming.online_model import OnlineModel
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
from tests.comparing import rows, values
from tests.crashing import InjectedFailure


def crash_before_second_commit():
    """Return a patch that fails a stream after it writes its second batch, before the checkpoint commit."""
    original_start = running.start

    def start_with_failure(stream, write_batch, *options):
        def write_then_fail(batch, load_id):
            write_batch(batch, load_id)
            if load_id.endswith("-1"):
                raise InjectedFailure("crashed before the commit")

        return original_start(stream, write_then_fail, *options)

    return patch.object(running, "start", start_with_failure)


def crash_and_restart(run_stream):
    with crash_before_second_commit(), pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        run_stream()
    return run_stream()


def test_deduplication_keeps_first_arrival_regardless_of_file_order(
    spark, warehouse, tmp_path
):
    for sequence_number, speed in ((3, 333.0), (1, 111.0), (2, 222.0)):
        envelope = make_envelope(
            record(0, velocity=speed), record(0), record(None, velocity=1.0)
        )
        queue_dir = write_landing_file(
            tmp_path / "queue", [make_delivery(sequence_number, envelope)], DELIVERY
        )
    deliveries = ENVELOPE_MESSAGES.stream(spark, queue_dir, max_files=1)
    deduplicated_df = crash_and_restart(
        lambda: live.first_arrivals(warehouse, deliveries).catch_up()
    )
    assert values(deduplicated_df, "velocity") == [(1,), (1,), (1,), (111,)]


def write_response_files(folder, count: int) -> str:
    """Write ``count`` response files and one synthetic truncated file, and return the folder path."""
    folder.mkdir()
    (folder / "cut.json").write_text('{"states": [')
    for i in range(count):
        (folder / f"{i}.json").write_text(make_poll(i, [make_state(i)])["body"])
    return str(folder)


def test_counters_can_be_read_while_the_stream_runs(spark, warehouse, tmp_path):
    landing_dir = write_landing_file(tmp_path / "polls", [], SNAPSHOT)
    counters = live.producer_counters(
        warehouse, API_SNAPSHOTS.stream(spark, landing_dir)
    )
    query = counters.start(cadence_seconds=0.1)
    try:
        for poll_number in (1, 2):
            write_landing_file(
                tmp_path / "polls", [make_poll(poll_number, [make_state()])], SNAPSHOT
            )
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(counters.table.read(), "api_calls") == [(poll_number,)]
    finally:
        query.stop()


def test_late_report_merges_sessions_across_midnight(spark, warehouse, tmp_path):
    def ingest_and_get_sessions(*times):
        landing_dir = write_landing_file(
            tmp_path / "reports", [make_report(time) for time in times]
        )
        sessions_df = live.flight_sessions(
            warehouse, FLIGHTS_RAW.stream(spark, landing_dir)
        ).catch_up()
        return values(sessions_df, "first_seen", "last_seen", "report_count")

    first_seen, last_seen = DAY - 1000, DAY + 2600
    assert ingest_and_get_sessions(first_seen, last_seen) == [
        (timestamp_at(first_seen), timestamp_at(first_seen), 1),
        (timestamp_at(last_seen), timestamp_at(last_seen), 1),
    ]
    assert ingest_and_get_sessions(DAY + 800) == [
        (timestamp_at(first_seen), timestamp_at(last_seen), 3)
    ]
    assert ingest_and_get_sessions(None) == [
        (timestamp_at(first_seen), timestamp_at(last_seen), 3)
    ]


def test_online_model_decays_weights_by_half_life(spark, warehouse, tmp_path):
    batches = [
        [make_report(DAY, velocity=220.0)] * 4,
        [
            make_report(2 * DAY, velocity=240.0),
            make_report(None, stamp=2 * DAY, velocity=250.0),
        ],
        [make_report(0, stamp=3 * DAY, velocity=200.0)] * 4
        + [make_report(velocity=None)],
    ]
    for batch in batches:
        landing_dir = write_landing_file(tmp_path / "reports", batch)
    raw_stream = FLIGHTS_RAW.stream(spark, landing_dir, max_files=1)
    model = OnlineModel(warehouse, raw_stream, BASELINE_MODEL, half_life_hours=24)
    crash_and_restart(lambda: running.finish(model.start()))

    clusters = rows(model.clusters())
    assert [cluster["flight_count"] for cluster in clusters] == [0, 0, 0, 10, 0]
    assert [cluster["weight"] for cluster in clusters] == pytest.approx([0, 0, 0, 5, 0])
    cruise_speed = (2 * 220 + 240 + 250 + 200) / 5
    speeds = [center[0] for center in load_model(model.table).centers]
    assert speeds == pytest.approx([80, 150, 160, cruise_speed, 330])


def test_model_is_not_saved_when_centroids_do_not_converge(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(online_model, "MAX_ITERATIONS", 1)
    raw_stream = FLIGHTS_RAW.stream(
        spark, write_landing_file(tmp_path / "reports", [make_report(velocity=260.0)])
    )
    model = OnlineModel(warehouse, raw_stream, BASELINE_MODEL)
    with pytest.raises(StreamingQueryException, match="did not settle"):
        running.finish(model.start())
    assert model.table.newest() is None
