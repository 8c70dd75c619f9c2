"""Tests for parsing, validation and serialization of feed responses and messages."""

import json

import pytest

from skytally.operators import messages, polls
from skytally.queries import streams
from skytally.schemas import DELIVERY, RAW, REPORT, SNAPSHOT
from tests.builders import (
    timestamp_at,
    make_delivery,
    make_envelope,
    make_df,
    make_poll,
    record,
    make_report,
    make_state,
)
from tests.comparing import run_duckdb_sql, rows


def check_responses(spark, *responses):
    return polls.validate_polls(make_df(spark, list(responses), SNAPSHOT))


def test_decodes_states_into_raw_rows(spark):
    states = [
        make_state(callsign="TST100  "),
        make_state(time=None, callsign=None, squawk=None, velocity=0),
        [*make_state(callsign="\t TST 300\n", baro_altitude="900"), "a later addition"],
        make_state()[:16],
        None,
    ]
    assert rows(
        polls.loaded_rows(
            check_responses(spark, make_poll(1, states, fetched_at=timestamp_at(5)))
        )
    ) == [
        make_report(),
        make_report(time=None, callsign="", squawk=None, velocity=0.0),
        make_report(callsign="TST 300", baro_altitude=900.0),
    ]


def test_audit_entries_record_validation_result_per_poll(spark):
    # The malformed bodies are synthetic test data.
    cases = [
        ({"states": [make_state(), make_state()]}, "SUCCESS", 2, None),
        ({"states": []}, "WARNING", 0, polls.NO_FLIGHTS_WARNING),
        ({"states": [make_state()[:16]]}, "WARNING", 0, polls.NO_FLIGHTS_WARNING),
        ({"body": "{}"}, "WARNING", 0, polls.NO_FLIGHTS_WARNING),
        ({"states": [make_state()], "http_status": None}, "FAILED", 0, "FETCH_FAILED"),
        ({"body": '{"states": [[1]'}, "FAILED", 0, "BAD_JSON"),
        ({"body": '{"states": [[1 2]], "time": 1}'}, "FAILED", 0, "BAD_JSON"),
        ({"body": '{"states": []} and more'}, "FAILED", 0, "BAD_JSON"),
        ({"body": '{"states": []}],"closed":true} junk'}, "FAILED", 0, "BAD_JSON"),
        ({"body": '{"states": []}]}} junk'}, "FAILED", 0, "BAD_JSON"),
        ({"body": '{"states": []}],"more":['}, "FAILED", 0, "BAD_JSON"),
        (
            {"states": [make_state(velocity="0x1p3")]},
            "FAILED",
            1,
            "UNFIT_VALUE: velocity",
        ),
        (
            {"states": [make_state(on_ground="y")]},
            "FAILED",
            1,
            "UNFIT_VALUE: on_ground",
        ),
        ({"states": [make_state(on_ground=1)]}, "FAILED", 1, "UNFIT_VALUE: on_ground"),
        (
            {"states": [make_state(), make_state(icao24=None)]},
            "FAILED",
            2,
            "MISSING_REQUIRED: icao24",
        ),
        (
            {"states": [make_state(velocity=float("nan"))]},
            "FAILED",
            1,
            "UNFIT_VALUE: velocity",
        ),
        (
            {"states": [make_state(last_contact=1.7e12)]},
            "FAILED",
            1,
            "UNFIT_VALUE: last_contact",
        ),
    ]
    validated_df = check_responses(
        spark, *(make_poll(poll_id, **case[0]) for poll_id, case in enumerate(cases))
    )
    entries = rows(
        polls.build_audit_entries(validated_df).select(
            "status", "record_count", "error_message"
        )
    )
    assert [tuple(entry.values()) for entry in entries] == [case[1:] for case in cases]
    assert polls.loaded_rows(validated_df).count() == 2


def test_quarantine_preserves_rejected_content(spark):
    states = [make_state(), make_state(on_ground="maybe")]
    responses = [make_poll(1, states), make_poll(2, body="busy", http_status=429)]
    bad_state, bad_poll = rows(
        polls.find_rejected_content(make_df(spark, responses, SNAPSHOT))
    )
    assert (bad_state["state_index"], bad_state["column_name"]) == (1, "on_ground")
    assert json.loads(bad_state["content"])[8] == "maybe"
    assert (bad_poll["reason"], bad_poll["content"]) == ("FETCH_FAILED", "busy")


def test_ingestion_metadata_is_overwritten_only_for_envelopes(spark):
    deliveries = [
        make_delivery(1, make_envelope(record(stamp=1))),
        make_delivery(2, record(stamp=1.000001)),
    ]
    raw_df = messages.extract_raw_rows(
        messages.unpack_mixed(make_df(spark, deliveries, DELIVERY))
    )
    assert rows(raw_df.drop("arrival")) == [
        make_report(stamp=10.5, ingestion_source="streaming"),
        make_report(stamp=1.000001),
    ]


def test_timestamp_without_offset_is_parsed_as_utc(spark):
    timestamps = [
        "2024-01-01T00:00:05",
        "2024-01-01 00:00:05Z",
        "2023-12-31T19:00:05.0-0500",
        "2024",
    ]
    deliveries = [
        make_delivery(n, record(ingestion_timestamp=text))
        for n, text in enumerate(timestamps)
    ]
    raw_df = messages.extract_raw_rows(
        messages.unpack_flat(make_df(spark, deliveries, DELIVERY))
    )
    assert rows(raw_df.drop("arrival")) == [make_report()] * 3


def test_envelope_attributes_are_strings(spark):
    response = make_poll(1, [make_state(), make_state()[:3]])
    (message,) = rows(
        messages.pack_envelopes(make_df(spark, [response], SNAPSHOT), "it's a feed")
    )
    assert message["attributes"] == {
        "source": "it's a feed",
        "ingestion_type": "streaming",
        "flight_count": "1",
    }


@pytest.fixture
def answered_polls(data_dir):
    """Decode successful polls that have states in plain Python, keying flights by state index."""
    decoded = {}
    for response in run_duckdb_sql(
        data_dir, "FROM api_snapshots WHERE http_status = 200"
    ).to_pylist():
        try:
            body = json.loads(response["body"] or "")
        except ValueError:
            continue
        if isinstance(body, dict) and body.get("states"):
            flights = {
                index: dict(zip(REPORT.names, state[:12] + state[13:15]))
                for index, state in enumerate(body["states"])
                if len(state or []) >= 17
            }
            for flight in flights.values():
                flight["callsign"] = (
                    flight["callsign"].strip() if flight["callsign"] else ""
                )
            decoded[response["poll_id"]] = (
                response["fetched_at"],
                body.get("time"),
                flights,
            )
    return decoded


def test_envelope_producer_preserves_values(spark, data_dir, answered_polls):
    published = rows(streams.stream_envelope_producer(spark, data_dir))
    assert sorted(message["poll_id"] for message in published) == sorted(answered_polls)
    for message in published:
        fetched_at, api_time, flights_by_index = answered_polls[message.pop("poll_id")]
        flights, payload = list(flights_by_index.values()), json.loads(
            message.pop("payload")
        )
        metadata = {
            "ingestion_type": "streaming",
            "api_timestamp": api_time,
            "ingestion_timestamp": fetched_at,
            "flight_count": len(flights),
        }
        assert message == metadata | {
            "addresses": [flight["icao24"] for flight in flights],
            "callsigns": [flight["callsign"] for flight in flights],
        }
        assert payload["flights"] == flights
        assert payload["metadata"] == metadata | {
            "source": messages.DEFAULT_FEED_LABEL,
            "ingestion_timestamp": fetched_at.isoformat(timespec="microseconds"),
        }


def test_flat_producer_publishes_every_usable_state(spark, data_dir, answered_polls):
    published = rows(streams.stream_flat_producer(spark, data_dir))
    assert sorted(
        (message["poll_id"], message["state_index"]) for message in published
    ) == sorted(
        (poll_id, index)
        for poll_id, (*_, flights) in answered_polls.items()
        for index in flights
    )
    for message in published:
        fetched_at, _, flights = answered_polls[message["poll_id"]]
        flight = flights[message["state_index"]]
        string_fields = {
            name: flight[name] or "" for name in ("icao24", "origin_country", "squawk")
        }
        expected = flight | string_fields | {"ingestion_source": "streaming"}
        iso_timestamp = fetched_at.isoformat(timespec="microseconds")
        assert json.loads(message["payload"]) == expected | {
            "ingestion_timestamp": iso_timestamp
        }
        expected["ingestion_timestamp"] = fetched_at
        assert all(
            message[name] == expected[name] for name in RAW.names if name in message
        )
