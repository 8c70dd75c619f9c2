"""Builders for test input rows. All aircraft, messages and malformed payloads are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.operators.frames import create_local_df
from skytally.schemas import RAW, REPORT

# A Monday.
START = datetime(2024, 1, 1, tzinfo=UTC)
DAY = 86_400


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_report(
    time: float | None = 0, stamp: float | None = None, **overrides
) -> dict:
    """Build a raw row for an aircraft cruising over Europe, ``time`` seconds after ``START``."""
    return {
        "icao24": "a00001",
        "callsign": "TST100",
        "origin_country": "X",
        "time_position": timestamp_at(time),
        "last_contact": timestamp_at((time or 0) + 1),
        "longitude": 10.0,
        "latitude": 50.0,
        "baro_altitude": 10000.0,
        "on_ground": False,
        "velocity": 230.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "geo_altitude": 10050.0,
        "squawk": "0421",
        "ingestion_source": "batch",
        "ingestion_timestamp": timestamp_at(
            (time or 0) + 5 if stamp is None else stamp
        ),
    } | overrides


def record(time: float | None = 0, stamp: float | None = None, **overrides) -> dict:
    """Build a report with all 16 fields in their JSON representation."""
    return as_record(make_report(time, stamp)) | overrides


def as_record(row: dict) -> dict:
    epoch_times = {
        name: row[name].timestamp()
        for name in ("time_position", "last_contact")
        if row[name]
    }
    integer_times = {
        name: int(time) for name, time in epoch_times.items() if time.is_integer()
    }
    return (
        row
        | epoch_times
        | integer_times
        | {"ingestion_timestamp": row["ingestion_timestamp"].isoformat()}
    )


def as_state(fields: dict) -> list:
    *leading, geo_altitude, squawk = (fields.get(name) for name in REPORT.names)
    return [*leading, [1, 2], geo_altitude, squawk, False, 0]


def make_state(time: float | None = 0, **overrides) -> list:
    return as_state(record(time, **overrides))


def make_poll(poll_id: int, states: list | None = None, **overrides) -> dict:
    return {
        "poll_id": poll_id,
        "run_id": 1,
        "poll_mode": "batch",
        "fetched_at": timestamp_at(poll_id * 15.000001),
        "http_status": 200,
        "body": json.dumps({"time": 1704067200, "states": states}),
    } | overrides


def make_envelope(*flights: dict) -> str:
    reports = [
        {k: v for k, v in flight.items() if not k.startswith("ingestion")}
        for flight in flights
    ]
    return json.dumps({"metadata": {"flight_count": len(flights)}, "flights": reports})


def make_delivery(delivery_id: int, payload: str | dict | None, **overrides) -> dict:
    return {
        "delivery_id": delivery_id,
        "message_id": 100 + delivery_id,
        "publish_time": timestamp_at(delivery_id * 10),
        "received_at": timestamp_at(delivery_id * 10 + 0.5),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    } | overrides


def make_df(spark, rows: list[dict], schema=RAW):
    return create_local_df(spark, rows, schema)


def write_landing_file(landing_dir: Path, rows: list[dict], schema=RAW) -> str:
    """Write a Parquet file to a landing directory with a later mtime than all existing files."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    temp_path = landing_dir / f"_{file_index}"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
    mtime = START.timestamp() + file_index
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(landing_dir / f"{file_index:04d}.parquet")
    return str(landing_dir)
