"""Explicit schemas for the landed inputs and core tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, followed by ``columns`` in the order given."""
    return StructType(
        [*(base or ()), *(StructField(col, dtype) for col, dtype in columns.items())]
    )


# An aircraft's state at a point in time. Positions are degrees, altitudes metres and speeds m/s.
REPORT = struct(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=TIMESTAMP,
    last_contact=TIMESTAMP,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    geo_altitude=DOUBLE,
    squawk=STRING,
)

# Natural key of a report. Not enforced in the raw table, where each load may add another version.
REPORT_KEY = ("icao24", "time_position")

# Feature columns that describe flight behaviour.
FEATURES = ("velocity", "baro_altitude", "vertical_rate")

RAW = struct(REPORT, ingestion_source=STRING, ingestion_timestamp=TIMESTAMP)
RAW_REQUIRED = ("icao24", "origin_country", "ingestion_source", "ingestion_timestamp")

LABELLED = struct(
    RAW,
    speed_category=STRING,
    altitude_zone=STRING,
    geographic_region=STRING,
    hour_of_day=LONG,
    day_of_week=LONG,
    data_quality_flag=STRING,
)
CLEANED = struct(LABELLED, processed_at=TIMESTAMP)

ACTIVITY_LOG = struct(
    execution_timestamp=TIMESTAMP,
    pipeline=STRING,
    record_count=LONG,
    status=STRING,
    error_message=STRING,
)
ACTIVITY_LOG_REQUIRED = ("execution_timestamp", "pipeline", "status")

# An audit entry also references its poll or delivery, if any.
AUDIT_ENTRY = struct(ACTIVITY_LOG, poll_id=LONG, delivery_id=LONG, message_id=LONG)

# One landed API response.
SNAPSHOT = struct(
    poll_id=LONG,
    run_id=LONG,
    poll_mode=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

# A published message and a single delivery of it. Redeliveries share the same message_id.
MESSAGE = struct(
    message_id=LONG,
    publish_time=TIMESTAMP,
    attributes=struct(source=STRING, ingestion_type=STRING, flight_count=STRING),
    payload=STRING,
)
DELIVERY = struct(MESSAGE, delivery_id=LONG, received_at=TIMESTAMP)

# One archived batch load: a JSON array of raw records.
ARCHIVE_FILE = struct(object_path=STRING, written_at=TIMESTAMP, content=STRING)
