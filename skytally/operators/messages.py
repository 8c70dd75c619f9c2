"""Serialize and parse the two message formats: envelope (a whole poll) and flat (a single report)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import records
from skytally.functions.documents import parse_json_sql, to_json_sql
from skytally.functions.sql_text import case_when_sql, array_size_sql, struct_sql
from skytally.operators import polls
from skytally.operators.frames import with_fields, with_value
from skytally.schemas import RAW, REPORT

SUBSCRIBER_JOB = "stream_subscriber"
DEFAULT_FEED_LABEL = "state-feed"

# Sort key that orders deliveries by arrival.
DELIVERY_ORDER = ("received_at", "delivery_id")

# Flat messages use '' instead of null in these fields.
_EMPTY_WHEN_NULL = ("icao24", "origin_country", "squawk")

# An envelope's flights use received_at as their ingestion timestamp. Its own metadata is ignored.
_ENVELOPE_STAMP = records.ingestion_metadata("streaming", "received_at")
_ENVELOPE_DRAFTS = records.parse_staged_records(
    "payload", REPORT, "struct<flights: array<{}>>", "coalesce({}.flights, array())"
)
_ENVELOPE_LOAD = records.validate_load(_ENVELOPE_DRAFTS, REPORT, _ENVELOPE_STAMP)
_FLAT_LOAD = records.validate_load(
    records.parse_staged_records("payload", RAW, "{}", "array({})"), RAW
)


def pack_envelopes(
    snapshots: DataFrame, feed_label: str = DEFAULT_FEED_LABEL
) -> DataFrame:
    """Build one envelope message per poll that has states, even if none of them is usable."""
    source_fields = "source, 'streaming' AS ingestion_type"
    metadata = (
        f"struct({source_fields}, api_timestamp, fetched_at AS ingestion_timestamp,"
        " size(usable) AS flight_count)"
    )
    flights = f"transform(usable, state -> {struct_sql(records.extract_state_fields('state'))})"
    return (
        polls.parse_polls(snapshots)
        .filter(f"{array_size_sql('states')} > 0")
        .withColumns(
            {
                "usable": F.expr(records.filter_complete_states("states")),
                "source": F.lit(feed_label),
            }
        )
        .selectExpr(
            "poll_id",
            "poll_id AS message_id",
            "fetched_at AS publish_time",
            f"struct({source_fields}, string(size(usable)) AS flight_count) AS attributes",
            f"{to_json_sql(struct_sql({'metadata': metadata, 'flights': flights}))} AS payload",
        )
    )


def pack_flat(snapshots: DataFrame) -> DataFrame:
    """Build one message per usable state, with ingestion metadata so it loads by field name alone."""
    fields = records.extract_state_fields("state") | records.ingestion_metadata(
        "streaming", "fetched_at"
    )
    fields |= {name: f"coalesce({fields[name]}, '')" for name in _EMPTY_WHEN_NULL}
    return polls.extract_usable_states(snapshots).selectExpr(
        "poll_id",
        "state_index",
        "xxhash64(poll_id, state_index) AS message_id",
        "fetched_at AS publish_time",
        f"{to_json_sql(struct_sql(fields))} AS payload",
    )


def _unpack_deliveries(deliveries: DataFrame, load_expr: str) -> DataFrame:
    outcome_cases = [("error IS NOT NULL", "REJECTED"), ("size(records) = 0", "EMPTY")]
    return (
        with_fields(deliveries, load_expr)
        .selectExpr(
            "*",
            f"{case_when_sql(outcome_cases, 'LOADED')} AS outcome",
            "if(error IS NULL, size(records), 0L) AS rows_loaded",
            "if(error IS NULL, NULL, payload) AS rejected_payload",
        )
        .drop("payload", "attributes")
    )


def unpack_envelopes(deliveries: DataFrame) -> DataFrame:
    """Add ``records``, ``error``, ``outcome``, ``rows_loaded`` and ``rejected_payload``.

    The outcome is LOADED, EMPTY or REJECTED. One invalid flight rejects the whole delivery.
    """
    return _unpack_deliveries(deliveries, _ENVELOPE_LOAD)


def unpack_flat(deliveries: DataFrame) -> DataFrame:
    """Like :func:`unpack_envelopes`, for flat messages. Preserves the producer's ingestion metadata."""
    return _unpack_deliveries(deliveries, _FLAT_LOAD)


def unpack_by_format(deliveries: DataFrame) -> DataFrame:
    """Unpack each delivery by its ``message_format`` (ENVELOPE or FLAT), rejecting other formats."""
    load_expr = f"""
        CASE message_format WHEN 'ENVELOPE' THEN {_ENVELOPE_LOAD}
                            WHEN 'FLAT' THEN {_FLAT_LOAD}
                            ELSE struct(NULL AS records, 'UNKNOWN_FORMAT' AS error) END
    """
    return _unpack_deliveries(deliveries, load_expr)


def unpack_mixed(deliveries: DataFrame) -> DataFrame:
    """Infer each delivery's ``message_format`` from its fields, and unpack it accordingly."""
    # Parsing as variant distinguishes an explicit null from a missing field.
    format_cases = [
        ("{0}.flights IS NOT NULL", "ENVELOPE"),
        ("{0}.icao24 IS NOT NULL", "FLAT"),
    ]
    marker_schema = "struct<flights: variant, icao24: variant>"
    format_expr = f"coalesce({parse_json_sql('payload', marker_schema, case_when_sql(format_cases))}, 'UNKNOWN')"
    return unpack_by_format(with_value(deliveries, "message_format", format_expr))


def validate_envelope_records(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery, with per-flight validation results in ``judged``."""
    validation_expr = records.validate_records(
        _ENVELOPE_DRAFTS, REPORT, _ENVELOPE_STAMP
    )
    return with_value(deliveries, "judged", validation_expr).select(
        "message_id", *DELIVERY_ORDER, "judged"
    )


def extract_raw_rows(unpacked: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode accepted deliveries into raw rows, with an ``arrival`` sort key."""
    return (
        unpacked.filter("error IS NULL")
        .selectExpr(
            *passthrough_cols,
            *DELIVERY_ORDER,
            "posexplode(records) AS (position, record)",
        )
        .selectExpr(
            "record.*",
            f"{struct_sql([*DELIVERY_ORDER, 'position'])} AS arrival",
            *passthrough_cols,
        )
    )


def rejected_deliveries(unpacked: DataFrame) -> DataFrame:
    return unpacked.filter("error IS NOT NULL").drop("records")


def build_audit_entries(unpacked: DataFrame) -> DataFrame:
    """Build one audit entry per loaded or rejected delivery, skipping empty deliveries."""
    return unpacked.filter("outcome != 'EMPTY'").selectExpr(
        "delivery_id",
        "message_id",
        "received_at AS execution_timestamp",
        f"'{SUBSCRIBER_JOB}' AS pipeline",
        "rows_loaded AS record_count",
        "if(error IS NULL, 'SUCCESS', 'FAILED') AS status",
        "error AS error_message",
    )
