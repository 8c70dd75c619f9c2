"""Parsing of landed API responses. Each poll is one load and is validated without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import records
from skytally.functions.clock import format_compact_utc
from skytally.functions.documents import parse_json_sql, to_json_sql
from skytally.functions.sql_text import case_when_sql, array_size_sql, let, struct_sql
from skytally.operators.frames import broadcast_if_small, with_fields, with_value
from skytally.schemas import REPORT

BATCH_JOB = "batch_ingestion"
NO_FLIGHTS_WARNING = "No flights returned from API"

# Sort key that orders polls chronologically.
POLL_ORDER = ("fetched_at", "poll_id")

_BATCH_STAMP = records.ingestion_metadata("batch", "fetched_at")
_STATE_DRAFT = records.build_staged_record(
    records.extract_state_fields("state"), REPORT
)


def filter_new_polls(snapshots: DataFrame, processed: DataFrame) -> DataFrame | None:
    """Return the polls whose ``poll_id`` is not in ``processed``, or None if there are none.

    Only ids are compared. A range filter on the new ids lets Parquet skip old response bodies,
    and no bodies are shuffled as long as the new ids are few enough to broadcast.
    """
    processed_ids = processed.select("poll_id").dropna()
    new_ids = broadcast_if_small(
        snapshots.select("poll_id").join(processed_ids, "poll_id", "anti")
    )
    min_id, max_id = new_ids.agg(F.min("poll_id"), F.max("poll_id")).first()
    if min_id is None:
        return None
    return snapshots.filter(F.col("poll_id").between(min_id, max_id)).join(
        new_ids, "poll_id", "semi"
    )


def _parse_response_expr(fields_ddl: str) -> str:
    """Build SQL that parses the JSON body of an HTTP 200 response and is null otherwise."""
    return f"CASE WHEN http_status = 200 THEN {parse_json_sql('body', f'struct<{fields_ddl}>')} END"


def with_failed_flag(snapshots: DataFrame) -> DataFrame:
    """Add a ``failed`` flag to each poll without parsing its states."""
    return with_value(
        snapshots, "failed", f"{_parse_response_expr('time: string')} IS NULL"
    )


def find_malformed_responses(snapshots: DataFrame) -> DataFrame:
    """Return rejects table rows for HTTP 200 responses that are not one complete JSON object."""
    return (
        with_failed_flag(snapshots.filter("http_status = 200"))
        .filter("failed")
        .selectExpr(
            "poll_id AS message_id",
            "fetched_at AS received_at",
            "'BAD_JSON' AS error",
            "body AS rejected_payload",
        )
    )


def parse_polls(snapshots: DataFrame, element_type: str = "variant") -> DataFrame:
    """Add ``api_timestamp``, ``states`` and ``failure`` (FETCH_FAILED, BAD_JSON or null).

    Parsing state elements as variants lets them be serialised again as received. Parsing them as
    strings makes them faster to cast.
    """
    response_sql = _parse_response_expr(
        f"time: variant, states: array<array<{element_type}>>"
    )
    failure_sql = case_when_sql(
        [
            ("http_status IS DISTINCT FROM 200", "FETCH_FAILED"),
            ("response IS NULL", "BAD_JSON"),
        ]
    )
    return with_value(snapshots, "response", response_sql).selectExpr(
        "* EXCEPT (response)",
        "try_cast(response.time AS long) AS api_timestamp",
        "response.states",
        f"{failure_sql} AS failure",
    )


def extract_usable_states(snapshots: DataFrame) -> DataFrame:
    """Return one row per complete ``state``, with its poll and ``state_index`` within that poll."""
    return (
        parse_polls(snapshots)
        .selectExpr(*POLL_ORDER, "posexplode(states) AS (state_index, state)")
        .filter(records.is_complete_state("state"))
    )


def validate_polls(snapshots: DataFrame) -> DataFrame:
    """Return one row per poll with its raw ``records`` and, if it is rejected, the ``error``."""
    states_sql = records.filter_complete_states("coalesce(states, array())")
    staged_sql = f"transform({states_sql}, state -> {_STATE_DRAFT})"
    return with_fields(
        parse_polls(snapshots, "string"),
        records.validate_load(staged_sql, REPORT, _BATCH_STAMP),
    ).selectExpr(*POLL_ORDER, "records", "coalesce(failure, error) AS error")


def validate_poll_records(snapshots: DataFrame) -> DataFrame:
    """Return one row per poll, with per-record validation results in ``judged``."""
    staged_sql = f"transform(states, state -> if({records.is_complete_state('state')}, {_STATE_DRAFT}, NULL))"
    validated_sql = records.validate_records(staged_sql, REPORT, _BATCH_STAMP)
    parsed = parse_polls(snapshots, "string")
    return with_value(parsed, "judged", validated_sql).select("poll_id", "judged")


def loaded_rows(validated_polls: DataFrame) -> DataFrame:
    """Return the raw rows of the polls that passed validation."""
    return validated_polls.filter("error IS NULL").selectExpr("inline(records)")


def build_audit_entries(validated_polls: DataFrame) -> DataFrame:
    """Build one audit entry per poll. A rejected poll counts the records it would have loaded."""
    is_empty = f"{array_size_sql('records')} = 0"
    status_sql = case_when_sql(
        [("error IS NOT NULL", "FAILED"), (is_empty, "WARNING")], "SUCCESS"
    )
    return validated_polls.selectExpr(
        "poll_id",
        "fetched_at AS execution_timestamp",
        f"'{BATCH_JOB}' AS pipeline",
        f"{array_size_sql('records')} AS record_count",
        f"{status_sql} AS status",
        f"coalesce(error, if({is_empty}, '{NO_FLIGHTS_WARNING}', NULL)) AS error_message",
    )


def build_archive_records(snapshots: DataFrame) -> DataFrame:
    """Return every record as received, valid or not, with its poll's archive file name."""
    archive_name = F.format_string(
        "batch/flights_%s.json", format_compact_utc("fetched_at")
    )
    record_sql = struct_sql(records.extract_state_fields("state") | _BATCH_STAMP)
    return (
        parse_polls(snapshots)
        .withColumn("archive_name", archive_name)
        .selectExpr(
            "poll_id",
            "archive_name",
            f"inline(transform({records.filter_complete_states('states')}, state -> {record_sql}))",
        )
    )


def find_rejected_content(snapshots: DataFrame) -> DataFrame:
    """Return each response and state that ingestion skips or rejects, with its reason and text."""
    error_sql = f"""
        CASE WHEN state_index IS NULL THEN failure
             WHEN state IS NULL THEN 'NULL_STATE'
             WHEN NOT {records.is_complete_state("state")} THEN 'SHORT_STATE'
             ELSE {let("record", _STATE_DRAFT, records.get_validation_error("record", REPORT))} END
    """
    states = parse_polls(snapshots, "string").selectExpr(
        "poll_id",
        "failure",
        "if(failure IS NULL, NULL, body) AS failed_body",
        "posexplode_outer(states) AS (state_index, state)",
    )
    return (
        with_value(states, "fault", error_sql)
        .filter("fault IS NOT NULL")
        .selectExpr(
            "poll_id",
            "state_index",
            "get(split(fault, ': '), 0) AS reason",
            "get(split(fault, ': '), 1) AS column_name",
            f"coalesce(failed_body, {to_json_sql('state')}) AS content",
        )
    )
