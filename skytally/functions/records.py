"""SQL expression builders that parse and validate JSON position reports into table rows.

A loader first parses a report into a *staged record*: a struct with the raw table's field names, in
which numbers and epoch times are doubles, NaN marks an unparseable number, and all other fields are
still strings. A staged record then yields either a typed row or a validation error that rejects the
entire load.
"""

from collections.abc import Mapping

from pyspark.sql.types import StructField, StructType

from skytally.functions.documents import parse_json_sql
from skytally.functions.sql_text import case_when_sql, array_size_sql, let, struct_sql
from skytally.schemas import BOOLEAN, DOUBLE, RAW_REQUIRED, REPORT, STRING

# The feed sends each state vector as an array of at least 17 elements. These indices locate the
# report's columns, in table order.
STATE_LENGTH = 17
STATE_FIELD_INDICES = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14)

_EPOCH_TIME_FIELDS = ("time_position", "last_contact")
_VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

_TRIM_PATTERN = r"(?U)\A\s+|\s+\z"
_DECIMAL_CHARS_PATTERN = r"\A[-+.0-9eE]++\z"
_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def is_complete_state(state: str) -> str:
    return f"{array_size_sql(state)} >= {STATE_LENGTH}"


def filter_complete_states(states: str) -> str:
    return f"filter({states}, state -> {is_complete_state('state')})"


def extract_state_fields(state: str) -> dict[str, str]:
    """Map column names to the elements of a complete state vector, trimming only the callsign."""
    fields = {}
    for field, index in zip(REPORT, STATE_FIELD_INDICES):
        item = f"{state}[{index}]"
        fields[field.name] = (
            f"CAST({item} AS string)" if field.dataType == STRING else item
        )
    callsign = f"coalesce({fields['callsign']}, '')"
    return fields | {"callsign": f"regexp_replace({callsign}, r'{_TRIM_PATTERN}', '')"}


def ingestion_metadata(source: str, timestamp: str) -> dict[str, str]:
    """Return the source and timestamp fields that identify the load a report came from."""
    return {"ingestion_source": f"'{source}'", "ingestion_timestamp": timestamp}


def _is_numeric_field(field: StructField) -> bool:
    return field.dataType == DOUBLE or field.name in _EPOCH_TIME_FIELDS


def build_staged_record(values: Mapping[str, str], schema: StructType) -> str:
    """Build a staged record from string values. Quoted numbers are accepted."""

    def to_double(text: str) -> str:
        # The cast alone would also accept other Java numeric literals, such as 12f and 0x1p3.
        cast = f"CASE WHEN {text} RLIKE r'{_DECIMAL_CHARS_PATTERN}' THEN try_cast({text} AS double) END"
        return f"CASE WHEN {text} IS NOT NULL THEN coalesce({cast}, CAST('NaN' AS double)) END"

    return struct_sql(
        {
            f.name: (
                to_double(values[f.name]) if _is_numeric_field(f) else values[f.name]
            )
            for f in schema
        }
    )


def parse_staged_records(
    text: str, schema: StructType, ddl_template: str, projection: str = "{}"
) -> str:
    """Parse a JSON document with named fields into staged records, or null if it is malformed.

    ``ddl_template`` is the document's type, with ``{}`` for the record type. ``projection`` selects
    the record array, with ``{}`` for the document. Numeric fields are first parsed as doubles,
    which is twice as fast. If that fails, the document is parsed again with all values as strings.
    """

    def parse_as(numeric_type: str) -> str:
        fields = (
            f"{f.name}: {numeric_type if _is_numeric_field(f) else 'string'}"
            for f in schema
        )
        return parse_json_sql(
            text, ddl_template.format(f"struct<{', '.join(fields)}>"), projection
        )

    staged_record = build_staged_record(
        {name: f"texts.{name}" for name in schema.names}, schema
    )
    return f"coalesce({parse_as('double')}, transform({parse_as('string')}, texts -> {staged_record}))"


def _parse_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp. A missing offset means UTC, not the session time zone."""
    return (
        rf"try_cast(CASE WHEN {text} RLIKE r'{_ISO_TIME_PATTERN}{_ISO_OFFSET_PATTERN}\z' THEN {text}"
        rf" WHEN {text} RLIKE r'{_ISO_TIME_PATTERN}\z' THEN {text} || 'Z' END AS timestamp)"
    )


def _cast_field(value: str, field: StructField) -> str:
    if field.name in _EPOCH_TIME_FIELDS:
        return f"timestamp_micros(try_cast(rint({value} * 1e6) AS long))"
    if field.name == "ingestion_timestamp":
        return _parse_iso_timestamp(value)
    if field.dataType == BOOLEAN:
        return f"(CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END)"
    return value


def _is_invalid_value(value: str, field: StructField) -> str:
    """Build a predicate for invalid values. NaN sorts above infinity, so range checks catch it."""
    if field.name in _EPOCH_TIME_FIELDS:
        return "{0} < {1} OR {0} > {2}".format(value, *_VALID_EPOCH_RANGE)
    if field.dataType == DOUBLE:
        return f"abs({value}) >= CAST('Infinity' AS double)"
    return f"{value} IS NOT NULL AND {_cast_field(value, field)} IS NULL"


def get_validation_error(record: str, schema: StructType) -> str:
    """Build SQL for a staged record's first error as ``REASON: column``, or null if it is valid."""
    missing_cases = [
        (f"{record}.{name} IS NULL", f"MISSING_REQUIRED: {name}")
        for name in schema.names
        if name in RAW_REQUIRED
    ]
    invalid_cases = [
        (
            _is_invalid_value(f"{record}.{field.name}", field),
            f"UNFIT_VALUE: {field.name}",
        )
        for field in schema
        if field.dataType != STRING
    ]
    return case_when_sql(missing_cases + invalid_cases)


def _build_typed_row(schema: StructType, extra_fields: Mapping[str, str] | None) -> str:
    typed_fields = {
        field.name: _cast_field(f"record.{field.name}", field) for field in schema
    }
    return struct_sql(typed_fields | (extra_fields or {}))


def validate_records(
    staged_records: str, schema: StructType, extra_fields: Mapping[str, str]
) -> str:
    """Map non-null staged records to ``(record_index, row, reason)``. Valid rows have no reason."""
    result_fields = {
        "record_index": "i",
        "row": _build_typed_row(schema, extra_fields),
        "reason": get_validation_error("record", schema),
    }
    results = f"transform({staged_records}, (record, i) -> if(record IS NULL, NULL, {struct_sql(result_fields)}))"
    return f"filter({results}, judged -> judged IS NOT NULL)"


def validate_load(
    staged_records: str,
    schema: StructType,
    extra_fields: Mapping[str, str] | None = None,
) -> str:
    """Validate a load into ``(records, error)``: typed rows including ``extra_fields``, and the
    first validation error. The rows must not be used if ``error`` is set.
    """
    errors = f"transform(drafts, record -> {get_validation_error('record', schema)})"
    first_error = f"get(filter({errors}, found -> found IS NOT NULL), 0)"
    result_fields = {
        "records": f"transform(drafts, record -> {_build_typed_row(schema, extra_fields)})",
        "error": f"CASE WHEN drafts IS NULL THEN 'BAD_JSON' ELSE {first_error} END",
    }
    return let("drafts", staged_records, struct_sql(result_fields))
