"""SQL expression builders for strict JSON parsing and lossless JSON serialization."""

import secrets

from skytally.functions.sql_text import let

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "damaged", "allowSingleQuotes": "false"}
_SENTINEL_FIELD = secrets.token_hex(8)


def _options_map_sql(options: dict[str, str]) -> str:
    escaped = (
        text.replace("'", r"\'") for option in options.items() for text in option
    )
    return "map('" + "', '".join(escaped) + "')"


def parse_json_sql(text: str, schema_ddl: str, projection: str = "{}") -> str:
    """Build SQL that parses ``text``, yielding null unless it is one valid ``schema_ddl`` document.

    ``projection`` is a SQL template applied to the result, with ``{}`` for the parsed document.

    On its own, ``from_json`` ignores content after the first value and returns partial results for
    malformed input. Wrapping the text in an envelope detects both cases. The envelope is a map, so
    injected fields show up as extra keys, and it ends with a random sentinel key that the input
    cannot guess.
    """
    envelope = f"""concat('{{"parts":{{"documents":[', {text}, '],"{_SENTINEL_FIELD}":[]}}}}')"""
    envelope_ddl = f"parts map<string, array<{schema_ddl}>>, damaged string"
    document = "frame.parts['documents'][0]"
    is_valid = (
        f"frame.damaged IS NULL AND map_keys(frame.parts) <=> array('documents', '{_SENTINEL_FIELD}')"
        f" AND size(frame.parts['documents']) = 1 AND {document} IS NOT NULL"
    )
    return let(
        "frame",
        f"from_json({envelope}, '{envelope_ddl}', {_options_map_sql(_PARSE_OPTIONS)})",
        f"CASE WHEN {is_valid} THEN {projection.format(document)} END",
    )


def to_json_sql(value: str) -> str:
    """Build SQL that writes JSON with explicit nulls and microsecond ISO-8601 UTC timestamps."""
    return f"to_json({value}, {_options_map_sql(JSON_WRITE_OPTIONS)})"
