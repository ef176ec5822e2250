"""Serialization, parsing and validation of the topic's JSON sample payloads.

A payload is one JSON object. Each sensor field is absent, null or of the expected type: timestamp
and text fields are strings, and a measurement is a number, ``"NaN"``, ``"Infinity"`` or
``"-Infinity"``. Other fields are ignored. ``from_json`` alone is too permissive, so this module
adds stricter validation. A message is reparsed only if the first parse is inconclusive.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    md5,
    to_json,
    when,
)

from wristflow.functions.clock import is_valid_timestamp, parse_timestamp_sql
from wristflow.schema import MEASUREMENTS, SENSOR_COLUMNS, STAMP, TEXT_COLUMNS

_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CORRUPT_RECORD_COLUMN = "_unreadable_payload"
_SENTINEL_FIELD = "_payload_seal"
_READ_OPTIONS = {
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_RAW_FIELDS_DDL = ", ".join(
    f"{name} {'float' if name in MEASUREMENTS else 'string'}" for name in SENSOR_COLUMNS
)


def to_payload() -> Column:
    """Serialize the sensor columns to JSON, preserving microseconds, NaN and infinite values."""
    return to_json(expr(f"struct({', '.join(SENSOR_COLUMNS)})"), _WRITE_OPTIONS)


def parse_payload(payload_col: str, special_numbers: bool = False) -> Column:
    """Parse a payload column, rejecting NaN and infinite values unless ``special_numbers`` is set.

    ``from_json`` stops after the first value and ignores trailing content. To detect such content,
    the payload is wrapped in an array between two sentinels. The sentinels contain the payload's
    digest, so the payload cannot forge one and close the array early.
    """
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), md5(payload_col), lit('"}'))
    items = (sentinel, lit(","), col(payload_col), lit(","), sentinel)
    wrapped = concat(lit('{"items":['), *items, lit("]}"))
    schema = f"items array<struct<{_RAW_FIELDS_DDL}, {_SENTINEL_FIELD} string>>, {_CORRUPT_RECORD_COLUMN} string"
    options = {**_READ_OPTIONS, "allowNonNumericNumbers": special_numbers}
    return from_json(wrapped, schema, options)


def reparse_with_special_numbers(payload_col: str, parsed_col: str) -> Column:
    """Keep a successful parse, or retry allowing quoted non-finite values such as ``"NaN"``."""
    return when(isnull(f"{parsed_col}.{_CORRUPT_RECORD_COLUMN}"), col(parsed_col)).when(
        _has_valid_special_numbers(payload_col),
        parse_payload(payload_col, special_numbers=True),
    )


def validate_payload(payload_col: str, parsed_col: str) -> Column:
    """Return the parsed struct for ``sample_fields_sql``, or null if the payload is invalid."""
    header, record, trailer = (f"get({parsed_col}.items, {i})" for i in range(3))
    checks = (
        expr(
            f"{parsed_col}.{_CORRUPT_RECORD_COLUMN} IS NULL AND size({parsed_col}.items) = 3"
        ),
        expr(
            f"{header}.{_SENTINEL_FIELD} = {trailer}.{_SENTINEL_FIELD} AND {trailer}.{_SENTINEL_FIELD} = md5({payload_col})"
        ),
        coalesce(is_valid_timestamp(expr(f"{record}.{STAMP}")), lit(True)),
        *(
            _is_json_string(payload_col, name, f"{record}.{name}")
            for name in TEXT_COLUMNS
        ),
    )
    return when(reduce(and_, checks), expr(record))


def sample_fields_sql(validated_col: str) -> list[str]:
    """Return SQL expressions for the twenty sensor columns of a ``validate_payload`` result."""
    fields = {name: f"{validated_col}.{name}" for name in SENSOR_COLUMNS}
    fields[STAMP] = parse_timestamp_sql(fields[STAMP])
    return [f"{sql} AS {name}" for name, sql in fields.items()]


def _is_json_string(payload_col: str, field_name: str, value_sql: str) -> Column:
    """Return false if a text field contains a JSON number, boolean, array or object.

    Spark coerces those values to JSON strings. Parsing as a variant preserves the original type.
    """
    is_ambiguous = f"instr('-0123456789[{{', left({value_sql}, 1)) > 0 OR {value_sql} IN ('true', 'false')"
    json_type = f"schema_of_variant(from_json({payload_col}, '{field_name} variant').{field_name})"
    return expr(f"IF({is_ambiguous}, {json_type} = 'STRING', true)")


def _has_valid_special_numbers(payload_col: str) -> Column:
    """Return false for an unquoted ``NaN`` or a ``"+INF"``, which Spark accepts like ``"NaN"``."""
    string_schema = ", ".join(
        f"{name} string" for name in (*MEASUREMENTS, _CORRUPT_RECORD_COLUMN)
    )
    string_fields = from_json(col(payload_col), string_schema, _READ_OPTIONS)
    return ~to_json(string_fields).rlike(
        rf'"(?:{_CORRUPT_RECORD_COLUMN}|[+-]INF|\+Infinity)"'
    )
