"""Fuzz tests comparing CSV record and JSON payload parsing with pure-Python reference parsers."""

import csv
import json
import random
import re
from datetime import datetime, timezone

from pyspark.sql.functions import unix_micros

from tests.compare import assert_same_rows
from tests.samples import NAN, as_float32, make_csv_line, make_payload, sample
from wristflow.operators.cleaning import parse_records
from wristflow.operators.messages import decode_messages
from wristflow.schema import LABEL, MEASUREMENTS, SENSOR_COLUMNS, STAMP

TIMESTAMP_REGEX = (
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
)
NUMBER_REGEX = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf"
FUZZ_FRAGMENTS = [
    *'",:.-+ eTZ019{}[]\\\t',
    '""',
    "NaN",
    "Inf",
    "null",
    "true",
    "é",
    "}],",
]


def mutate_texts(texts: list[str], count: int) -> list[str]:
    rng = random.Random(11)

    def mutate(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 0, 1, 1, 2, 5])
        return text[:start] + rng.choice(FUZZ_FRAGMENTS + [""] * 5) + text[end:]

    mutated_once = [mutate(text) for text in rng.choices(texts, k=count)]
    return sorted({*mutated_once, *map(mutate, mutated_once)})


def parse_epoch_micros(text: str) -> int:
    if not re.fullmatch(TIMESTAMP_REGEX, text):
        raise ValueError(text)
    timestamp = datetime.fromisoformat(text)
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    if abs(timestamp.utcoffset().total_seconds()) > 18 * 3600:
        raise ValueError(text)
    return (
        int(timestamp.replace(microsecond=0).timestamp()) * 10**6
        + timestamp.microsecond
    )


def parse_csv_field(name: str, text: str):
    if text and name in MEASUREMENTS:
        if not re.fullmatch(NUMBER_REGEX, text):
            raise ValueError(text)
        return as_float32(float(text))
    return parse_epoch_micros(text) if text and name == STAMP else text or None


def read_record(line: str) -> list:
    [fields] = csv.reader([line], strict=True)
    return [parse_csv_field(*pair) for pair in zip(SENSOR_COLUMNS, fields, strict=True)]


def parse_json_value(name: str, value):
    if value is None:
        return None
    if name not in MEASUREMENTS and isinstance(value, str):
        return parse_epoch_micros(value) if name == STAMP else value
    is_number = type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity")
    if name in MEASUREMENTS and is_number:
        return as_float32(float(value))
    raise ValueError(value)


def read_payload(text: str) -> list:
    # Unquoted NaN and Infinity are invalid JSON; parse_constant=int makes them raise ValueError.
    body = json.loads(text, parse_constant=int)
    if not isinstance(body, dict):
        raise ValueError(text)
    return [parse_json_value(name, body.get(name)) for name in SENSOR_COLUMNS]


def assert_matches_reference_parser(
    result_df, texts: list[str], reference_parser
) -> None:
    expected = []
    for text in texts:
        try:
            expected.append((text, *reference_parser(text)))
        except (ValueError, csv.Error):
            continue
    assert len(texts) / 20 < len(expected) < len(texts) / 1.5
    actual_df = result_df.withColumn(STAMP, unix_micros(STAMP))
    assert_same_rows(actual_df.select("text", *SENSOR_COLUMNS), expected)


def test_fuzzed_records_match_reference_parser(spark):
    quoted_fields = {
        STAMP: '"2024-02-29T10:00:00.25+02:00"',
        "speed": '"1e-3"',
        LABEL: '"Eat, Drink"',
    }
    texts = mutate_texts(
        [make_csv_line(), make_csv_line(yaw="", roll="-Inf", **quoted_fields)], 8000
    )
    lines_df = spark.createDataFrame(
        [(text, text) for text in texts], ["text", "line_text"]
    )
    assert_matches_reference_parser(parse_records(lines_df), texts, read_record)


def test_fuzzed_payloads_match_reference_parser(spark):
    short_payload = '{"stamp": "2024-02-29 10:00:00", "speed": "NaN", "battery_state": "1", "x": [2]}'
    texts = mutate_texts(
        [
            make_payload(sample(roll=NAN, yaw=None)),
            short_payload,
            '{"location_type": "null"}',
        ],
        8000,
    )
    rows = [(1, text, text) for text in texts]
    decoded_df = decode_messages(
        spark.createDataFrame(rows, ["sample_id", "text", "payload"])
    )
    assert_matches_reference_parser(
        decoded_df.filter("status = 'ok'"), texts, read_payload
    )
