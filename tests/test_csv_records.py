"""Tests for validating and parsing staged CSV records. All malformed text is synthetic."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col
from tests.samples import INF, NAN, as_float32
from wristflow.functions.clock import is_valid_timestamp
from wristflow.schema import LABEL


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


VALID_FIELD_CASES = {
    "speed": {
        "1e-3": as_float32(0.001),
        "-.5": -0.5,
        "+2.": 2.0,
        '"3"': 3.0,
        "NaN": NAN,
        "Inf": INF,
        '"-Inf"': -INF,
        "": None,
        '""': None,
    },
    "stamp": {
        "2024-02-29 23:59:59.999999": utc_datetime(2024, 2, 29, 23, 59, 59, 999999),
        "2024-01-01T00:00:00Z": utc_datetime(2024, 1, 1),
        '"2024-01-01 02:00:00.5+02:00"': utc_datetime(2024, 1, 1, 0, 0, 0, 500000),
        "1969-12-31T19:30:00-04:30": utc_datetime(1970, 1, 1),
        "": None,
    },
    LABEL: {
        '"Eat, Drink"': "Eat, Drink",
        '"say ""hi"""': 'say "hi"',
        "null": "null",
        " ": " ",
        " Desk\tWork ": " Desk\tWork ",
        "back\\slash\\": "back\\slash\\",
        "散歩 🚶" * 3000: "散歩 🚶" * 3000,
        '""': None,
    },
}


def test_timestamp_pattern_accepts_only_valid_calendar_dates(spark):
    def is_valid_date(*parts):
        try:
            return bool(date(*parts))
        except ValueError:
            return False

    years = (0, 1900, 1996, 2000, 2023, 2024, 2100, 2400)
    days = [
        (year, month, day) for year in years for month in range(14) for day in range(33)
    ]
    rows = [
        ("{:04}-{:02}-{:02} 00:00:00".format(*day), is_valid_date(*day)) for day in days
    ]
    df = spark.createDataFrame(rows, "text string, is_real boolean")
    assert df.filter(is_valid_timestamp(col("text")) != col("is_real")).collect() == []
