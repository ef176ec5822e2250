"""Date and time expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import last_day, timestamp_micros, unix_date

from wristflow.functions.values import quoted

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3_600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS

# Match a valid YYYY-MM-DD hh:mm:ss timestamp with optional T separator, fractional seconds and
# time zone. A cast would also accept a bare year or date and fill in defaults, which hides
# truncated values.
_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
TIMESTAMP_PATTERN = f"{_DATE}[ T]{_TIME}(?:{_ZONE})?"


def utc_date(col_name: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({quoted(col_name)}) / 86400)))"
    )


def utc_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the UTC hour."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({quoted(col_name)}) / 3600) * 3600)"
    )


def next_utc_month(col_name: str) -> Column:
    """Return the start of the next UTC month for a timestamp column."""
    first_day = unix_date(last_day(utc_date(col_name))).cast("bigint") + 1
    return timestamp_micros(first_day * DAY_MICROS)


def is_valid_timestamp(column: Column) -> Column:
    """Check whether the entire string matches ``TIMESTAMP_PATTERN``."""
    return column.rlike(rf"\A{TIMESTAMP_PATTERN}\z")


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string matching ``TIMESTAMP_PATTERN``, defaulting to UTC."""
    has_timezone = f"endswith({expr}, 'Z') OR substr({expr}, -6, 1) IN ('+', '-')"
    return f"try_cast(IF({has_timezone}, {expr}, concat({expr}, 'Z')) AS timestamp)"
