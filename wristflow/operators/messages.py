"""Convert between typed samples and keyed JSON topic messages. Supports streaming unless noted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from wristflow.functions import json_payloads
from wristflow.functions.clock import SECOND_MICROS, utc_hour
from wristflow.functions.values import expand_struct
from wristflow.operators.ordering import get_latest_per_key
from wristflow.operators.sizing import prefilter_by_keys
from wristflow.schema import MESSAGE_KEY, SENSOR_COLUMNS, STAMP
from wristflow.sources.storage import materialize
from wristflow.sources.workspace import Workspace

_ENVELOPE_COLUMNS = (*MESSAGE_KEY, "published_at", "sample_id")


def encode_messages(samples: DataFrame) -> DataFrame:
    """Serialize the sensor columns to a JSON ``payload`` keyed by ``sample_id``."""
    return samples.select("sample_id", json_payloads.to_payload().alias("payload"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add a ``status`` and the sensor columns to every message.

    The status is ``bad_payload`` if the payload cannot be decoded, ``no_key`` if it can but
    ``sample_id`` is null, and ``ok`` otherwise. Only ``ok`` messages have sensor values.
    """
    validated = json_payloads.validate_payload("payload", "parsed").alias("checked")
    status = "IF(checked IS NULL, 'bad_payload', IF(sample_id IS NULL, 'no_key', 'ok')) AS status"
    return (
        messages.withColumn("parsed", json_payloads.parse_payload("payload"))
        .withColumn(
            "parsed", json_payloads.reparse_with_special_numbers("payload", "parsed")
        )
        .select("*", expand_struct(struct(validated)))
        .selectExpr("*", status, "IF(sample_id IS NULL, NULL, checked) AS sample")
        .selectExpr(
            *messages.columns, "status", *json_payloads.sample_fields_sql("sample")
        )
    )


def decode_keeping_invalid_payloads(messages: DataFrame) -> DataFrame:
    """Like ``decode_messages``, but keep the raw payload only for messages that are not ``ok``."""
    invalid_payload = expr("IF(status = 'ok', NULL, payload)")
    return decode_messages(messages).withColumn("payload", invalid_payload)


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded messages as typed samples with their envelope columns."""
    return decoded.filter("status = 'ok'").selectExpr(
        *_ENVELOPE_COLUMNS, *SENSOR_COLUMNS
    )


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that cannot be scored, with their status and raw payload."""
    return decoded.filter("status != 'ok'").selectExpr(
        *_ENVELOPE_COLUMNS, "payload", "status"
    )


def decode_valid_samples(messages: DataFrame) -> DataFrame:
    """Return a typed sample for every message that has a key and a decodable payload."""
    return filter_accepted(decode_messages(messages))


def with_latest_sample(
    df: DataFrame, messages: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Add the sensor columns from the most recently published valid message per ``sample_id``.

    ``df`` must have one row per sample; rows without a valid message are dropped. Decoding is
    expensive, so messages are prefiltered by key where possible. Batch only.
    Recurring jobs should pass their ``workspace`` to avoid leaking intermediate tables.
    """
    df = workspace.save(df).rows if workspace else materialize(df, "wanted-samples")
    order = ["published_at", *MESSAGE_KEY]
    samples = decode_valid_samples(prefilter_by_keys(messages, df, "sample_id"))
    return df.join(
        get_latest_per_key(samples, ["sample_id"], order).drop(*order), "sample_id"
    )


def compute_hourly_health(messages: DataFrame) -> DataFrame:
    """Compute total and invalid message counts and publish delay per UTC publish hour.

    A valid sample's delay is its publish time minus its event time, and can be negative if the
    watch's clock is ahead.
    """
    delay_sql = f"(unix_micros(published_at) - unix_micros({STAMP})) / {SECOND_MICROS}"
    by_hour = decode_messages(messages).groupBy(
        utc_hour("published_at").alias("hour_start")
    )
    return by_hour.agg(
        expr("count(*) AS n_messages"),
        expr("count_if(status = 'bad_payload') AS n_bad_payload"),
        expr("count_if(status = 'no_key') AS n_no_key"),
        expr(f"avg({delay_sql}) AS mean_delay_seconds"),
        expr(f"max({delay_sql}) AS max_delay_seconds"),
    )
