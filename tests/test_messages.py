"""Tests for JSON topic messages and Kafka records. All malformed payloads are synthetic."""

from tests.compare import assert_same_rows
from tests.samples import (
    INF,
    NAN,
    make_timestamp,
    create_table_df,
    make_message,
    sample,
)
from wristflow.operators.messages import decode_messages, with_latest_sample
from wristflow.schema import LABEL, SENSOR_COLUMNS

# Maps each valid payload to its expected (speed, label).
VALID_PAYLOADS = {
    "{}": (None, None),
    ' {"speed": 2, "user_activity_label": ""}\n': (2.0, ""),
    '{"speed": null, "other": {"speed": "x"}, "SPEED": "y"}': (None, None),
    '{"speed": "NaN", "user_activity_label": "NaN"}': (NAN, "NaN"),
    '{"speed": "-Infinity", "user_activity_label": "+INF"}': (-INF, "+INF"),
    '{"speed": 1E1, "user_activity_label": "12"}': (10.0, "12"),
    '{"user_activity_label": "true"}': (None, "true"),
    '{"user_activity_label": "{\\"a\\": 1}"}': (None, '{"a": 1}'),
    '{"user_activity_label": "Caf\\u00e9\\t\\ud83d\\udeb6"}': (None, "Café\t🚶"),
}
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    "[]",
    "[{}]",
    "{},{}",
    "{}{}",
    "{} trailing",
    '{"speed": 1',
    "{'speed': 1}",
    '{"speed": NaN}',
    '{"speed": "1.5"}',
    '{"speed": ""}',
    '{"speed": "+INF"}',
    '{"speed": true}',
    '{"speed": [1]}',
    '{"stamp": 1700000000}',
    '{"stamp": ""}',
    '{"stamp": "2024-01-01"}',
    '{"stamp": "2023-02-29 00:00:00"}',
    '{"location_type": 12}',
    '{"battery_state": false}',
    '{"user_activity_label": {"a": 1}}',
    '{"user_activity_label": ["Sleep"]}',
]


def decode_payloads(spark, payloads, sample_id=1):
    rows = [(sample_id, text) for text in payloads]
    return decode_messages(
        spark.createDataFrame(rows, "sample_id bigint, payload string")
    )


def test_valid_payloads_decode_to_expected_values(spark):
    result_df = decode_payloads(spark, VALID_PAYLOADS).select(
        "payload", "status", "speed", LABEL
    )
    assert_same_rows(
        result_df, [(text, "ok", *values) for text, values in VALID_PAYLOADS.items()]
    )


def test_malformed_payloads_get_bad_payload_status_and_null_values(spark):
    result_df = decode_payloads(spark, MALFORMED_PAYLOADS).select(
        "payload", "status", *SENSOR_COLUMNS
    )
    assert_same_rows(
        result_df, [(text, "bad_payload", *[None] * 20) for text in MALFORMED_PAYLOADS]
    )


def test_bad_payload_takes_precedence_over_missing_key(spark):
    result_df = decode_payloads(spark, ['{"speed": 1}', "{"], sample_id=None).select(
        "status", "speed"
    )
    assert_same_rows(result_df, [("no_key", None), ("bad_payload", None)])


def test_uses_latest_valid_message_per_sample(spark):
    messages = [
        make_message(0, sample(1, speed=1.0)),
        make_message(1, sample(1, speed=2.0), published_at=make_timestamp(5)),
        make_message(2, sample(1, speed=3.0), published_at=make_timestamp(5)),
        make_message(9, sample(1), payload="{"),
        make_message(10, sample(2), payload=None),
        make_message(11, sample(3)),
    ]
    sample_ids_df = spark.range(1, 3).toDF("sample_id")
    result_df = with_latest_sample(
        sample_ids_df, create_table_df(spark, messages, "topic_messages")
    )
    assert_same_rows(result_df.select("sample_id", "speed"), [(1, 2.0)])


def test_rejects_json_injection_in_payload(spark):
    # These synthetic payloads try to close the JSON array that the decoder wraps them in.
    sentinel = '{"_payload_seal":"0"}'
    injections = [
        '{}],"x":[1',
        '{}],"closed":true}',
        '{}],"items":[{},{}',
        f"{{}},{sentinel}]}}",
    ]
    rows = [
        make_message(n, sample(n), payload=text)
        for n, text in enumerate([*injections, sentinel])
    ]
    decoded_df = decode_messages(
        create_table_df(spark, rows, "topic_messages")
    ).orderBy("sample_id")
    assert [row.status for row in decoded_df.collect()] == ["bad_payload"] * len(
        injections
    ) + ["ok"]
