"""DuckDB SQL equivalents of the queries in ``plans.streams`` that have exact final results."""

from wristflow.plans.features_sql import ENCODING, FEATURE_ARRAY
from wristflow.plans.inputs_sql import (
    CLEANED,
    DECODED_MESSAGES,
    LATEST_PREDICTIONS,
    SENSOR_SELECT_LIST,
    SERVING_MODELS,
    STAGED_RECORDS,
    VALID_MESSAGES,
    with_utc_timestamps,
    score_samples_sql,
)
from wristflow.plans.statistics_sql import moments_sql
from wristflow.schema import LABEL

_DISTINCT_PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"
_MESSAGE_ID_COLUMNS = "topic_partition, topic_offset, sample_id"

LABELLED_RECORDS_BY_FILE = with_utc_timestamps(
    f"SELECT file_name, {SENSOR_SELECT_LIST} FROM {STAGED_RECORDS} WHERE well_formed AND {LABEL} IS NOT NULL",
    "stamp",
)

DECODED_TOPIC = with_utc_timestamps(
    f"SELECT {_MESSAGE_ID_COLUMNS}, status, {SENSOR_SELECT_LIST} FROM {DECODED_MESSAGES}",
    "stamp",
)

TOPIC_FEATURES = f"SELECT {_MESSAGE_ID_COLUMNS}, {FEATURE_ARRAY} AS features FROM {VALID_MESSAGES}, {ENCODING}"

UPDATED_STATISTICS = moments_sql(
    f"""(SELECT {SENSOR_SELECT_LIST} FROM {CLEANED}
         UNION ALL SELECT {SENSOR_SELECT_LIST} FROM {VALID_MESSAGES} WHERE {LABEL} IS NOT NULL)"""
)

_ROUTED_MESSAGES = f"""
SELECT *, coalesce(
    (SELECT arg_max(model_version, promoted_at) FROM {SERVING_MODELS}
     WHERE promoted_at <= published_at),
    (SELECT arg_min(model_version, promoted_at) FROM {SERVING_MODELS})) AS model_version
FROM {VALID_MESSAGES}"""

PREDICTIONS_BY_SERVING_MODEL = f"""
SELECT {_MESSAGE_ID_COLUMNS}, model_version, predicted_activity, confidence FROM {score_samples_sql(_ROUTED_MESSAGES)}"""

ANNOTATION_QUEUE = with_utc_timestamps(
    f"""
SELECT prediction_id, sample_id, stamp, model_version, predicted_activity, confidence
FROM {_DISTINCT_PREDICTIONS} WHERE confidence < 0.6""",
    "stamp",
)

LATEST_PREDICTION_TABLE = with_utc_timestamps(
    f"""
SELECT sample_id, prediction_id, stamp, model_version, predicted_activity, confidence, scored_at
FROM {LATEST_PREDICTIONS}""",
    "stamp",
    "scored_at",
)

HOURLY_TOTALS = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(stamp))) AS hour_start, model_version,
       predicted_activity, count(*) AS n_predictions, count(*) FILTER (confidence < 0.6) AS n_low,
       avg(confidence) AS mean_confidence
FROM {_DISTINCT_PREDICTIONS} WHERE stamp IS NOT NULL GROUP BY ALL"""

CONTRADICTED_PREDICTIONS = with_utc_timestamps(
    """
SELECT DISTINCT prediction_id, annotation_id, sample_id, model_version, predicted_activity,
       scored_at, corrected_label, annotated_at
FROM prediction_log JOIN annotations USING (sample_id)
WHERE epoch_us(annotated_at) - epoch_us(scored_at) BETWEEN 0 AND 168 * 3600000000
  AND corrected_label != predicted_activity""",
    "scored_at",
    "annotated_at",
)
