"""Column names and schemas shared by all jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sensor sample columns, in CSV field order.
SENSOR_COLUMNS = (
    "stamp",
    "yaw",
    "pitch",
    "roll",
    "rotation_rate_x",
    "rotation_rate_y",
    "rotation_rate_z",
    "user_acceleration_x",
    "user_acceleration_y",
    "user_acceleration_z",
    "location_type",
    "latitude_distance_from_mean",
    "longitude_distance_from_mean",
    "altitude_distance_from_mean",
    "course",
    "speed",
    "horizontal_accuracy",
    "vertical_accuracy",
    "battery_state",
    "user_activity_label",
)

STAMP = "stamp"
LABEL = "user_activity_label"
CATEGORIES = ("location_type", "battery_state")
TEXT_COLUMNS = (*CATEGORIES, LABEL)
MEASUREMENTS = tuple(
    name for name in SENSOR_COLUMNS if name not in (STAMP, *TEXT_COLUMNS)
)
FEATURES = (*MEASUREMENTS, *CATEGORIES)

_SENSOR_TYPES = {
    STAMP: TimestampType(),
    **dict.fromkeys(MEASUREMENTS, FloatType()),
    **dict.fromkeys(TEXT_COLUMNS, StringType()),
}
SENSOR_SCHEMA = StructType(
    [StructField(name, _SENSOR_TYPES[name]) for name in SENSOR_COLUMNS]
)
SENSOR_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in SENSOR_SCHEMA
)

MESSAGE_KEY = ("topic_partition", "topic_offset")
MESSAGE_DDL = (
    "topic_partition bigint, topic_offset bigint, published_at timestamp, "
    "sample_id bigint, payload string"
)
PREDICTION_LOG_DDL = (
    "prediction_id bigint, sample_id bigint, stamp timestamp, predicted_activity string, "
    "probabilities array<double>, confidence double, model_version bigint, "
    "stream_id string, batch_id bigint, scored_at timestamp"
)
ANNOTATION_DDL = "annotation_id bigint, sample_id bigint, corrected_label string, annotated_at timestamp"
FEATURE_STORE_DDL = (
    f"annotation_id bigint, sample_id bigint, {SENSOR_DDL}, annotated_at timestamp"
)
REGISTRY_DDL = "model_version bigint, trained_at timestamp, promoted_at timestamp, class_labels array<string>"
FOREST_NODE_DDL = (
    "model_version bigint, tree_no bigint, node_no bigint, feature_name string, threshold double, "
    "left_values array<string>, missing_left boolean, left_no bigint, right_no bigint, "
    "class_shares array<double>"
)


def select_ddl(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns listed in a DDL schema, in schema order."""
    return df.selectExpr(*StructType.fromDDL(ddl).names)


def require_sensor_columns(samples: DataFrame) -> DataFrame:
    """Return ``samples``, or raise if a sensor column is missing or has the wrong type."""
    actual_types = dict(samples.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in SENSOR_SCHEMA
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("Not a table of sensor samples: " + "; ".join(errors))
    return samples
