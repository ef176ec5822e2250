"""Test data factories. All readings, labels and malformed text are synthetic."""

import io
import json
import math
import random
import zipfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from wristflow.schema import LABEL, MEASUREMENTS, SENSOR_COLUMNS
from wristflow.sources.tables import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 31, 23, 50, tzinfo=timezone.utc)
NAN, INF = math.nan, math.inf


def make_timestamp(seconds: float = 0, **timedelta_kwargs) -> datetime:
    """Return a time relative to ``BASE_TIMESTAMP`` (ten minutes before a UTC month boundary)."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds, **timedelta_kwargs)


def sample(sample_id: int = 1, label: str | None = "Sleep", **overrides) -> dict:
    """Build a default sample with optional field overrides."""
    return {
        "sample_id": sample_id,
        "watch_id": 1,
        "stamp": make_timestamp(sample_id % 100_000),
        **dict.fromkeys(MEASUREMENTS, 0.5),
        "location_type": "home",
        "battery_state": "full",
        LABEL: label,
        **overrides,
    }


def make_learnable_samples(
    count: int, first_id: int = 0, activities=("Sleep", "Walk", "Run")
) -> list:
    """Generate samples where pitch, roll and speed predict the activity and yaw is noise."""
    rng = random.Random(first_id)
    class_means = {"Sleep": 0, "Walk": 1, "Run": 2, "Swim": 3}
    return [
        sample(
            first_id + index,
            label,
            watch_id=index % 11,
            yaw=rng.random(),
            **{
                name: rng.gauss(class_means[label], 0.3)
                for name in ("pitch", "roll", "speed")
            },
        )
        for index, label in enumerate(rng.choices(activities, k=count))
    ]


def create_arrow_table(rows: list[dict], ddl: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))


def create_table_df(spark, rows: list[dict], table_name: str = "watch_samples"):
    """Create a DataFrame from rows using the named table's schema."""
    ddl = TABLE_SCHEMAS[table_name]
    return spark.createDataFrame(create_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def write_parquet_file(path, rows: list[dict], table_name: str) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)


def as_float32(value: float | None) -> float | None:
    """Round a value to the precision of a float32 column."""
    return pa.scalar(value, pa.float32()).as_py()


def make_csv_line(**overrides: str) -> str:
    """Build a CSV record from valid defaults, overriding the given fields with raw text."""
    record = {**sample(), "stamp": "2024-01-01 00:00:01", **overrides}
    return ",".join(str(record[name]) for name in SENSOR_COLUMNS)


def make_payload(row: dict) -> str:
    """Serialize a sample as a JSON message payload."""

    def to_json_value(value):
        if isinstance(value, float) and not math.isfinite(value):
            return json.dumps(value)
        return value.isoformat() if isinstance(value, datetime) else value

    return json.dumps({name: to_json_value(row[name]) for name in SENSOR_COLUMNS})


def make_message(offset: int, row: dict, **overrides) -> dict:
    return {
        "topic_partition": offset % 2,
        "topic_offset": offset,
        "published_at": make_timestamp(offset),
        "sample_id": row["sample_id"],
        "payload": make_payload(row),
        **overrides,
    }


def make_prediction(prediction_id: int, sample_id: int, **overrides) -> dict:
    return {
        "prediction_id": prediction_id,
        "sample_id": sample_id,
        "stamp": make_timestamp(),
        "predicted_activity": "Sleep",
        "confidence": 0.5,
        "model_version": 1,
        "stream_id": "live",
        "batch_id": 0,
        "scored_at": make_timestamp(),
        **overrides,
    }


def make_annotation(
    annotation_id: int, sample_id: int, label: str | None, annotated_at=BASE_TIMESTAMP
) -> dict:
    return {
        "annotation_id": annotation_id,
        "sample_id": sample_id,
        "corrected_label": label,
        "annotated_at": annotated_at,
    }


def make_feature_store_entries(
    rows: list[dict], annotated_at: datetime = BASE_TIMESTAMP
) -> list[dict]:
    """Convert samples to feature store entries."""
    return [
        {**row, "annotation_id": row["sample_id"], "annotated_at": annotated_at}
        for row in rows
    ]


def version(model_version: int, promoted_at: datetime | None) -> dict:
    """Build the model registry row for a ``make_decision_stump`` model."""
    return {
        "model_version": model_version,
        "trained_at": make_timestamp(model_version, days=-1),
        "promoted_at": promoted_at,
        "class_labels": ["Left", "Right"],
    }


def make_decision_stump(
    model_version: int, feature_name: str, **split_overrides
) -> list[dict]:
    """Build the nodes of a single-split tree that predicts which branch a sample takes."""
    leaf = {
        "model_version": model_version,
        "tree_no": 0,
        "feature_name": "",
        "threshold": 0.0,
        "left_values": [],
        "missing_left": False,
        "left_no": -1,
        "right_no": -1,
    }
    root = {
        "feature_name": feature_name,
        "left_no": 70,
        "right_no": 5,
        **split_overrides,
    }
    return [
        {**leaf, "node_no": 70, "class_shares": [1.0, 0.0]},
        {**leaf, "node_no": 0, "class_shares": [], **root},
        {**leaf, "node_no": 5, "class_shares": [0.0, 1.0]},
    ]


def make_zip_bytes(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()
