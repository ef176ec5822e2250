"""Schemas and loaders for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from wristflow import schema

TABLE_SCHEMAS = {
    "watch_samples": f"sample_id bigint, watch_id bigint, {schema.SENSOR_DDL}",
    "staging_lines": "file_name string, line_no bigint, line_text string",
    "source_archives": "archive_name string, zip_bytes binary",
    "topic_messages": schema.MESSAGE_DDL,
    "prediction_log": schema.PREDICTION_LOG_DDL,
    "annotations": schema.ANNOTATION_DDL,
    "feature_store": schema.FEATURE_STORE_DDL,
    "model_registry": schema.REGISTRY_DDL,
    "forest_nodes": schema.FOREST_NODE_DDL,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table with its declared schema, avoiding a job to infer it from Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
