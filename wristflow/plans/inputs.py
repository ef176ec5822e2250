"""Shared input loaders and setup helpers for the query plans."""

from pyspark.sql import DataFrame, SparkSession

from wristflow.jobs.statistics import load_profile, publish_statistics
from wristflow.operators.cleaning import keep_labelled
from wristflow.operators.sizing import repartition_if_small
from wristflow.operators.stored_forests import ForestTables
from wristflow.schema import MESSAGE_KEY
from wristflow.sources.catalog import scratch_database
from wristflow.sources.model_store import ModelStore
from wristflow.sources.storage import scratch_folder
from wristflow.sources.tables import load_table, table_path
from wristflow.sources.topic import FolderTopic
from wristflow.sources.warehouse import (
    WarehouseTable,
    scratch_table_name,
    session_database,
)
from wristflow.streaming.predictor import prediction_table
from wristflow.streaming.producer import Producer, next_sample_id


def load_cleaned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded samples, dropping unlabelled rows."""
    return keep_labelled(load_table(spark, data_dir, "watch_samples"))


def samples_path(data_dir: str) -> str:
    """Return the samples path for use as a processed folder. Training uses only labelled rows."""
    return table_path(data_dir, "watch_samples")


def statistics_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Publish cleaned-sample statistics to a scratch database and return the table name."""
    database = scratch_database(spark, scratch_folder(spark, "catalog"))
    return publish_statistics(
        load_cleaned_samples(spark, data_dir), database, table_name
    )


def publish_and_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profile of the cleaned samples to the catalog and read it back."""
    return load_profile(spark, statistics_table(spark, data_dir, "sample_profile"))


def load_predictions_and_annotations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the prediction log and the annotations table."""
    return load_table(spark, data_dir, "prediction_log"), load_table(
        spark, data_dir, "annotations"
    )


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all topic messages, repartitioning small inputs to parallelize decoding."""
    return repartition_if_small(
        load_table(spark, data_dir, "topic_messages"), *MESSAGE_KEY
    )


def load_forest_tables(spark: SparkSession, data_dir: str) -> ForestTables:
    """Load the model registry and forest node tables."""
    return ForestTables(
        load_table(spark, data_dir, "model_registry"),
        load_table(spark, data_dir, "forest_nodes"),
    )


def create_model_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store for a single run."""
    return ModelStore(spark, scratch_folder(spark, "models"))


def create_producer(spark: SparkSession, data_dir: str, **options) -> Producer:
    """Create a producer and scratch topic for synthetic samples with new IDs, based on cleaned data."""
    folder = scratch_folder(spark, "producer")
    first_id = next_sample_id(load_table(spark, data_dir, "watch_samples"))
    topic = FolderTopic(f"{folder}/topic")
    return Producer(
        publish_and_load_profile(spark, data_dir), topic, folder, first_id, **options
    )


def create_prediction_table(spark: SparkSession) -> WarehouseTable:
    """Create an empty prediction table in the session's SQL database.

    On a cluster, this raises an error if no database is configured.
    """
    database = session_database(spark, scratch_folder(spark, "database"))
    return prediction_table(database, scratch_table_name("predictions"))
