"""Queries that score samples with the forests stored in the model registry."""

from pyspark.sql import DataFrame, SparkSession

from wristflow.functions.hashing import is_held_out
from wristflow.jobs import scoring
from wristflow.operators import annotation
from wristflow.plans.inputs import (
    load_cleaned_samples,
    load_forest_tables,
    topic_messages,
)
from wristflow.schema import LABEL
from wristflow.sources.storage import scratch_folder
from wristflow.sources.tables import load_table


def _load_unlabelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "watch_samples").filter(f"{LABEL} IS NULL")


def score_unlabelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all unlabelled recorded samples with the current model."""
    samples = _load_unlabelled_samples(spark, data_dir)
    forest_tables = load_forest_tables(spark, data_dir)
    return scoring.score_samples(
        samples, forest_tables, scratch_folder(spark, "scored")
    )


def tree_disagreement_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlabelled samples with no majority vote among the current model's trees."""
    return scoring.find_samples_without_majority(
        _load_unlabelled_samples(spark, data_dir), load_forest_tables(spark, data_dir)
    )


def backfill_missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged prediction per sample, backfilling unscored streamed samples."""
    folder = scratch_folder(spark, "predictions")
    latest_predictions = annotation.get_latest_predictions(
        load_table(spark, data_dir, "prediction_log"),
        ["stamp", "model_version", "predicted_activity", "confidence"],
    )
    latest_predictions.selectExpr("*", "false AS backfilled").write.parquet(folder)
    messages = topic_messages(spark, data_dir)
    forest_tables = load_forest_tables(spark, data_dir)
    return scoring.backfill_predictions(messages, forest_tables, folder)


def promote_if_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate models and promote those that outperform the serving model."""
    holdout = load_cleaned_samples(spark, data_dir).filter(is_held_out())
    registry_folder = scratch_folder(spark, "registry")
    return scoring.promote_candidate_models(
        holdout, load_forest_tables(spark, data_dir), registry_folder
    )
