"""Queries that select samples for annotation and store label corrections."""

from pyspark.sql import DataFrame, SparkSession

from wristflow.jobs import feature_store
from wristflow.operators import annotation, corrections
from wristflow.plans.inputs import (
    load_cleaned_samples,
    load_predictions_and_annotations,
    topic_messages,
)
from wristflow.sources.storage import scratch_folder
from wristflow.sources.tables import load_table


def least_confident_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 100 lowest-confidence unlabelled samples for annotation."""
    return annotation.select_least_confident(
        *load_predictions_and_annotations(spark, data_dir)
    )


def smallest_margin_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 samples per predicted activity with the smallest top-two class margin."""
    registry = load_table(spark, data_dir, "model_registry")
    return annotation.select_smallest_margins(
        load_table(spark, data_dir, "prediction_log"), registry
    )


def select_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples whose latest prediction differs from the annotated label."""
    return annotation.find_misclassified(
        *load_predictions_and_annotations(spark, data_dir)
    )


def disputed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples with conflicting annotations, with their latest and most frequent labels."""
    return annotation.find_label_conflicts(load_table(spark, data_dir, "annotations"))


def annotation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily annotation backlog and mean wait time."""
    return annotation.compute_daily_backlog(
        *load_predictions_and_annotations(spark, data_dir)
    )


def confidence_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-activity confidence thresholds for annotating 1, 5, 10 or 25% of predictions."""
    return annotation.compute_budget_thresholds(
        load_table(spark, data_dir, "prediction_log")
    )


def merge_corrections_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected streamed samples into a copy of the feature store and return its state."""
    store_dir = scratch_folder(spark, "feature-store")
    feature_store.append_entries(
        load_table(spark, data_dir, "feature_store"), store_dir
    )
    predictions, annotations = load_predictions_and_annotations(spark, data_dir)
    messages = topic_messages(spark, data_dir)
    return feature_store.merge_corrections(
        messages, predictions, annotations, store_dir
    )


def compact_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of the feature store with one row per sample."""
    store = load_table(spark, data_dir, "feature_store")
    return feature_store.write_snapshot(
        store, scratch_folder(spark, "feature-store-snapshot")
    )


def feature_store_as_of_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected labels as of each model version's training time, flagging later changes."""
    store = load_table(spark, data_dir, "feature_store")
    return corrections.labels_as_of_training(
        store, load_table(spark, data_dir, "model_registry")
    )


def build_retraining_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned samples with corrections applied, excluding the holdout set."""
    samples = load_cleaned_samples(spark, data_dir)
    store = load_table(spark, data_dir, "feature_store")
    return feature_store.write_retraining_set(
        samples, store, scratch_folder(spark, "retraining")
    )
