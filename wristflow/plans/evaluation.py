"""Queries that evaluate logged predictions against ground-truth annotations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wristflow.operators import evaluation
from wristflow.plans.inputs import load_predictions_and_annotations
from wristflow.sources.tables import load_table


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    return evaluation.join_ground_truth(
        *load_predictions_and_annotations(spark, data_dir), columns
    )


def evaluate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1 and macro F1 per model version."""
    return evaluation.compute_overall_metrics(
        _load_labelled_predictions(spark, data_dir)
    )


def evaluate_per_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model version and activity."""
    return evaluation.compute_activity_metrics(
        _load_labelled_predictions(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix, with the mean confidence per cell."""
    return evaluation.compute_confusion_matrix(
        _load_labelled_predictions(spark, data_dir, ["confidence"])
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's accuracy per confidence bin and expected calibration error."""
    return evaluation.compute_calibration(
        _load_labelled_predictions(spark, data_dir, ["confidence"])
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annotation volume with errors caught for confidence thresholds from 5% to 100%."""
    return evaluation.sweep_thresholds(
        _load_labelled_predictions(spark, data_dir, ["confidence"])
    )


def roc_auc_per_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC per model version and activity."""
    registry = load_table(spark, data_dir, "model_registry")
    return evaluation.compute_roc_auc(
        _load_labelled_predictions(spark, data_dir, ["probabilities"]), registry
    )


def daily_accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction volume, low-confidence count and accuracy to show when to retrain."""
    return evaluation.compute_daily_accuracy(
        *load_predictions_and_annotations(spark, data_dir)
    )


def compare_version_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of each pair of model versions on the samples both scored."""
    return evaluation.compare_versions(
        *load_predictions_and_annotations(spark, data_dir)
    )
