"""Batch scoring, evaluation and promotion of the random forests in the model registry."""

import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from wristflow.functions.values import array_literal
from wristflow.operators.annotation import filter_no_majority
from wristflow.operators.evaluation import MIN_IMPROVEMENT, compute_overall_metrics
from wristflow.operators.messages import with_latest_sample
from wristflow.operators.registry import collect_model_versions
from wristflow.operators.sizing import create_local_dataframe
from wristflow.operators.stored_forests import Forest, ForestScorer, ForestTables
from wristflow.schema import LABEL, REGISTRY_DDL
from wristflow.sources import storage

PREDICTION_TABLE_DDL = (
    "sample_id bigint, stamp timestamp, model_version bigint, predicted_activity string, "
    "confidence double, backfilled boolean"
)


class HoldoutScore(NamedTuple):
    """A model's holdout metrics. Accuracy and F1 are None if the holdout set is empty."""

    n_holdout: int = 0
    accuracy: float | None = None
    weighted_f1: float | None = None


def _prepare_current_model_scoring(
    samples_df: DataFrame, tables: ForestTables
) -> tuple[ForestScorer, DataFrame]:
    version = tables.current.model_version
    return tables.scorer([version]), samples_df.withColumn(
        "model_version", expr(f"{version}L")
    )


def score_with_current_model(samples_df: DataFrame, tables: ForestTables) -> DataFrame:
    """Add ``model_version`` and prediction columns using the registry's current model."""
    scorer, versioned_df = _prepare_current_model_scoring(samples_df, tables)
    return scorer.score(versioned_df)


def find_samples_without_majority(
    samples_df: DataFrame, tables: ForestTables
) -> DataFrame:
    """Return the samples with no majority vote among the current model's trees."""
    scorer, versioned_df = _prepare_current_model_scoring(samples_df, tables)
    return filter_no_majority(scorer.vote(versioned_df))


def score_samples(
    samples_df: DataFrame, tables: ForestTables, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with the current model's prediction for each sample."""
    predictions_df = score_with_current_model(samples_df, tables).select(
        "sample_id",
        "model_version",
        "predicted_activity",
        "probabilities",
        "confidence",
    )
    return storage.overwrite_folder(predictions_df, output_path)


def backfill_predictions(
    messages_df: DataFrame, tables: ForestTables, table_path: str
) -> DataFrame:
    """Append predictions for topic samples missing from the table at ``table_path``.

    The table schema is ``PREDICTION_TABLE_DDL``. The backfill is append-only and idempotent.
    Returns the full table.
    """
    spark = messages_df.sparkSession
    existing_df = storage.read_folder(spark, table_path, PREDICTION_TABLE_DDL)
    missing_ids_df = (
        messages_df.select("sample_id")
        .distinct()
        .join(existing_df, "sample_id", "left_anti")
    )
    scored_df = score_with_current_model(
        with_latest_sample(missing_ids_df, messages_df), tables
    )
    backfill_df = scored_df.withColumn("backfilled", lit(True)).select(
        *existing_df.columns
    )
    backfill_df.write.mode("append").parquet(table_path)
    return storage.read_folder(spark, table_path, PREDICTION_TABLE_DDL)


def evaluate_forests(
    holdout_df: DataFrame, forests: Mapping[int, Forest]
) -> dict[int, HoldoutScore]:
    """Evaluate multiple forests in a single pass over labelled samples."""
    versioned_df = holdout_df.withColumn(
        "model_version", explode(array_literal(forests, "array<bigint>"))
    )
    scored_df = ForestScorer(holdout_df.sparkSession, forests).score(versioned_df)
    scores = dict.fromkeys(forests, HoldoutScore())
    for row in compute_overall_metrics(
        scored_df.withColumnRenamed(LABEL, "true_activity")
    ).collect():
        scores[row.model_version] = HoldoutScore(
            row.n_judged, row.accuracy, row.weighted_f1
        )
    return scores


def promote_candidate_models(
    holdout_df: DataFrame, tables: ForestTables, registry_path: str
) -> DataFrame:
    """Evaluate stored models trained after the current one, and promote each that outperforms it.

    Candidates are compared in training order. The updated registry is written to
    ``registry_path``. Returns one row per evaluated model.
    """
    spark = holdout_df.sparkSession
    baseline = tables.current
    candidates = [
        version.model_version
        for version in tables.stored
        if version.promoted_at is None and version.trained_at > baseline.trained_at
    ]
    scores = evaluate_forests(
        holdout_df, tables.forests([baseline.model_version, *candidates])
    )

    versions = collect_model_versions(tables.registry)
    last_promoted_at = max(
        version.promoted_at or baseline.promoted_at for version in versions
    )
    now_micros = max(time.time_ns() // 1000, last_promoted_at + 1)
    serving_version, promoted_at = baseline.model_version, {}
    for candidate in candidates:
        candidate_f1 = scores[candidate].weighted_f1
        serving_f1 = scores[serving_version].weighted_f1
        if candidate_f1 is not None and candidate_f1 - serving_f1 > MIN_IMPROVEMENT:
            serving_version, promoted_at[candidate] = candidate, now_micros + len(
                promoted_at
            )

    registry_rows = [
        (
            model_version,
            trained_at,
            promoted_at.get(model_version, previous_promoted_at),
            labels,
        )
        for model_version, trained_at, previous_promoted_at, labels in versions
    ]
    storage.overwrite_folder(
        create_local_dataframe(spark, registry_rows, REGISTRY_DDL), registry_path
    )
    return create_local_dataframe(
        spark,
        [
            (version, *score, version in promoted_at, version == serving_version)
            for version, score in scores.items()
        ],
        "model_version bigint, n_holdout bigint, accuracy double, weighted_f1 double, "
        "promoted boolean, in_service boolean",
    )
