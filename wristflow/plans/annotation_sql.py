"""DuckDB reference queries for the exact results of ``plans.annotation``."""

from wristflow.plans.inputs_sql import (
    CLEANED,
    IS_HOLDOUT,
    LATEST_ENTRIES,
    LATEST_LABELS,
    LATEST_MESSAGES,
    LATEST_PREDICTIONS,
    SENSOR_SELECT_LIST,
    with_utc_timestamps,
    latest_per_key_sql,
    utc_date_sql,
)
from wristflow.schema import LABEL

LEAST_CONFIDENT = f"""
SELECT sample_id, (row_number() OVER (ORDER BY confidence, sample_id))::INT AS pick_rank,
       model_version, predicted_activity, confidence
FROM {LATEST_PREDICTIONS}
WHERE confidence < 0.6 AND sample_id NOT IN (SELECT sample_id FROM {LATEST_LABELS})
QUALIFY pick_rank <= 100"""

SMALLEST_MARGINS = f"""
SELECT sample_id, predicted_activity,
       (row_number() OVER (PARTITION BY predicted_activity ORDER BY margin, sample_id))::INT
           AS pick_rank,
       runner_up, margin
FROM (
    SELECT sample_id, predicted_activity, max(p) - list(p ORDER BY p DESC)[2] AS margin,
           first(activity ORDER BY p DESC, slot)
               FILTER (activity != predicted_activity) AS runner_up
    FROM (
        SELECT sample_id, predicted_activity, unnest(probabilities) AS p,
               unnest(class_labels) AS activity, generate_subscripts(class_labels, 1) AS slot
        FROM {LATEST_PREDICTIONS} JOIN model_registry USING (model_version)
        WHERE len(probabilities) >= 2)
    GROUP BY sample_id, predicted_activity)
QUALIFY pick_rank <= 20"""

MISCLASSIFIED = with_utc_timestamps(
    f"""
SELECT sample_id, model_version, predicted_activity, confidence, corrected_label, annotation_id,
       annotated_at
FROM {LATEST_PREDICTIONS} JOIN {LATEST_LABELS} USING (sample_id)
WHERE corrected_label != predicted_activity""",
    "annotated_at",
)

LABEL_CONFLICTS = """
WITH answers AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id, corrected_label) AS votes
    FROM (SELECT DISTINCT * FROM annotations WHERE corrected_label IS NOT NULL))
SELECT sample_id, count(*) AS n_annotations, count(DISTINCT corrected_label) AS n_labels,
       last(corrected_label ORDER BY annotated_at, annotation_id) AS latest_label,
       last(corrected_label ORDER BY votes, annotated_at, annotation_id) AS majority_label,
       max(votes) / count(*) AS majority_share
FROM answers GROUP BY sample_id HAVING n_labels > 1"""

DAILY_BACKLOG = f"""
WITH samples AS (
    SELECT queued_at, CASE WHEN labelled_at IS NOT NULL THEN greatest(labelled_at, queued_at) END
               AS resolved_at
    FROM (SELECT sample_id, min(scored_at) AS queued_at FROM prediction_log
          WHERE confidence < 0.6 GROUP BY sample_id)
    LEFT JOIN (SELECT sample_id, min(annotated_at) AS labelled_at FROM annotations
               WHERE corrected_label IS NOT NULL GROUP BY sample_id) USING (sample_id)),
dated AS (
    SELECT {utc_date_sql("queued_at")} AS queued, {utc_date_sql("resolved_at")} AS resolved,
           (epoch_us(resolved_at) - epoch_us(queued_at)) / 3600e6 AS wait FROM samples)
SELECT queue_day, count(*) FILTER (queued = queue_day) AS n_queued,
       count(*) FILTER (resolved = queue_day) AS n_resolved,
       count(*) FILTER (queued <= queue_day) - count(*) FILTER (resolved <= queue_day) AS backlog,
       avg(wait) FILTER (resolved = queue_day) AS mean_wait_hours
FROM (SELECT DISTINCT unnest([queued, resolved]) AS queue_day FROM dated), dated
WHERE queue_day IS NOT NULL GROUP BY queue_day"""

_ENTRY_COLUMNS = f"sample_id, {SENSOR_SELECT_LIST}, annotation_id, annotated_at"
_STORE_WITH_CORRECTIONS = f"""(
SELECT {_ENTRY_COLUMNS} FROM feature_store
UNION ALL
SELECT {_ENTRY_COLUMNS} FROM (
    SELECT m.* REPLACE (corrected_label AS {LABEL}), annotation_id, annotated_at
    FROM {LATEST_MESSAGES} m JOIN {LATEST_PREDICTIONS} USING (sample_id)
    JOIN {LATEST_LABELS} USING (sample_id)
    WHERE corrected_label != predicted_activity
       OR m.sample_id IN (SELECT sample_id FROM feature_store)))"""

MERGED_STORE = with_utc_timestamps(
    latest_per_key_sql(
        "sample_id", _STORE_WITH_CORRECTIONS, "annotated_at", "annotation_id"
    ),
    "stamp",
    "annotated_at",
)

STORE_SNAPSHOT = with_utc_timestamps(
    f"""
SELECT {_ENTRY_COLUMNS}, n_entries, n_labels FROM {LATEST_ENTRIES}
JOIN (SELECT sample_id, count(DISTINCT annotation_id) AS n_entries,
             count(DISTINCT {LABEL}) AS n_labels
      FROM feature_store GROUP BY sample_id) USING (sample_id)""",
    "stamp",
    "annotated_at",
)

_KNOWN_AT_TRAINING = latest_per_key_sql(
    "model_version, sample_id",
    "model_registry JOIN feature_store ON annotated_at <= trained_at",
    "annotated_at",
    "annotation_id",
)
LABELS_AT_TRAINING = f"""
SELECT model_version, sample_id, known.annotation_id, known.{LABEL},
       known.{LABEL} != newest.{LABEL} AS changed_since
FROM {_KNOWN_AT_TRAINING} known JOIN {LATEST_ENTRIES} newest USING (sample_id)"""

RETRAINING_SET = with_utc_timestamps(
    f"""
SELECT * FROM (
    SELECT sample_id, {SENSOR_SELECT_LIST}, 'base' AS origin FROM {CLEANED}
    WHERE sample_id NOT IN (SELECT sample_id FROM feature_store)
    UNION ALL
    SELECT sample_id, {SENSOR_SELECT_LIST},
           CASE WHEN sample_id IN (SELECT sample_id FROM {CLEANED}) THEN 'replaced' ELSE 'added' END
    FROM {LATEST_ENTRIES})
WHERE NOT {IS_HOLDOUT}""",
    "stamp",
)
