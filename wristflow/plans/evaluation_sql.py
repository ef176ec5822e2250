"""DuckDB reference queries for ``plans.evaluation``."""

from wristflow.plans.inputs_sql import (
    LATEST_LABELS,
    LATEST_PREDICTIONS_PER_VERSION,
    utc_date_sql,
)

_GROUND_TRUTH = f"(SELECT sample_id, corrected_label AS truth FROM {LATEST_LABELS})"
_LABELLED_PREDICTIONS = f"""(
SELECT *, predicted_activity = truth AS is_right
FROM {LATEST_PREDICTIONS_PER_VERSION} JOIN {_GROUND_TRUTH} USING (sample_id))"""


def _activity_metrics_sql(labelled_predictions_sql: str) -> str:
    return f"""
WITH judged AS MATERIALIZED {labelled_predictions_sql}
SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_score,
       coalesce(n_correct / nullif(n_true, 0), 0) AS recall_score,
       2 * n_correct / (n_true + n_predicted) AS f1_score
FROM (
    SELECT model_version, activity, count(*) FILTER (truth = activity) AS n_true,
           count(*) FILTER (predicted_activity = activity) AS n_predicted,
           count(*) FILTER (truth = activity AND predicted_activity = activity) AS n_correct
    FROM (SELECT DISTINCT model_version, unnest([truth, predicted_activity]) AS activity
          FROM judged)
    JOIN judged USING (model_version) GROUP BY model_version, activity)"""


def version_metrics_sql(labelled_predictions_sql: str) -> str:
    """Return SQL for per-version metrics over a subquery with ``truth`` and ``predicted_activity``."""
    return f"""
SELECT model_version, sum(n_true)::BIGINT AS n_judged, sum(n_correct) / sum(n_true) AS accuracy,
       sum(n_true * f1_score) / sum(n_true) AS weighted_f1, avg(f1_score) AS macro_f1
FROM ({_activity_metrics_sql(labelled_predictions_sql)}) WHERE n_true > 0 GROUP BY model_version"""


ACTIVITY_METRICS = _activity_metrics_sql(_LABELLED_PREDICTIONS)

VERSION_METRICS = version_metrics_sql(_LABELLED_PREDICTIONS)

CONFUSION_MATRIX = f"""
SELECT model_version, truth AS true_activity, predicted_activity, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, truth) AS share_of_true,
       avg(confidence) AS mean_confidence
FROM {_LABELLED_PREDICTIONS} GROUP BY model_version, truth, predicted_activity"""

CALIBRATION = f"""
SELECT *, sum(n * abs(accuracy - mean_confidence)) OVER version / sum(n) OVER version
              AS calibration_error
FROM (
    SELECT model_version, least(floor(confidence * 10), 9)::INT AS confidence_bin, count(*) AS n,
           avg(confidence) AS mean_confidence, avg(is_right::INT) AS accuracy
    FROM {_LABELLED_PREDICTIONS} GROUP BY ALL)
WINDOW version AS (PARTITION BY model_version)"""

THRESHOLD_SWEEP = f"""
SELECT model_version, threshold_pct, count(*) FILTER (selected) AS n_selected,
       count(*) FILTER (selected AND NOT is_right) AS n_caught,
       avg(selected::INT) FILTER (NOT is_right) AS error_recall,
       avg(is_right::INT) FILTER (NOT selected) AS accuracy_unselected
FROM (SELECT *, confidence < threshold_pct / 100::DOUBLE AS selected
      FROM (SELECT *, unnest(range(5, 101, 5))::INT AS threshold_pct FROM {_LABELLED_PREDICTIONS}))
GROUP BY model_version, threshold_pct"""

ROC_AUC = f"""
WITH scores AS (
    SELECT model_version, truth, unnest(class_labels) AS activity, unnest(probabilities) AS score
    FROM {_LABELLED_PREDICTIONS} JOIN model_registry USING (model_version) WHERE probabilities IS NOT NULL),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank FROM scores
    WINDOW by_score AS (PARTITION BY model_version, activity ORDER BY score))
SELECT model_version, activity, count(*) FILTER (truth = activity) AS n_positive,
       count(*) FILTER (truth != activity) AS n_negative,
       (sum(mid_rank) FILTER (truth = activity) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_version, activity"""

DAILY_ACCURACY = f"""
SELECT scored_day, n_scored, n_low, n_judged, n_right / nullif(n_judged, 0) AS accuracy,
       sum(n_right) OVER week / nullif(sum(n_judged) OVER week, 0) AS accuracy_7d
FROM (
    SELECT {utc_date_sql("scored_at")} AS scored_day, count(*) AS n_scored,
           count(*) FILTER (confidence < 0.6) AS n_low, count(truth) AS n_judged,
           count(*) FILTER (truth = predicted_activity) AS n_right
    FROM (SELECT * FROM prediction_log
          QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY scored_at, prediction_id) = 1)
    LEFT JOIN {_GROUND_TRUTH} USING (sample_id) GROUP BY ALL)
WINDOW week AS (ORDER BY scored_day RANGE INTERVAL 6 DAYS PRECEDING)"""

VERSION_CHANGES = f"""
SELECT a.model_version AS old_version, b.model_version AS new_version, count(*) AS n_common,
       count(*) FILTER (a.predicted_activity != b.predicted_activity) AS n_changed,
       count(truth) AS n_judged,
       count(*) FILTER (a.predicted_activity != truth AND b.predicted_activity = truth) AS n_fixed,
       count(*) FILTER (a.predicted_activity = truth AND b.predicted_activity != truth) AS n_broken
FROM {LATEST_PREDICTIONS_PER_VERSION} a JOIN {LATEST_PREDICTIONS_PER_VERSION} b USING (sample_id)
LEFT JOIN {_GROUND_TRUTH} USING (sample_id)
WHERE a.model_version < b.model_version GROUP BY ALL"""
