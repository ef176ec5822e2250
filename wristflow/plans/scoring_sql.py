"""DuckDB SQL equivalents of the queries in ``plans.scoring``."""

from wristflow.plans.evaluation_sql import version_metrics_sql
from wristflow.plans.inputs_sql import (
    CLEANED,
    CURRENT_VERSION,
    IS_HOLDOUT,
    LATEST_MESSAGES,
    LATEST_PREDICTIONS,
    with_utc_timestamps,
    score_samples_sql,
    leaf_ctes_sql,
)
from wristflow.schema import LABEL

_UNLABELLED = f"""
SELECT *, {CURRENT_VERSION} AS model_version FROM watch_samples WHERE {LABEL} IS NULL"""
_NEVER_SCORED = f"""
SELECT *, {CURRENT_VERSION} AS model_version FROM {LATEST_MESSAGES}
WHERE sample_id NOT IN (SELECT sample_id FROM prediction_log)"""

UNLABELLED_PREDICTIONS = f"""
SELECT sample_id, model_version, predicted_activity, probabilities, confidence
FROM {score_samples_sql(_UNLABELLED)}"""

TREE_DISAGREEMENTS = f"""{leaf_ctes_sql(_UNLABELLED)},
tallies AS (
    SELECT *, votes / sum(votes) OVER (PARTITION BY row_no) AS share
    FROM (SELECT row_no, list_position(class_shares, list_max(class_shares)) AS slot,
                 count(*) AS votes FROM leaves GROUP BY ALL))
SELECT sample_id, first(class_labels[slot] ORDER BY votes DESC, slot) AS top_activity,
       max(votes)::INT AS top_votes, -sum(share * ln(share)) AS vote_entropy
FROM tallies JOIN routed USING (row_no) JOIN model_registry USING (model_version)
GROUP BY sample_id HAVING max(share) <= 0.5"""

BACKFILLED_PREDICTIONS = with_utc_timestamps(
    f"""
SELECT sample_id, stamp, model_version, predicted_activity, confidence, false AS backfilled
FROM {LATEST_PREDICTIONS}
UNION ALL
SELECT sample_id, stamp, model_version, predicted_activity, confidence, true
FROM {score_samples_sql(_NEVER_SCORED)}""",
    "stamp",
)

_CANDIDATE_MODELS = f"""(
SELECT model_version, row_number() OVER (ORDER BY trained_at, model_version) AS turn
FROM model_registry
WHERE model_version = {CURRENT_VERSION} OR (
    promoted_at IS NULL AND model_version IN (SELECT model_version FROM forest_nodes)
    AND trained_at > (SELECT trained_at FROM model_registry WHERE model_version = {CURRENT_VERSION})
))"""
_HOLDOUT = (
    f"SELECT *, {LABEL} AS truth FROM {CLEANED}, {_CANDIDATE_MODELS} WHERE {IS_HOLDOUT}"
)

PROMOTIONS = f"""
WITH RECURSIVE results AS MATERIALIZED (
    SELECT * FROM {_CANDIDATE_MODELS}
    LEFT JOIN ({version_metrics_sql(score_samples_sql(_HOLDOUT))}) USING (model_version)),
turns(turn, promoted, best) AS (
    SELECT turn, false, weighted_f1 FROM results WHERE turn = 1
    UNION ALL
    SELECT r.turn, coalesce(r.weighted_f1 - best > 1e-9, false),
           CASE WHEN r.weighted_f1 - best > 1e-9 THEN r.weighted_f1 ELSE best END
    FROM turns JOIN results r ON r.turn = turns.turn + 1)
SELECT model_version, coalesce(n_judged, 0) AS n_holdout, accuracy, weighted_f1, promoted,
       turn = (SELECT max(turn) FROM turns WHERE promoted OR turn = 1) AS in_service
FROM results JOIN turns USING (turn)"""
