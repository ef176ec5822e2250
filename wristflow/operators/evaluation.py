"""Model evaluation metrics. Labels are compared by exact string match.

Most functions take labeled predictions: rows with ``predicted_activity`` and ``true_activity``.
These are aggregated to counts first, so window functions run over only a few rows per model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    date_add,
    expr,
    get,
)

from wristflow.functions.clock import utc_date
from wristflow.operators.annotation import (
    LOW_CONFIDENCE_THRESHOLD,
    PREDICTION_ORDER,
    get_latest_labels,
    get_latest_predictions,
)
from wristflow.operators.ordering import (
    get_earliest_per_key,
    with_range_blocks,
    sum_preceding,
)
from wristflow.operators.registry import lookup_registry_labels
from wristflow.operators.sizing import prefilter_by_keys

# Gains in weighted F1 at or below this tolerance are treated as rounding error.
MIN_IMPROVEMENT = 1e-9

_VERSION_KEY = ("model_version",)
_IS_CORRECT = "predicted_activity = true_activity"


def _get_ground_truth(annotations: DataFrame) -> DataFrame:
    return get_latest_labels(annotations).selectExpr(
        "sample_id", "corrected_label AS true_activity"
    )


def join_ground_truth(
    predictions: DataFrame,
    annotations: DataFrame,
    columns: Sequence[str] = ("confidence",),
) -> DataFrame:
    """Return each version's latest prediction per annotated sample, with its ``true_activity``."""
    candidates = prefilter_by_keys(predictions, annotations, "sample_id")
    latest = get_latest_predictions(
        candidates, ["predicted_activity", *columns], per_version=True
    )
    return latest.join(_get_ground_truth(annotations), "sample_id")


def compute_confusion_matrix(
    labeled: DataFrame, group_keys: Sequence[str] = _VERSION_KEY
) -> DataFrame:
    """Compute ``n``, ``share_of_true`` and ``mean_confidence`` per true and predicted activity."""
    cell_keys = [*group_keys, "true_activity", "predicted_activity"]
    cells = labeled.groupBy(*cell_keys).agg(
        count("*").alias("n"), avg("confidence").alias("mean_confidence")
    )
    share = col("n") / F.sum("n").over(Window.partitionBy(*group_keys, "true_activity"))
    return cells.select(
        *cell_keys, "n", share.alias("share_of_true"), "mean_confidence"
    )


def compute_activity_metrics(
    labeled: DataFrame, group_keys: Sequence[str] = _VERSION_KEY
) -> DataFrame:
    """Compute counts, precision, recall and F1 for every true or predicted activity."""
    cells = labeled.groupBy(*group_keys, "true_activity", "predicted_activity").agg(
        count("*").alias("n")
    )
    unpivoted = cells.selectExpr(
        *group_keys,
        f"stack(2, true_activity, n, 0L, IF({_IS_CORRECT}, n, 0L), predicted_activity, 0L, n, 0L) "
        "AS (activity, n_true, n_predicted, n_correct)",
    )
    return (
        unpivoted.groupBy(*group_keys, "activity")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_true", "n_predicted", "n_correct")
            )
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(n_correct, n_predicted), 0D) AS precision_score",
            "coalesce(try_divide(n_correct, n_true), 0D) AS recall_score",
            "2 * n_correct / (n_true + n_predicted) AS f1_score",
        )
    )


def compute_overall_metrics(
    labeled: DataFrame, group_keys: Sequence[str] = _VERSION_KEY
) -> DataFrame:
    """Compute ``n_judged``, ``accuracy``, ``weighted_f1`` and ``macro_f1`` over true activities."""
    # Decimal sums are order-independent, so rounding cannot give equal predictions unequal scores.
    weighted_sum = "double(sum(CAST(n_true * f1_score AS DECIMAL(38, 18))))"
    return (
        compute_activity_metrics(labeled, group_keys)
        .filter("n_true > 0")
        .groupBy(*group_keys)
        .agg(
            expr("coalesce(sum(n_true), 0) AS n_judged"),
            expr("sum(n_correct) / sum(n_true) AS accuracy"),
            expr(f"{weighted_sum} / sum(n_true) AS weighted_f1"),
            expr("avg(f1_score) AS macro_f1"),
        )
    )


def compute_calibration(labeled: DataFrame, bins: int = 10) -> DataFrame:
    """Compute accuracy and mean confidence per equal-width bin, and calibration error per version."""
    confidence_bin = expr(f"int(least(floor(confidence * {bins}), {bins - 1}))")
    bin_stats = labeled.groupBy(
        "model_version", confidence_bin.alias("confidence_bin")
    ).agg(
        expr("count(*) AS n"),
        expr("avg(confidence) AS mean_confidence"),
        expr(f"count_if({_IS_CORRECT}) / count(*) AS accuracy"),
    )
    window = Window.partitionBy("model_version")
    weighted_error = F.sum(expr("n * abs(accuracy - mean_confidence)")).over(window)
    return bin_stats.withColumn(
        "calibration_error", weighted_error / F.sum("n").over(window)
    )


def sweep_thresholds(
    labeled: DataFrame, threshold_pcts: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Compute annotation volume and error recall for predictions below each confidence threshold."""
    threshold_structs = ", ".join(
        f"struct({pct} AS threshold_pct, count_if(confidence < {pct} / 100D) AS n_selected, "
        f"count_if(confidence < {pct} / 100D AND wrong) AS n_caught)"
        for pct in map(int, threshold_pcts)
    )
    version_stats = (
        labeled.withColumn("wrong", ~expr(_IS_CORRECT))
        .groupBy("model_version")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(wrong) AS n_wrong"),
            expr(f"array({threshold_structs}) AS steps"),
        )
    )
    return version_stats.selectExpr("*", "inline(steps)").selectExpr(
        "model_version",
        "threshold_pct",
        "n_selected",
        "n_caught",
        "try_divide(n_caught, n_wrong) AS error_recall",
        "try_divide(n - n_selected - (n_wrong - n_caught), n - n_selected) AS accuracy_unselected",
    )


def compute_roc_auc(labeled: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each model version and each of its labels.

    Each positive counts the negatives with a lower score, plus half of any ties. Rows are grouped
    by score and range-partitioned into blocks, so each block needs only the number of negatives in
    the preceding blocks. This avoids a pairwise join and sorting a whole class in one task.
    """
    keys = ["model_version", "slot"]
    labels = lookup_registry_labels(registry)
    true_index = array_position(labels, col("true_activity")) - 1
    score_counts = (
        labeled.select("model_version", true_index.alias("true_slot"), "probabilities")
        .selectExpr(
            "model_version", "true_slot", "posexplode(probabilities) AS (slot, score)"
        )
        .groupBy(*keys, "score")
        .agg(
            expr("count_if(slot = true_slot) AS positives"),
            expr("count_if(slot != true_slot) AS negatives"),
        )
    )
    block_stats = (
        with_range_blocks(score_counts, [*keys, "score"])
        .withColumn(
            "below", sum_preceding("negatives", [*keys, "block"], order="score")
        )
        .groupBy(*keys, "block")
        .agg(
            expr("sum(positives * (below + negatives / 2)) AS wins"),
            expr("sum(positives) AS positives"),
            expr("sum(negatives) AS negatives"),
        )
    )
    pair_count_sql = "double(sum(positives)) * sum(negatives)"
    return (
        block_stats.withColumn("below", sum_preceding("negatives", keys))
        .groupBy(*keys)
        .agg(
            expr("sum(positives) AS n_positive"),
            expr("sum(negatives) AS n_negative"),
            expr(
                f"try_divide(sum(wins + double(positives) * below), {pair_count_sql}) AS auc"
            ),
        )
        .withColumn("activity", get(labels, "slot"))
        .select("model_version", "activity", "n_positive", "n_negative", "auc")
    )


def compute_daily_accuracy(
    predictions: DataFrame,
    annotations: DataFrame,
    threshold: float = LOW_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Compute volume, low-confidence count and accuracy by UTC day of each sample's first prediction.

    ``accuracy_7d`` is the rolling accuracy over that day and the six preceding calendar days.
    """
    projected = predictions.select(
        "sample_id", "predicted_activity", "confidence", *PREDICTION_ORDER
    )
    daily_counts = (
        get_earliest_per_key(projected, ["sample_id"], PREDICTION_ORDER)
        .join(_get_ground_truth(annotations), "sample_id", "left")
        .groupBy(utc_date("scored_at").alias("day"))
        .agg(
            count("*").alias("n_scored"),
            count_if(col("confidence") < threshold).alias("n_low"),
            count("true_activity").alias("n_judged"),
            expr(f"count_if({_IS_CORRECT}) AS n_right"),
        )
    )
    count_cols = ("n_scored", "n_low", "n_judged")
    return (
        daily_counts.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(date_add("day", "age").alias("scored_day"))
        .agg(
            *(
                expr(f"sum({name}) FILTER (WHERE age = 0) AS {name}")
                for name in count_cols
            ),
            expr(
                "max(try_divide(n_right, n_judged)) FILTER (WHERE age = 0) AS accuracy"
            ),
            expr("try_divide(sum(n_right), sum(n_judged)) AS accuracy_7d"),
        )
        .filter("n_scored IS NOT NULL")
    )


def compare_versions(predictions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Count changed, fixed and regressed predictions on the samples each version pair shares.

    A sample has at most one prediction per version. Samples with the same predictions and true
    label are aggregated first, so versions are paired per distinct combination, not per sample.
    """
    latest = get_latest_predictions(
        predictions, ["predicted_activity"], per_version=True
    )
    prediction_struct = (
        "struct(model_version AS version, predicted_activity AS activity)"
    )
    combination_counts = (
        latest.groupBy("sample_id")
        .agg(expr(f"sort_array(collect_list({prediction_struct})) AS answers"))
        .filter("size(answers) > 1")
        .join(_get_ground_truth(annotations), "sample_id", "left")
        .groupBy("answers", "true_activity")
        .agg(count("*").alias("n"))
    )
    conditions = {
        "n_common": "true",
        "n_changed": "old.activity != new.activity",
        "n_judged": "true_activity IS NOT NULL",
        "n_fixed": "old.activity != true_activity AND new.activity = true_activity",
        "n_broken": "old.activity = true_activity AND new.activity != true_activity",
    }
    return (
        combination_counts.selectExpr("*", "posexplode(answers) AS (n_older, new)")
        .selectExpr("*", "explode(slice(answers, 1, n_older)) AS old")
        .groupBy(expr("old.version AS old_version"), expr("new.version AS new_version"))
        .agg(
            *(
                expr(f"sum(IF({sql}, n, 0)) AS {name}")
                for name, sql in conditions.items()
            )
        )
    )
