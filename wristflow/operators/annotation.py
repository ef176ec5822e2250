"""Sample selection for annotation, and tracking of annotation outcomes.

The selection strategies are uncertainty sampling and query by committee, as described in
B. Settles, *Active Learning*, Morgan & Claypool, 2012.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    element_at,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_micros,
)

from wristflow.functions.clock import HOUR_MICROS, utc_date
from wristflow.functions.values import position_of_max
from wristflow.operators.ordering import get_latest_per_key
from wristflow.operators.registry import lookup_registry_labels
from wristflow.operators.sizing import coalesce_for_aggregation, prefilter_by_keys
from wristflow.operators.skew import salted_join

# Predictions strictly below this threshold are considered low-confidence.
LOW_CONFIDENCE_THRESHOLD = 0.6

PREDICTION_ORDER = ("scored_at", "prediction_id")
ANNOTATION_ORDER = ("annotated_at", "annotation_id")

_PREDICTION_COLUMNS = ("model_version", "predicted_activity", "confidence")


def get_latest_predictions(
    predictions: DataFrame,
    columns: Sequence[str] = _PREDICTION_COLUMNS,
    per_version: bool = False,
) -> DataFrame:
    """Return ``columns`` of each sample's latest prediction, optionally per model version."""
    keys = ["sample_id", "model_version"] if per_version else ["sample_id"]
    projected = predictions.select(*keys, *columns, *PREDICTION_ORDER)
    return get_latest_per_key(projected, keys, PREDICTION_ORDER).select(*keys, *columns)


def _drop_skipped_annotations(annotations: DataFrame) -> DataFrame:
    """Drop annotations with a null label, which only means that the sample was skipped."""
    return annotations.filter("corrected_label IS NOT NULL")


def get_latest_labels(annotations: DataFrame) -> DataFrame:
    """Return each sample's latest annotation with a non-null label."""
    return get_latest_per_key(
        _drop_skipped_annotations(annotations), ["sample_id"], ANNOTATION_ORDER
    )


def filter_low_confidence(
    predictions: DataFrame, threshold: float = LOW_CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the predictions whose confidence is strictly below ``threshold``."""
    return predictions.filter(col("confidence") < threshold)


def select_least_confident(
    predictions: DataFrame,
    annotations: DataFrame,
    batch_size: int = 100,
    threshold: float = LOW_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Select the lowest-confidence unlabelled samples as the next annotation batch."""
    order_by = ("confidence", "sample_id")
    labelled_ids = _drop_skipped_annotations(annotations).select("sample_id").distinct()
    batch = (
        filter_low_confidence(get_latest_predictions(predictions), threshold)
        .join(labelled_ids, "sample_id", "left_anti")
        .orderBy(*order_by)
        .limit(batch_size)
    )
    rank = row_number().over(Window.orderBy(*order_by))
    return batch.select("sample_id", rank.alias("pick_rank"), *_PREDICTION_COLUMNS)


def select_smallest_margins(
    predictions: DataFrame, registry: DataFrame, max_per_activity: int = 20
) -> DataFrame:
    """Select the samples with the smallest top-two probability margin per predicted activity.

    Spark applies the rank limit before the shuffle, so a common activity does not cause skew.
    """
    columns = ["model_version", "predicted_activity", "probabilities"]
    margin_window = Window.partitionBy("predicted_activity").orderBy(
        "margin", "sample_id"
    )
    masked_probs = "zip_with(labels, probabilities, (label, p) -> IF(label = predicted_activity, -1D, p))"
    return (
        get_latest_predictions(predictions, columns)
        .filter("size(probabilities) >= 2")
        .withColumn("descending", sort_array("probabilities", asc=False))
        .withColumn("margin", expr("descending[0] - descending[1]"))
        .withColumn("pick_rank", row_number().over(margin_window))
        .filter(col("pick_rank") <= max_per_activity)
        .withColumn("labels", lookup_registry_labels(registry))
        .withColumn("others", expr(masked_probs))
        .withColumn("runner_up", element_at("labels", position_of_max("others")))
        .select("sample_id", "predicted_activity", "pick_rank", "runner_up", "margin")
    )


def filter_no_majority(sample_votes: DataFrame) -> DataFrame:
    """Return the samples for which no class has more than half of the trees' ``votes``."""
    entropy = "aggregate(votes, 0D, (total, n) -> total - IF(n > 0, n / trees * ln(n / trees), 0D))"
    return (
        sample_votes.withColumn(
            "trees", expr("aggregate(votes, 0D, (total, n) -> total + n)")
        )
        .withColumn("top_votes", array_max("votes").cast("int"))
        .filter("2 * top_votes <= trees")
        .selectExpr(
            "sample_id", "top_activity", "top_votes", f"{entropy} AS vote_entropy"
        )
    )


def join_predictions_with_labels(
    predictions: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Inner-join each sample's latest prediction with its latest label."""
    prefiltered = prefilter_by_keys(predictions, annotations, "sample_id")
    joined = get_latest_predictions(prefiltered).join(
        get_latest_labels(annotations), "sample_id"
    )
    return joined.select(
        "sample_id",
        *_PREDICTION_COLUMNS,
        "corrected_label",
        "annotation_id",
        "annotated_at",
    )


def find_misclassified(predictions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return the samples whose latest prediction differs from their latest label."""
    joined = join_predictions_with_labels(predictions, annotations)
    return joined.filter("corrected_label != predicted_activity")


def find_contradicted_predictions(
    predictions: DataFrame, annotations: DataFrame, within_hours: int
) -> DataFrame:
    """Pair each prediction with every conflicting annotation made up to ``within_hours`` later.

    The join key includes a time bucket of that width, so a prediction is only compared with
    annotations in the same or the next bucket. Salting spreads a hot sample across tasks.
    """

    def time_bucket(time_column: str) -> str:
        return f"floor(unix_seconds({time_column}) / {max(1, within_hours * 3600)})"

    candidate_buckets = f"explode(array({time_bucket('scored_at')}, {time_bucket('scored_at')} + 1)) AS slot"
    bucketed_predictions = predictions.selectExpr("*", candidate_buckets)
    bucketed_annotations = annotations.selectExpr(
        "*", f"{time_bucket('annotated_at')} AS slot"
    )
    delay_micros = unix_micros("annotated_at") - unix_micros("scored_at")
    return (
        salted_join(bucketed_predictions, bucketed_annotations, ["sample_id", "slot"])
        .filter(delay_micros.between(0, within_hours * HOUR_MICROS))
        .filter("corrected_label != predicted_activity")
        .drop("slot")
    )


def compute_daily_backlog(
    predictions: DataFrame,
    annotations: DataFrame,
    threshold: float = LOW_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Compute queued, resolved and open sample counts and mean time to resolution per UTC day.

    A sample is queued at its first low-confidence prediction. It is resolved at its first label,
    or at the time it is queued if it was labelled earlier.
    """
    queued = filter_low_confidence(predictions, threshold).groupBy("sample_id")
    labelled = _drop_skipped_annotations(annotations).groupBy("sample_id")
    samples = (
        queued.agg(F.min("scored_at").alias("queued_at"))
        .join(
            labelled.agg(F.min("annotated_at").alias("labelled_at")),
            "sample_id",
            "left",
        )
        .withColumn(
            "resolved_at", expr("IF(labelled_at < queued_at, queued_at, labelled_at)")
        )
    )
    wait_hours = expr(
        f"(unix_micros(resolved_at) - unix_micros(queued_at)) / {HOUR_MICROS}"
    )
    events = array(
        struct(utc_date("queued_at").alias("queue_day"), expr("double(NULL) AS wait")),
        struct(utc_date("resolved_at").alias("queue_day"), wait_hours.alias("wait")),
    )
    daily_stats = (
        samples.select(inline(events))
        .filter("queue_day IS NOT NULL")
        .groupBy("queue_day")
        .agg(
            expr("count_if(wait IS NULL) AS n_queued"),
            expr("count(wait) AS n_resolved"),
            expr("avg(wait) AS mean_wait_hours"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    backlog = F.sum(expr("n_queued - n_resolved")).over(Window.orderBy("queue_day"))
    return daily_stats.select(
        "queue_day",
        "n_queued",
        "n_resolved",
        backlog.alias("backlog"),
        "mean_wait_hours",
    )


def find_label_conflicts(annotations: DataFrame) -> DataFrame:
    """Return the samples with conflicting labels, as candidates for review.

    ``latest_label`` is the label used by other operators. ``majority_label`` is the most frequent
    label, with ties going to the most recent. Duplicate annotations are counted once.
    """
    sort_key = f"struct({', '.join(ANNOTATION_ORDER)})"
    return (
        _drop_skipped_annotations(annotations)
        .distinct()
        .groupBy("sample_id", "corrected_label")
        .agg(expr("count(*) AS n"), expr(f"max({sort_key}) AS last_given"))
        .groupBy("sample_id")
        .agg(
            expr("sum(n) AS n_annotations"),
            expr("count(*) AS n_labels"),
            expr("max_by(corrected_label, last_given) AS latest_label"),
            expr("max_by(corrected_label, struct(n, last_given)) AS majority_label"),
            expr("max(n) / sum(n) AS majority_share"),
        )
        .filter("n_labels > 1")
    )


def compute_budget_thresholds(
    predictions: DataFrame, percents: Sequence[int] = (1, 5, 10, 25)
) -> DataFrame:
    """Compute the confidence cutoff at each percentile, per model version and activity.

    Duplicate predictions are counted once. Cutoffs are approximate, with at most 0.01% rank error.
    """
    group_keys = ("model_version", "predicted_activity")
    deduplicated = predictions.select(
        "prediction_id", *group_keys, "confidence"
    ).distinct()
    cutoffs = percentile_approx("confidence", [pct / 100 for pct in percents], 10_000)
    grouped = coalesce_for_aggregation(deduplicated).groupBy(*group_keys)
    per_group = grouped.agg(count("*").alias("n"), cutoffs.alias("cutoffs"))
    return per_group.select("*", posexplode("cutoffs").alias("slot", "cutoff")).select(
        *group_keys, get(lit(list(percents)), "slot").alias("budget_pct"), "n", "cutoff"
    )
