"""Activity summaries, label coverage per watch and sessionization of samples into bouts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    lag,
    max_by,
    min_by,
    timestamp_micros,
    unix_micros,
    when,
)

from wristflow.functions.clock import SECOND_MICROS, utc_date
from wristflow.functions.values import finite_sql
from wristflow.operators.ordering import with_range_blocks, sum_preceding
from wristflow.schema import LABEL, STAMP
from wristflow.sources.storage import materialize

_ACTIVITY_SUMMARY_SQL = f"""
SELECT {LABEL},
       count(*) AS n_samples,
       count(DISTINCT watch_id) AS n_watches,
       avg(IF(speed >= 0, {finite_sql("speed")}, NULL)) AS mean_speed,
       min({STAMP}) AS first_stamp,
       max({STAMP}) AS last_stamp
FROM IDENTIFIER(:cleaned)
GROUP BY {LABEL}
"""


def summarise_activities(spark: SparkSession, table_name: str) -> DataFrame:
    """Compute sample and watch counts, mean speed and time span per activity in a table or view.

    A negative speed means the watch had no GPS fix and is excluded from the mean. The samples are
    scanned once; shares are computed from the materialized summary.
    """
    summary = materialize(
        spark.sql(_ACTIVITY_SUMMARY_SQL, {"cleaned": table_name}), "activity-summary"
    )
    share = col("n_samples") / summary.agg(F.sum("n_samples")).scalar()
    return summary.select(
        LABEL, "n_samples", share.alias("share"), *summary.columns[2:]
    )


def compute_label_coverage(samples: DataFrame) -> DataFrame:
    """Compute each watch's label coverage and most frequent labelled activity.

    Grouping sets count samples by label and by day in one scan, so only those counts are shuffled.
    """
    counts = (
        samples.select("watch_id", LABEL, utc_date(STAMP).alias("day"))
        .groupingSets(
            [["watch_id", LABEL], ["watch_id", "day"]], "watch_id", LABEL, "day"
        )
        .agg(count("*").alias("n"), (grouping("day") == 0).alias("by_day"))
    )
    rank_struct_sql = f"struct(-n AS rank, {LABEL} AS activity, n)"
    watch_stats = counts.groupBy("watch_id").agg(
        expr("sum(IF(by_day, n, 0)) AS n_samples"),
        expr(f"sum(IF({LABEL} IS NULL, 0, n)) AS n_labelled"),
        expr("count(day) AS n_days"),
        expr(f"count({LABEL}) AS n_activities"),
        expr(f"min({rank_struct_sql}) FILTER (WHERE {LABEL} IS NOT NULL) AS top"),
    )
    return watch_stats.selectExpr(
        "watch_id",
        "n_samples",
        "n_labelled",
        "100D * n_labelled / n_samples AS pct_labelled",
        "n_days",
        "n_activities",
        "top.activity AS top_activity",
        "top.n / n_labelled AS top_share",
    )


def _continues_bout(
    label_col: str,
    time_col: str,
    prev_label_col: str,
    prev_time_col: str,
    window: WindowSpec,
    max_gap_micros: int,
) -> Column:
    """Return 1 if a row continues the bout of the previous row in ``window``, otherwise 0."""
    same_activity = col(label_col) == lag(prev_label_col).over(window)
    within_max_gap = col(time_col) - lag(prev_time_col).over(window) <= max_gap_micros
    return when(same_activity & within_max_gap, 1).otherwise(0)


def sessionize_activity_bouts(
    samples: DataFrame, max_gap_seconds: int = 60
) -> DataFrame:
    """Sessionize each watch's samples into single-activity bouts, numbered from 1 in time order.

    A bout ends when the label changes or the gap to the next sample exceeds ``max_gap_seconds``.
    Samples with no label or timestamp are ignored and do not end a bout.

    To avoid processing a whole watch in one task, bouts are first detected within range-partitioned
    blocks. Block boundaries are then compared to merge bouts that span blocks and to offset each
    block's bout numbers.
    """
    max_gap_micros = max_gap_seconds * SECOND_MICROS
    valid_samples = samples.dropna(subset=[LABEL, STAMP]).select(
        "watch_id", unix_micros(STAMP).alias("at"), "sample_id", LABEL
    )
    time_window = Window.partitionBy("watch_id", "block").orderBy("at", "sample_id")
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_bouts = materialize(
        with_range_blocks(valid_samples, ["watch_id", "at", "sample_id"])
        .withColumn(
            "starts",
            1 - _continues_bout(LABEL, "at", LABEL, "at", time_window, max_gap_micros),
        )
        .withColumn("piece_no", F.sum("starts").over(cumulative_window))
        .groupBy("watch_id", "block", "piece_no", LABEL)
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count("*").alias("n"),
        ),
        "bout-pieces",
    )

    block_boundaries = partial_bouts.groupBy("watch_id", "block").agg(
        F.max("piece_no").alias("n_pieces"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        min_by(LABEL, "piece_no").alias("first_label"),
        max_by(LABEL, "piece_no").alias("last_label"),
    )
    block_window = Window.partitionBy("watch_id").orderBy("block")
    continues_previous = _continues_bout(
        "first_label", "first_at", "last_label", "last_at", block_window, max_gap_micros
    )
    n_preceding_bouts = sum_preceding(expr("n_pieces - carries_on"), ["watch_id"])
    block_offsets = block_boundaries.withColumn(
        "carries_on", continues_previous
    ).select(
        "watch_id", "block", (n_preceding_bouts - col("carries_on")).alias("shift")
    )
    return (
        partial_bouts.join(block_offsets, ["watch_id", "block"])
        .groupBy("watch_id", expr("piece_no + shift").alias("bout_no"), LABEL)
        .agg(
            timestamp_micros(F.min("first_at")).alias("started_at"),
            timestamp_micros(F.max("last_at")).alias("ended_at"),
            F.sum("n").alias("n_samples"),
        )
    )
