"""Data drift metrics that compare streamed samples with the model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from wristflow.operators.ordering import sum_preceding
from wristflow.operators.profiling import slot_name, unpivot_measurements
from wristflow.schema import MEASUREMENTS, TEXT_COLUMNS
from wristflow.sources.storage import materialize

# Log-scale histogram bins: 128 blocks per power of two, numbered in value order. Any distribution
# of 32-bit floats yields fewer than 72,000 blocks, each with fewer than 100,000 distinct values.
_BLOCK_EXPR = "coalesce(int(signum(value) * floor(128 * (log2(abs(value)) + 150))), 0)"

_COUNTS_PER_SIDE = ("count_if(in_base) AS n_base", "count_if(NOT in_base) AS n_topic")


def _union_base_and_topic(
    base: DataFrame, topic: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return base.selectExpr(*columns, "true AS in_base").union(
        topic.selectExpr(*columns, "false AS in_base")
    )


def _cdf_gap_sql(base_count: str, topic_count: str) -> str:
    return f"abs(try_divide({base_count}, all_base) - try_divide({topic_count}, all_topic))"


def _build_block_histogram(values: DataFrame) -> DataFrame:
    """Build a histogram with both datasets' cumulative counts at the start of each block.

    ``known_gap`` is the column's largest CDF gap at the end of any block. The gap within a block is
    bounded by assuming that all of one dataset's values sort first. ``in_doubt`` flags the blocks
    that could contain a gap larger than ``known_gap``.
    """
    slot_window = Window.partitionBy("slot")
    base_after = "base_before + n_base"
    topic_after = "topic_before + n_topic"
    upper_bound = f"greatest({_cdf_gap_sql(base_after, 'topic_before')}, {_cdf_gap_sql('base_before', topic_after)})"
    return (
        values.groupBy("slot", "block")
        .agg(
            *map(expr, _COUNTS_PER_SIDE),
            expr("sum(IF(in_base, value, 0D)) AS sum_base"),
            expr("sum(IF(in_base, 0D, value)) AS sum_topic"),
            expr("min(value) < max(value) AS mixed"),
        )
        .select(
            "*",
            sum_preceding("n_base", ["slot"]).alias("base_before"),
            sum_preceding("n_topic", ["slot"]).alias("topic_before"),
            F.sum("n_base").over(slot_window).alias("all_base"),
            F.sum("n_topic").over(slot_window).alias("all_topic"),
        )
        .withColumn(
            "known_gap",
            F.max(expr(_cdf_gap_sql(base_after, topic_after))).over(slot_window),
        )
        .withColumn("in_doubt", expr(f"mixed AND {upper_bound} > known_gap"))
    )


def _compute_cdf_gaps(values: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute the CDF gap at every distinct value in the given blocks."""
    block_keys = ["slot", "block"]
    cumulative_window = (
        Window.partitionBy(*block_keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_offsets = blocks.select(
        *block_keys, "base_before", "topic_before", "all_base", "all_topic"
    )
    gap_sql = _cdf_gap_sql("base_before + base_so_far", "topic_before + topic_so_far")
    return (
        values.join(broadcast(blocks.select(*block_keys)), block_keys, "left_semi")
        .groupBy(*block_keys, "value")
        .agg(*map(expr, _COUNTS_PER_SIDE))
        .select(
            *block_keys,
            F.sum("n_base").over(cumulative_window).alias("base_so_far"),
            F.sum("n_topic").over(cumulative_window).alias("topic_so_far"),
        )
        .join(broadcast(block_offsets), block_keys)
        .selectExpr("slot", f"{gap_sql} AS known_gap")
    )


def compute_measurement_drift(
    base: DataFrame, topic: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Compare each measurement's counts and means and compute its exact Kolmogorov-Smirnov distance.

    The distance is the largest gap between the two empirical CDFs. To avoid a full sort, a first
    pass over both datasets builds a histogram of bounded size, and a second pass shuffles only the
    values in blocks that could still contain the largest gap.
    """
    values = (
        unpivot_measurements(
            _union_base_and_topic(base, topic, columns), columns, ["in_base"]
        )
        .filter("value IS NOT NULL")
        .withColumn("block", expr(_BLOCK_EXPR))
    )
    histogram = materialize(_build_block_histogram(values), "drift-histogram")
    refined_gaps = _compute_cdf_gaps(values, histogram.filter("in_doubt"))
    all_slots = base.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS slot"
    )
    return (
        histogram.unionByName(refined_gaps, allowMissingColumns=True)
        .unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            expr("coalesce(sum(n_base), 0) AS n_base"),
            expr("coalesce(sum(n_topic), 0) AS n_topic"),
            expr("try_divide(sum(sum_base), sum(n_base)) AS mean_base"),
            expr("try_divide(sum(sum_topic), sum(n_topic)) AS mean_topic"),
            expr("max(known_gap) AS ks_distance"),
        )
        .select(slot_name(columns), "*")
        .drop("slot")
    )


def compute_category_drift(
    base: DataFrame, topic: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return each category value's count and share in both datasets, flagging ``unseen`` values."""
    counts = materialize(
        _union_base_and_topic(base, topic, columns)
        .unpivot("in_base", list(columns), "column_name", "category_value")
        .filter("category_value IS NOT NULL")
        .groupBy("column_name", "category_value")
        .agg(*map(expr, _COUNTS_PER_SIDE)),
        "drift-counts",
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("n_base").alias("all_base"), F.sum("n_topic").alias("all_topic")
    )
    # The totals have one row per column, so they are safe to broadcast.
    return counts.join(broadcast(totals), "column_name").selectExpr(
        "column_name",
        "category_value",
        "n_base",
        "n_topic",
        "try_divide(n_base, all_base) AS share_base",
        "try_divide(n_topic, all_topic) AS share_topic",
        "n_base = 0 AS unseen",
    )
