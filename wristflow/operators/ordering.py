"""Order-dependent operations that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from wristflow.functions.values import quoted
from wristflow.operators.sizing import get_shuffle_partitions
from wristflow.sources.storage import materialize


def _struct(columns: Sequence[str]) -> Column:
    return expr(f"struct({', '.join(map(quoted, columns))})")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(_struct(value_cols), _struct(order)).alias("picked")
    )
    return selected.select(*keys, "picked.*")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, keys, order, max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, keys, order, min_by)


def with_range_blocks(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into blocks of similar size and add the partition ID as ``block``.

    Windows partitioned by key and block stay small even for skewed keys. Each block gets its own
    task, whereas hash partitioning could assign several to one. Range boundaries are sampled and
    can differ between executions, so consume the result once or materialize it.
    """
    blocks = df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    return blocks.repartitionById(get_shuffle_partitions(df.sparkSession), "block")


def sum_preceding(
    value: str | Column, keys: Sequence[str], order: str = "block"
) -> Column:
    """Sum ``value`` over each key's preceding rows. Intended for tables with one row per block."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Number each non-null key's rows from 1 by ``order`` without shuffling a key into one task.

    After a single range shuffle and sort, each partition numbers its rows locally. Offsets computed
    per key and partition then convert these local IDs to row numbers.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    id_cols = {"block": spark_partition_id(), output_col: monotonically_increasing_id()}
    numbered = materialize(sorted_df.withColumns(id_cols), "numbered-rows")
    block_stats = numbered.groupBy(*keys, "block").agg(
        count("*").alias("block_size"), F.min(output_col).alias("first_position")
    )
    offset = sum_preceding("block_size", keys) + 1 - col("first_position")
    block_offsets = block_stats.select(*keys, "block", offset.alias("shift"))
    return numbered.join(block_offsets, [*keys, "block"]).select(
        *df.columns, (col(output_col) + col("shift")).alias(output_col)
    )
