"""Size limits for collects and broadcasts, and helpers for choosing partition counts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A hash table with this many 64-bit keys stays under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000
# A partial aggregate is at most about 150 KB per task and group, so a merge task reads under 2.5 GB.
MAX_SUMMARISING_TASKS = 16_000


class TooManyRowsError(ValueError):
    """Raised when a table that must fit in memory, such as part of a model, exceeds its row limit."""


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all ``rows``, raising ``TooManyRowsError`` above ``max_rows`` instead of truncating."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise TooManyRowsError(f"More than {max_rows:,} {description}")
    return collected


def collect_arrow_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Like ``collect_bounded``, but return an Arrow table, which is more compact for large results."""
    collected = rows.limit(max_rows + 1).toArrow()
    if len(collected) > max_rows:
        raise TooManyRowsError(f"More than {max_rows:,} {description}")
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small local DataFrame whose exact size is known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter ``rows`` with a broadcast semi join on ``key`` if ``keys_df`` is small enough.

    This is only an optimization that avoids expensive work before a join. If ``keys_df`` has more
    than ``max_keys`` rows, ``rows`` is returned unfiltered. ``keys_df`` should be cheap to count.
    """
    if keys_df.count() > max_keys:
        return rows
    return rows.join(broadcast(keys_df.select(key)), key, "left_semi")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def coalesce_for_aggregation(rows: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, before computing sketches or histograms.

    Each input task emits one partial aggregate per group, and a single task merges them. The cap
    keeps the number of partial aggregates from growing with the data. No rows are dropped.
    """
    return rows.coalesce(MAX_SUMMARISING_TASKS)


def is_underpartitioned(df: DataFrame) -> bool:
    """Return True if ``df``, a shuffle-free scan, would supply rows to at most half of the cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_ids = df.select(spark_partition_id())
    n_partitions = partition_ids.rdd.getNumPartitions()
    if n_cores / 2 < n_partitions <= n_cores:
        # A Parquet row group is read by one task, so some of a file's splits may be empty.
        n_partitions = partition_ids.distinct().count()
    return n_partitions <= n_cores / 2


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all cores if underpartitioned. Use before expensive per-row work."""
    if not is_underpartitioned(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
