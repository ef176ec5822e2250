"""Partition tables into bounded-size blocks and process requests against them, handling skew."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr

from wristflow.operators.sizing import get_shuffle_partitions
from wristflow.sources.workspace import Workspace

# Approximate maximum number of values (16 MB) transferred by the requests to one block replica.
LOAD_PER_COPY = 2**21


def repartition_by_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition by the ``block`` column, assigning blocks to partitions round-robin."""
    return rows.repartitionById(
        max(2, min(n_blocks, get_shuffle_partitions(rows.sparkSession))), "block"
    )


def group_by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group by the ``block`` column, distributing blocks evenly across partitions."""
    return repartition_by_block(rows, n_blocks).groupBy("block")


def process_block_requests(
    workspace: Workspace,
    requests_df: DataFrame,
    blocks_df: DataFrame,
    n_blocks: int,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    ddl: str,
) -> DataFrame | None:
    """Apply ``handler`` to each block's requests and rows. Return None if there are no requests.

    ``requests_df`` has ``query_id``, ``block`` and ``load`` columns and should be cheap to reread.
    ``blocks_df`` must come from ``repartition_by_block`` and keeps its partitioning. Only hot blocks,
    with a load above ``LOAD_PER_COPY``, are replicated and shuffled. Their requests are salted to
    spread the load across the replicas.
    """
    n_replicas = ceil(F.sum("load") / LOAD_PER_COPY).alias("n_copies")
    replica_counts_df = requests_df.groupBy("block").agg(n_replicas)
    max_replicas = replica_counts_df.agg(F.max("n_copies")).first()[0]

    def process_on_primary(df: DataFrame) -> DataFrame:
        return (
            group_by_block(df, n_blocks)
            .cogroup(blocks_df.groupBy("block"))
            .applyInArrow(handler, ddl)
        )

    if max_replicas is None:
        return None
    if max_replicas <= 1:
        return process_on_primary(requests_df)
    hot_blocks = workspace.save(replica_counts_df.filter("n_copies > 1"))
    request_salt = expr(
        "pmod(xxhash64(query_id, block), coalesce(n_copies, 1)) AS copy"
    )
    replica_salt = expr("explode(sequence(1, n_copies - 1)) AS copy")
    salted_df = requests_df.join(hot_blocks.lookup(), "block", "left").select(
        *requests_df.columns, request_salt
    )
    replicas_df = blocks_df.join(hot_blocks.lookup(), "block").select(
        *blocks_df.columns, replica_salt
    )
    n_partitions = get_shuffle_partitions(workspace.spark)
    grouped_requests, grouped_replicas = (
        df.repartition(n_partitions, "block", "copy").groupBy("block", "copy")
        for df in (salted_df.filter("copy > 0"), replicas_df)
    )
    replica_results_df = grouped_requests.cogroup(grouped_replicas).applyInArrow(
        handler, ddl
    )
    return process_on_primary(salted_df.filter("copy = 0")).union(replica_results_df)
