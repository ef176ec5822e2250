"""Test that hot blocks are replicated to handle skew and every request sees its full block."""

import pyarrow as pa

from wristflow.llm import blocks
from wristflow.sources.workspace import Workspace


def test_replicates_only_hot_blocks(spark, monkeypatch):
    def count_rows(requests: pa.Table, block: pa.Table) -> pa.Table:
        counts = {"n_visits": [len(requests)], "n_rows": [len(block)]}
        return pa.table({"block": block["block"][:1], **counts})

    monkeypatch.setattr(blocks, "LOAD_PER_COPY", 1000)
    schema = "block int, n_visits bigint, n_rows bigint"
    blocks_df = blocks.repartition_by_block(
        spark.range(40).selectExpr("int(id % 4) AS block", "id"), 4
    )
    requests_df = spark.range(10_000).selectExpr(
        "id AS query_id", "int(IF(id < 9000, 0, 1 + id % 3)) AS block", "1 AS load"
    )
    with Workspace(spark, "visits") as workspace:
        groups = blocks.process_block_requests(
            workspace, requests_df, blocks_df, 4, count_rows, schema
        ).collect()
        assert (
            blocks.process_block_requests(
                workspace, requests_df.limit(0), blocks_df, 4, count_rows, schema
            )
            is None
        )
    assert sorted(group.block for group in groups) == [0] * 9 + [1, 2, 3]
    assert {group.n_rows for group in groups} == {10}
    assert sum(group.n_visits for group in groups) == 10_000
    assert max(group.n_visits for group in groups) < 1200
