"""Test connected components against union-find, with and without broadcast joins."""

import random

import pytest

from tests.llm.corpus import reference_connected_components, create_documents_df
from wristflow.llm.components import find_connected_components
from wristflow.operators import sizing
from wristflow.sources.workspace import Workspace


@pytest.mark.parametrize("broadcast_keys", [sizing.MAX_BROADCAST_KEYS, -1])
def test_matches_union_find_on_paths_stars_and_incremental_edges(
    spark, settings, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", broadcast_keys)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_nodes = random.Random(1).sample(range(100, 130), 30)
    edges = [(n, n + 1) for n in range(-20, 20)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, leaf) for leaf in range(500, 600)] + [(7, 7), (0, 1), (1, 0)]
    new_edges = [(550, 110), (2000, 2001)]
    with Workspace(spark, "test") as workspace:
        roots = find_connected_components(
            workspace,
            create_documents_df(spark, [*edges, (None, 3)], "a bigint, b bigint"),
        )
        roots = find_connected_components(
            workspace,
            create_documents_df(spark, new_edges, "a bigint, b bigint"),
            roots,
        )
        actual = dict(roots.rows.collect())
    expected = reference_connected_components(
        {node for edge in edges + new_edges for node in edge}, edges + new_edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}
