"""Test k-NN graph construction and search against brute force for high recall and exact scores."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus import EMBEDDING_DDL, create_documents_df
from wristflow.llm import blocks, graph_search
from wristflow.llm.graph_search import build_index, search
from wristflow.llm.nn_descent import DescentSettings
from wristflow.llm.queries import nearest_neighbours
from wristflow.llm.tables import read_table


def compute_recall(results: list, vectors: np.ndarray, queries: dict, k: int) -> float:
    """Return recall@k, asserting that the ranks and scores in the results are correct."""
    hits = 0
    for query_id, query in queries.items():
        scores = (vectors * query).sum(axis=1)
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        true_neighbours = [
            n for n in np.argsort(-scores, kind="stable")[: k + 1] if n != query_id
        ][:k]
        hits += len({row.vec_id for row in rows} & set(true_neighbours))
    return hits / (k * len(queries))


def test_recall_on_clustered_vectors_with_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((12, 24))
    points = centres[rng.integers(12, size=2100)] + 0.7 * rng.standard_normal(
        (2100, 24)
    )
    points *= rng.uniform(0.7, 1.3, (2100, 1))
    vectors = np.concatenate([points[:2000], points[[5] * 1000]])
    embeddings_df = create_documents_df(
        spark, enumerate(vectors.tolist()), EMBEDDING_DDL
    )
    index = build_index(embeddings_df, DescentSettings(degree=16))

    adjacency = dict(index.nodes.select("node", "links").collect())
    assert len(adjacency) == 2000 and index.members.count() == 3000
    scores = points[:2000] @ points[:2000].T
    np.fill_diagonal(scores, -np.inf)
    true_neighbours = np.argsort(-scores, axis=1)[:, :5]
    assert (
        np.mean(
            [
                np.isin(true_neighbours[node], neighbours)
                for node, neighbours in adjacency.items()
            ]
        )
        > 0.9
    )

    indexed_queries = {n: vectors[n] for n in range(0, 3000, 50)}
    unseen_queries = {10_000 + n: point for n, point in enumerate(points[2000:])}
    query_rows = [
        (n, query.tolist()) for n, query in (indexed_queries | unseen_queries).items()
    ]
    results = search(
        index, create_documents_df(spark, query_rows, EMBEDDING_DDL), k=10
    ).collect()
    assert compute_recall(results, vectors, indexed_queries, 10) > 0.95
    assert compute_recall(results, vectors, unseen_queries, 10) > 0.9


def reference_beam_search(
    adjacency: dict, scores: np.ndarray, entry_nodes: list[int], beam_width: int
) -> list[int]:
    beam, frontier = [], set(entry_nodes)
    while frontier:
        next_beam = sorted(
            frontier | set(beam), key=lambda node: (-scores[node], node)
        )[:beam_width]
        frontier = {
            neighbour
            for node in next_beam
            if node not in beam
            for neighbour in adjacency[node]
        } - set(next_beam)
        beam = next_beam
    return beam


def test_search_matches_reference_with_repartitioned_and_replicated_blocks(
    spark, monkeypatch
):
    vectors = np.random.default_rng(1).standard_normal((400, 12))
    embeddings_df = create_documents_df(
        spark, enumerate(vectors.tolist()), EMBEDDING_DDL
    )
    index = build_index(embeddings_df, DescentSettings(degree=3, max_passes=1))
    nodes = index.nodes.collect()
    adjacency = {row.node: row.links for row in nodes}
    expected = []
    for query_id in range(0, 400, 20):
        beam = reference_beam_search(
            adjacency, vectors @ vectors[query_id], [*index.entry_nodes, query_id], 5
        )
        neighbours = [node for node in beam if node != query_id][:4]
        expected += [(query_id, rank, node) for rank, node in enumerate(neighbours, 1)]

    block_ids = graph_search.get_block_ids(np.array(list(adjacency)), 50).tolist()
    reassigned_nodes = [
        (row.node, row.vector, row.links, block_id)
        for row, block_id in zip(nodes, block_ids)
    ]
    schema = "node bigint, vector array<double>, links array<bigint>, block int"
    monkeypatch.setattr(blocks, "LOAD_PER_COPY", 100)
    repartitioned_index = replace(
        index, nodes=create_documents_df(spark, reassigned_nodes, schema), n_blocks=50
    )
    result_df = search(
        repartitioned_index, embeddings_df.filter("vec_id % 20 = 0"), k=4, beam=5
    )
    assert_same_rows(result_df.drop("score"), expected)


def test_search_skips_invalid_rows_and_breaks_ties_by_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
    ]
    valid_rows = [(10, [1.0, 0.0])] * 2 + [
        (11, [1.0, 5.0]),
        (12, [1.0, 0.0]),
        (13, [-2.0, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [9.0, 9.0])]
    embeddings_df = create_documents_df(spark, rows, EMBEDDING_DDL).withColumns(
        {"node": lit("x"), "score": lit(None)}
    )
    assert_same_rows(
        search(
            build_index(embeddings_df),
            embeddings_df.filter("vec_id <= 10 OR vec_id IS NULL"),
            k=20,
        ),
        [(10, 1, 11, 1.0), (10, 2, 12, 1.0), (10, 3, 13, -2.0)],
    )


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    single_row_df = create_documents_df(spark, [(1, [1.0, 2.0])], EMBEDDING_DDL)
    assert (
        search(build_index(single_row_df.limit(0)), single_row_df, k=3).collect() == []
    )
    index = build_index(single_row_df)
    assert search(index, single_row_df, k=3).collect() == []
    assert search(index, single_row_df.limit(0), k=3).collect() == []


def test_nearest_neighbours_query_meets_recall_target(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    rows = read_table(spark, larger_data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    queries = {n: vectors[n] for n in range(0, len(rows), 20)}
    assert (
        compute_recall(
            nearest_neighbours(spark, larger_data_dir).collect(), vectors, queries, 20
        )
        > 0.97
    )
