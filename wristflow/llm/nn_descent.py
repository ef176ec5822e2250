"""Inner-product nearest-neighbour graph construction with NN-descent (Dong et al., 2011).

A neighbour of a neighbour is likely to be a neighbour. Each pass runs a local join around every
node, the *pivot*: it fetches the vectors of the adjacent nodes, compares them pairwise, and merges
the better pairs into the graph. Pairs in which neither edge is new are skipped.

Pivots are hash-partitioned into blocks of bounded size, and their edges are shuffled as adjacency
lists. Each vector is sent to a block once, however many pivots need it, and in half precision,
which is sufficient for choosing neighbours. As in the paper, the incoming edges of high-degree
nodes are sampled in each pass.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from wristflow.functions.hashing import DEFAULT_SEED
from wristflow.llm import batches
from wristflow.llm.blocks import group_by_block
from wristflow.llm.vectors import DistinctVectors
from wristflow.sources.workspace import Workspace

_NEIGHBOUR_LISTS_DDL = "node bigint, neighbours array<bigint>, scores array<float>"
_CANDIDATES_PER_PIVOT = 3
_PIVOT_BATCH_SIZE = 32
_SHORTCUTS_PER_NODE = 8
_BLOCK_BYTES = 128 * 2**20
_MIN_BLOCK_NODES = 256


@dataclass(frozen=True)
class DescentSettings:
    """Iteration stops when at most ``settled_share`` of the edges are new, or at ``max_passes``."""

    degree: int = 48
    max_passes: int = 12
    settled_share: float = 0.1
    seed: int = DEFAULT_SEED

    @property
    def most_links(self) -> int:
        """The maximum number of links per node in the final graph."""
        return 2 * self.degree + _SHORTCUTS_PER_NODE


def choose_block_count(vectors: DistinctVectors, degree: int) -> int:
    """Choose enough blocks to fit each block's neighbour vectors in a task and keep cores busy."""
    bytes_per_node = 2 * degree * (2 * vectors.dimension + 64)
    parallelism = vectors.nodes.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(parallelism, math.ceil(vectors.n_nodes / _MIN_BLOCK_NODES))
    return max(
        1, min_blocks, math.ceil(vectors.n_nodes * bytes_per_node / _BLOCK_BYTES)
    )


def _assign_block(node_col: str, n_blocks: int, *salt: int) -> Column:
    return (
        pmod(xxhash64(node_col, *map(lit, salt)), n_blocks).cast("int").alias("block")
    )


def _build_neighbour_table(
    nodes, neighbours: np.ndarray, scores: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    columns = [
        nodes,
        batches.to_list_array(neighbours, offsets),
        batches.to_list_array(scores, offsets),
    ]
    return pa.table(columns, ["node", "neighbours", "scores"])


def _to_half_precision(nodes: DataFrame) -> DataFrame:
    """Return ``node`` and its ``vector`` as float16 bytes, scaled globally to [-1, 1]."""
    max_abs_df = nodes.selectExpr(
        "max(greatest(array_max(vector), -array_min(vector)))"
    )
    max_abs = float(max_abs_df.first()[0])

    @arrow_udf("binary")
    def pack_vectors(vectors: pa.Array) -> pa.Array:
        values, offsets = batches.from_list_array(vectors)
        fp16_values = (values.astype(float) / max_abs).astype(np.float16)
        return batches.to_binary_array(fp16_values, 2 * offsets).cast(pa.binary())

    return nodes.select("node", pack_vectors("vector").alias("vector"))


def _unpack_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    fp16_values = batches.get_bytes_and_offsets(vectors.combine_chunks())[0].view(
        np.float16
    )
    return fp16_values.astype(np.float32).reshape(len(vectors), -1)


def _random_initial_candidates(
    points: DataFrame, n_nodes: int, n_blocks: int, settings: DescentSettings
) -> DataFrame:
    """Initialise each node's candidates with its nearest nodes in up to two small random groups."""
    n_groups = math.ceil(n_nodes / (2 * settings.degree))
    n_draws = 2 if n_groups > 1 else 1
    k = math.ceil(settings.degree / n_draws)

    def find_nearest_in_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes = group["node"].to_numpy()
        vectors = _unpack_vectors(group["vector"])
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[
            :, : min(k, len(nodes) - 1)
        ]
        offsets = np.arange(len(nodes) + 1) * top_indices.shape[1]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        return _build_neighbour_table(
            nodes, nodes[top_indices].ravel(), top_scores.ravel(), offsets
        )

    group_ids = [
        _assign_block("node", n_groups, settings.seed, n) + n * n_groups
        for n in range(n_draws)
    ]
    assigned_points = points.withColumn("block", explode(array(*group_ids)))
    return group_by_block(assigned_points, n_blocks * n_draws).applyInArrow(
        find_nearest_in_group, _NEIGHBOUR_LISTS_DDL
    )


def _top_incoming_edges(edges: DataFrame, order_by: Column, degree: int) -> DataFrame:
    """Keep up to ``degree`` incoming edges per node. Spark prunes hot keys before the shuffle."""
    rank = row_number().over(Window.partitionBy("neighbour").orderBy(order_by, "node"))
    return edges.withColumn("rank", rank).filter(col("rank") <= degree).drop("rank")


def _top_candidates(
    nodes: np.ndarray, pairs: np.ndarray, scores: np.ndarray, degree: int
) -> pa.Table:
    """Keep the top ``degree`` candidates per node; no others could enter its list, even for a hub.

    Each pair packs two indices into ``nodes``: source (high 32 bits) and candidate (low 32 bits).
    """
    unique_pairs, first_indices = np.unique(pairs, return_index=True)
    sources, counts = np.unique(unique_pairs >> 32, return_counts=True)
    scores = scores[first_indices]
    starts = batches.lengths_to_offsets(counts)
    keep_mask = np.ones(len(unique_pairs), bool)
    for i in np.flatnonzero(counts > degree):
        node_scores = scores[starts[i] : starts[i + 1]]
        keep_mask[starts[i] + np.argsort(-node_scores, kind="stable")[degree:]] = False
    offsets = batches.lengths_to_offsets(np.minimum(counts, degree))
    return _build_neighbour_table(
        nodes[sources],
        nodes[unique_pairs[keep_mask] & (2**32 - 1)],
        scores[keep_mask],
        offsets,
    )


def _local_join(edges: pa.Table, points: pa.Table, degree: int) -> pa.Table:
    """Compare each pivot's members and return top candidates that beat a node's worst neighbour."""
    points = points.sort_by("member")
    nodes = points["member"].to_numpy()
    min_scores = points["floor"].to_numpy()
    vectors = _unpack_vectors(points["vector"])
    member_ids, offsets = batches.from_list_array(edges["members"])
    members = nodes.searchsorted(member_ids)
    is_new = batches.from_list_array(edges["is_new"])[0]
    pivots = np.unique(edges["pivot"].to_numpy(), return_inverse=True)[1][
        batches.offsets_to_segment_ids(offsets)
    ]

    # Sort by pivot and member, new edges first, so a deduplicated mutual edge is new if either is.
    keys = np.sort(pivots << 33 | members << 1 | ~is_new)
    keys = keys[batches.run_start_mask(keys >> 1)]
    sizes = np.bincount(keys >> 33)
    is_valid = np.arange(sizes.max()) < sizes[:, None]
    adjacency = np.zeros(is_valid.shape, np.int64)
    is_old = np.ones(is_valid.shape, bool)
    adjacency[is_valid], is_old[is_valid] = keys >> 1 & (2**32 - 1), keys & 1

    pairs = [np.empty(0, np.int64)]
    pair_scores = [np.empty(0, np.float32)]
    active_pivots = np.flatnonzero(~is_old.all(axis=1))
    is_self_pair = np.eye(is_valid.shape[1], dtype=bool)
    for batch in np.split(
        active_pivots, range(_PIVOT_BATCH_SIZE, len(active_pivots), _PIVOT_BATCH_SIZE)
    ):
        batch_members = adjacency[batch]
        batch_is_old = is_old[batch]
        batch_vectors = vectors[batch_members]
        scores = batch_vectors @ np.ascontiguousarray(batch_vectors.transpose(0, 2, 1))
        skip_mask = (
            batch_is_old[:, :, None] & batch_is_old[:, None, :]
            | ~is_valid[batch][:, None, :]
            | is_self_pair
        )
        scores -= skip_mask * np.float32(1e30)
        thresholds = np.where(
            is_valid[batch], np.maximum(min_scores[batch_members], -1e29), np.inf
        )
        for _ in range(_CANDIDATES_PER_PIVOT):
            top_indices = scores.argmax(axis=2, keepdims=True)
            top_scores = np.take_along_axis(scores, top_indices, axis=2)[..., 0]
            np.put_along_axis(scores, top_indices, -np.inf, axis=2)
            candidate_pairs = batch_members << 32 | np.take_along_axis(
                batch_members, top_indices[..., 0], axis=1
            )
            pairs.append(candidate_pairs[top_scores > thresholds])
            pair_scores.append(top_scores[top_scores > thresholds])

    return _top_candidates(
        nodes, np.concatenate(pairs), np.concatenate(pair_scores), degree
    )


def _neighbours_of_neighbours(
    workspace: Workspace,
    graph: DataFrame,
    points: DataFrame,
    n_blocks: int,
    degree: int,
    salt: int,
) -> DataFrame:
    """Find closer candidate neighbours for each node among those that share a pivot with it."""
    edges = graph.selectExpr(
        "node", "inline(arrays_zip(neighbours, is_new)) AS (neighbour, is_new)"
    )
    incoming = workspace.save(
        _top_incoming_edges(edges, F.hash("node", "neighbour", lit(salt)), degree)
        .groupBy("neighbour")
        .agg(collect_list(struct("node", "is_new")).alias("edges"))
        .select("neighbour", "edges.node", "edges.is_new")
    )
    outgoing = graph.select("node", "neighbours", "is_new").filter(
        "size(neighbours) > 0"
    )
    adjacency = outgoing.union(incoming.rows).toDF("pivot", "members", "is_new")
    block_members = adjacency.select(
        _assign_block("pivot", n_blocks), explode("members").alias("member")
    )
    min_score_sql = f"coalesce(get(scores, {degree - 1}), float('-inf'))"
    member_vectors = points.join(graph.selectExpr("node", min_score_sql), "node").toDF(
        "member", "vector", "floor"
    )
    return (
        group_by_block(
            adjacency.select("*", _assign_block("pivot", n_blocks)), n_blocks
        )
        .cogroup(
            group_by_block(
                block_members.distinct().join(member_vectors, "member"), n_blocks
            )
        )
        .applyInArrow(
            lambda block_edges, block_points: _local_join(
                block_edges, block_points, degree
            ),
            _NEIGHBOUR_LISTS_DDL,
        )
    )


def _merge_candidates(
    graph: DataFrame | None, candidates: DataFrame, n_blocks: int, degree: int
) -> DataFrame:
    """Merge candidates into each node's top neighbours, best first; ``is_new`` marks additions."""

    def keep_top_neighbours(block: pa.Table) -> pa.Table:
        block = block.sort_by([("node", "ascending"), ("offered", "ascending")])
        neighbours, offsets = batches.from_list_array(block["neighbours"])
        scores = batches.from_list_array(block["scores"])[0]
        nodes = block["node"].to_numpy()
        is_first = batches.run_start_mask(nodes)
        bounds = np.append(offsets[:-1][is_first], offsets[-1])
        top_per_node = []
        for start, end in zip(bounds, bounds[1:]):
            unique_indices = (
                start + np.unique(neighbours[start:end], return_index=True)[1]
            )
            top_per_node.append(
                unique_indices[
                    np.argsort(-scores[unique_indices], kind="stable")[:degree]
                ]
            )
        top_offsets = batches.lengths_to_offsets(list(map(len, top_per_node)))
        top_indices = np.concatenate(top_per_node)
        is_new = block["offered"].to_numpy()[
            batches.offsets_to_segment_ids(offsets)[top_indices]
        ]
        merged = _build_neighbour_table(
            nodes[is_first], neighbours[top_indices], scores[top_indices], top_offsets
        )
        return merged.append_column(
            "is_new", batches.to_list_array(is_new, top_offsets)
        )

    neighbour_lists = candidates.withColumn("offered", lit(True))
    if graph is not None:
        neighbour_lists = neighbour_lists.union(
            graph.select(*candidates.columns, lit(False))
        )
    blocks = group_by_block(
        neighbour_lists.select("*", _assign_block("node", n_blocks)), n_blocks
    )
    return blocks.applyInArrow(
        keep_top_neighbours, f"{_NEIGHBOUR_LISTS_DDL}, is_new array<boolean>"
    )


def build_neighbour_graph(
    workspace: Workspace, vectors: DistinctVectors, settings: DescentSettings
) -> DataFrame:
    """Build the search graph, with columns ``node`` and ``links``. Requires at least one node.

    A node links to its neighbours, its nearest reverse neighbours, and a few of its random initial
    neighbours, which keep distant clusters connected.
    """
    degree = settings.degree
    n_blocks = choose_block_count(vectors, settings.degree)
    points = workspace.save(_to_half_precision(vectors.nodes)).rows
    candidates = _random_initial_candidates(points, vectors.n_nodes, n_blocks, settings)
    graph = initial_graph = workspace.save(
        _merge_candidates(None, candidates, n_blocks, degree)
    ).rows
    for iteration in range(settings.max_passes):
        salt = settings.seed + iteration
        candidates = _neighbours_of_neighbours(
            workspace, graph, points, n_blocks, degree, salt
        )
        graph = workspace.save(
            _merge_candidates(graph, candidates, n_blocks, degree)
        ).rows
        edge_flags = graph.select(explode("is_new").alias("is_new"))
        n_new, n_edges = edge_flags.agg(count_if("is_new"), count("*")).first()
        if n_new <= settings.settled_share * n_edges:
            break

    edges = graph.selectExpr(
        "node", "inline(arrays_zip(neighbours, scores)) AS (neighbour, score)"
    )
    incoming = _top_incoming_edges(edges, desc("score"), degree)
    return (
        graph.select("node", "neighbours")
        .union(incoming.groupBy("neighbour").agg(collect_list("node")))
        .union(
            initial_graph.select("node", F.slice("neighbours", 1, _SHORTCUTS_PER_NODE))
        )
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("neighbours"))).alias("links"))
    )
