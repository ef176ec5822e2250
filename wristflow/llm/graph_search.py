"""Approximate nearest neighbours by greedy beam search over a distributed neighbour graph.

The graph is hash-partitioned into blocks and is never collected or broadcast. Each query keeps a
beam of its best nodes so far and alternates between two block requests: expanding the nodes that
just entered the beam, and scoring their neighbours. It stops when no new node enters the beam, so
neither its work nor its result depends on the number of blocks.

All queries advance in lockstep, so the number of Spark jobs scales with the longest search path.
Hot blocks, such as those holding an entry node or a hub, are replicated across several tasks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_compact,
    arrow_udf,
    col,
    desc,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wristflow.llm import batches
from wristflow.llm.blocks import (
    process_block_requests,
    group_by_block,
    repartition_by_block,
)
from wristflow.llm.nn_descent import (
    DescentSettings,
    choose_block_count,
    build_neighbour_graph,
)
from wristflow.llm.vectors import deduplicate_vectors, filter_valid_vectors
from wristflow.operators.sizing import cached
from wristflow.sources.storage import materialize, create_empty_dataframe
from wristflow.sources.workspace import Workspace

NEIGHBOUR_DDL = "query_id bigint, rank int, vec_id bigint, score double"

_ENTRY_NODES = 64
_QUERY_BATCH_SIZE = 128
_NODE_DDL = "node bigint, vector array<double>, links array<bigint>"
_CANDIDATES_DDL = "query_id bigint, nodes array<bigint>, scores array<double>"
_RESPONSE_DDL = f"{_CANDIDATES_DDL}, links array<bigint>"
_BEAM_DDL = (
    f"{_CANDIDATES_DDL}, vector array<double>, floor double, "
    "visits array<struct<block: int, wanted: array<bigint>>>"
)


@dataclass(frozen=True)
class GraphIndex:
    """A neighbour graph index partitioned into blocks.

    ``nodes`` has ``node``, ``vector``, ``links`` and ``block``; ``members`` maps ids to nodes.
    """

    nodes: DataFrame
    members: DataFrame
    entry_nodes: list[int]
    n_blocks: int
    dimension: int
    most_links: int


def get_block_ids(nodes: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return the block id of each node."""
    return (batches.splitmix64(nodes) % np.uint64(n_blocks)).astype(np.int32)


def build_index(
    embeddings: DataFrame, settings: DescentSettings = DescentSettings()
) -> GraphIndex:
    """Index every valid vector; see ``vectors.filter_valid_vectors``. Duplicates share a node."""
    spark = embeddings.sparkSession
    with Workspace(spark, "nn-descent") as workspace:
        vectors = deduplicate_vectors(workspace, embeddings)
        members = materialize(vectors.members, "graph-members")
        if not vectors.n_nodes:
            return GraphIndex(
                create_empty_dataframe(spark, f"{_NODE_DDL}, block int"),
                members,
                [],
                1,
                1,
                0,
            )
        n_blocks = choose_block_count(vectors, settings.degree)

        @arrow_udf("int")
        def assign_block(nodes: pa.Array) -> pa.Array:
            return pa.array(get_block_ids(nodes.to_numpy(), n_blocks))

        graph = vectors.nodes.join(
            build_neighbour_graph(workspace, vectors, settings), "node"
        )
        nodes = materialize(
            graph.drop("copies").withColumn("block", assign_block("node")), "graph"
        )
    entry_rows = (
        nodes.select("node").orderBy(xxhash64("node")).limit(_ENTRY_NODES).collect()
    )
    entry_nodes = [row.node for row in entry_rows]
    return GraphIndex(
        nodes, members, entry_nodes, n_blocks, vectors.dimension, settings.most_links
    )


def _split_list_column(
    column: pa.ChunkedArray, start_rows: np.ndarray | slice = slice(None)
) -> list[np.ndarray]:
    """Split a list column into one array per row, or per row range starting at ``start_rows``."""
    values, offsets = batches.from_list_array(column)
    return np.split(values, offsets[:-1][start_rows][1:])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = [[row[i] for row in rows] for i in range(len(schema))]
    return pa.table(
        [pa.array(column, dtype) for column, dtype in zip(columns, schema.types)],
        schema,
    )


@dataclass(frozen=True)
class _BlockRequestHandler:
    """Defines one type of block request.

    Holds the request and block columns it needs, a SQL expression estimating the number of values
    transferred (``load``), and the function that builds the response (``reply``).
    """

    visit_columns: list[str]
    block_columns: list[str]
    load: str
    reply: Callable[[pa.Table, pa.Table], pa.Table]


def _make_score_handler(index: GraphIndex, beam: int) -> _BlockRequestHandler:
    """Create a handler that scores the requested nodes and returns those eligible for the beam."""
    schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_DDL))

    def score_nodes(requests: pa.Table, block: pa.Table) -> pa.Table:
        if not len(requests):
            return schema.empty_table()
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        vectors = batches.to_matrix(block["vector"]).astype(float)
        responses = []
        for query_id, min_score, query, requested_nodes in zip(
            requests["query_id"].to_numpy(),
            requests["floor"].to_numpy(),
            batches.to_matrix(requests["vector"]),
            _split_list_column(requests["wanted"]),
        ):
            scores = np.einsum(
                "ij,j->i", vectors[nodes.searchsorted(requested_nodes)], query
            )
            if len(eligible := np.flatnonzero(scores >= min_score)):
                eligible = eligible[np.argsort(-scores[eligible], kind="stable")[:beam]]
                responses.append(
                    (query_id, requested_nodes[eligible], scores[eligible], None)
                )
        return _table(responses, schema)

    return _BlockRequestHandler(
        ["vector", "floor"],
        ["vector"],
        f"{index.dimension} + size(wanted)",
        score_nodes,
    )


def _make_expand_handler(index: GraphIndex) -> _BlockRequestHandler:
    """Create a handler that returns the distinct neighbours of the requested nodes."""
    schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_DDL))

    def expand_nodes(requests: pa.Table, block: pa.Table) -> pa.Table:
        if not len(requests):
            return schema.empty_table()
        adjacency = dict(
            zip(block["node"].to_pylist(), _split_list_column(block["links"]))
        )
        responses = []
        for query_id, requested_nodes in zip(
            requests["query_id"].to_numpy(), _split_list_column(requests["wanted"])
        ):
            neighbours = np.sort(
                np.concatenate([adjacency[node] for node in requested_nodes.tolist()])
            )
            responses.append(
                (query_id, None, None, neighbours[batches.run_start_mask(neighbours)])
            )
        return _table(responses, schema)

    return _BlockRequestHandler(
        [], ["links"], f"{index.most_links} * size(wanted)", expand_nodes
    )


def _advance_beams(
    search_state: DataFrame, n_groups: int, n_blocks: int, beam: int
) -> DataFrame:
    """Merge responses into each query's beam and build its next block requests.

    The beam is the row with a non-null vector. After a scoring step, a query requests the nodes
    that just entered its beam; after an expansion step, the neighbours not already in it.
    """
    schema = to_arrow_schema(StructType.fromDDL(_BEAM_DDL))

    def merge(rows: pa.Table) -> pa.Table:
        rows = rows.append_column("is_reply", rows["vector"].is_null())
        rows = rows.sort_by([("query_id", "ascending"), ("is_reply", "ascending")])
        beam_rows = np.flatnonzero(~rows["is_reply"].to_numpy())
        beam_sizes = np.diff(batches.from_list_array(rows["nodes"])[1])[beam_rows]
        list_columns = (
            _split_list_column(rows[name], beam_rows)
            for name in ("vector", "nodes", "scores", "links")
        )
        beams = []
        for query_id, current_size, vector, nodes, scores, links in zip(
            rows["query_id"].to_numpy()[beam_rows], beam_sizes, *list_columns
        ):
            top_indices = np.lexsort((nodes, -scores))[:beam]
            frontier = np.sort(
                np.append(
                    nodes[top_indices[top_indices >= current_size]],
                    links[~np.isin(links, nodes)],
                )
            )
            frontier = frontier[batches.run_start_mask(frontier)]
            block_ids = get_block_ids(frontier, n_blocks)
            order = np.argsort(block_ids, kind="stable")
            block_starts = np.flatnonzero(batches.run_start_mask(block_ids[order]))
            requests = list(
                zip(
                    block_ids[order][block_starts],
                    np.split(frontier[order], block_starts[1:]),
                )
            )
            min_score = scores[top_indices[-1]] if len(top_indices) == beam else -np.inf
            beams.append(
                (
                    query_id,
                    nodes[top_indices],
                    scores[top_indices],
                    vector,
                    min_score,
                    requests,
                )
            )
        return _table(beams, schema)

    bucketed = search_state.withColumn(
        "block", pmod(xxhash64("query_id"), n_groups).cast("int")
    )
    return group_by_block(bucketed, n_groups).applyInArrow(merge, _BEAM_DDL)


def _run_beam_search(
    workspace: Workspace, index: GraphIndex, initial_state: DataFrame, beam: int
) -> DataFrame:
    """Return each query's final beam, given its ``vector`` and ``links`` in ``initial_state``."""
    n_groups = max(1, math.ceil(initial_state.count() / _QUERY_BATCH_SIZE))
    search_state = create_empty_dataframe(workspace.spark, _RESPONSE_DDL).unionByName(
        initial_state, allowMissingColumns=True
    )
    finished_beams = []
    # Cache the graph partitioned by block so it is shuffled once rather than on every step.
    with cached(repartition_by_block(index.nodes, index.n_blocks)) as graph:
        for handler in cycle(
            [_make_score_handler(index, beam), _make_expand_handler(index)]
        ):
            beams = workspace.save(
                _advance_beams(search_state, n_groups, index.n_blocks, beam)
            ).rows
            finished_beams.append(beams.where("size(visits) = 0"))
            requests = beams.select(
                "query_id", *handler.visit_columns, inline("visits")
            )
            responses = process_block_requests(
                workspace,
                requests.withColumn("load", expr(handler.load)),
                graph.select("block", "node", *handler.block_columns),
                index.n_blocks,
                handler.reply,
                _RESPONSE_DDL,
            )
            if responses is None:
                return reduce(DataFrame.union, finished_beams)
            active_beams = beams.where("size(visits) > 0").drop("floor", "visits")
            search_state = responses.unionByName(active_beams, allowMissingColumns=True)


def search(index: GraphIndex, queries: DataFrame, k: int, beam: int = 96) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding``. The score is the inner product of the original
    vectors in double precision, with ties broken by the smaller id. A query's own id is excluded
    from its results but is used as an entry point if indexed. A wider ``beam`` improves recall at a
    higher cost.

    Invalid queries and those whose dimension differs from the index return no rows. Queries are
    deduplicated by id. A small index returns fewer than ``k`` rows, and an empty one returns none.
    """
    spark = queries.sparkSession
    if not index.entry_nodes:
        return create_empty_dataframe(spark, NEIGHBOUR_DDL)
    entry_nodes = lit(index.entry_nodes).cast("array<bigint>")
    initial_state = (
        filter_valid_vectors(queries)
        .where(size("vector") == index.dimension)
        .join(index.members, "vec_id", "left")
        .select(
            col("vec_id").alias("query_id"),
            col("vector").cast("array<double>").alias("vector"),
            array_compact(array_append(entry_nodes, col("node"))).alias("links"),
        )
    )
    member_rank = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    first_members = index.members.withColumn("place", member_rank).where(
        col("place") <= k + 1
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_nodes_expr = (
        f"inline(slice(arrays_zip(nodes, scores), 1, {k + 1})) AS (node, score)"
    )
    with Workspace(spark, "graph-search") as workspace:
        nearest = (
            _run_beam_search(
                workspace, index, workspace.save(initial_state).rows, max(beam, k + 1)
            )
            .selectExpr("query_id", top_nodes_expr)
            .join(workspace.save(first_members).lookup(), "node")
            .where("vec_id != query_id")
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(col("rank") <= k)
        )
        return materialize(nearest, "nearest-neighbours")
