"""Near-duplicate embedding detection using spherical-cap filters.

Each vector is assigned the filters it passes, and vectors that share a filter are compared exactly.
Similar vectors share dozens of filters, so comparing per filter would repeat every pair. Instead,
each vector is assigned to one *cell*, keyed by the smallest node id in any of its filters. Joining
on filters then yields candidate cell pairs, each compared once in tiles of bounded size. A tile
emits link counts and a spanning forest rather than individual pairs.

The *core* of a large cell is the set of vectors within half the threshold angle of its centroid. By
the triangle inequality they are all linked, so large, dense clusters need no pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from wristflow.functions.hashing import DEFAULT_SEED
from wristflow.llm import batches
from wristflow.llm.components import find_connected_components, with_root
from wristflow.llm.product_codes import CapFilters, design_filters, normalise_rows
from wristflow.llm.vectors import deduplicate_vectors
from wristflow.operators.sizing import repartition_if_small, get_shuffle_partitions
from wristflow.sources.storage import materialize
from wristflow.sources.workspace import MaterializedTable, Workspace


@dataclass(frozen=True)
class CapSettings:
    """Settings for spherical-cap filtering.

    ``miss_rate`` is the false negative rate at the threshold; it is lower for more similar pairs.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-5
    tile_vectors: int = 512
    seed: int = DEFAULT_SEED


def _assign_filters(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    """Return each ``node`` with its ``copies``, ``unit`` vector and matching ``filters``."""
    get_codes = batches.broadcast_with_worker_cache(
        nodes.sparkSession, astuple(filters), lambda fields: CapFilters(*fields).codes()
    )

    @arrow_udf("unit array<double>, filters array<bigint>")
    def decode(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(batches.to_matrix(vectors))
        filter_ids = batches.to_list_array(*filters.passed(unit_vectors, get_codes()))
        return batches.to_struct(
            unit=batches.matrix_to_list_array(unit_vectors), filters=filter_ids
        )

    return batches.with_struct_fields(
        repartition_if_small(nodes, "node"), decode("vector")
    ).drop("vector")


def _find_shared_filters(workspace: Workspace, nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``filter`` for shared filters, with the smallest node as ``leader``."""
    node_filters = nodes.select("node", explode("filters").alias("filter"))
    filter_stats = node_filters.groupBy("filter").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    shared = workspace.save(filter_stats.filter("n > 1").drop("n"))
    return workspace.save(node_filters.join(shared.lookup(), "filter")).rows


def _assign_cells(
    workspace: Workspace,
    nodes: DataFrame,
    shared_filters: DataFrame,
    settings: CapSettings,
) -> DataFrame:
    """Return the nodes that share a filter, each with its ``cell`` and ``core`` membership flag."""
    cells = workspace.save(
        shared_filters.groupBy("node").agg(F.min("leader").alias("cell"))
    )
    cell_nodes = nodes.drop("filters").join(cells.lookup(), "node")
    cell_sizes = cells.rows.groupBy("cell").count()
    large_cells = workspace.save(
        cell_sizes.filter(col("count") > settings.tile_vectors)
    )
    centroids = (
        cell_nodes.join(large_cells.lookup(), "cell", "left_semi")
        .select("cell", posexplode("unit"))
        .groupBy("cell", "pos")
        .agg(avg("col").alias("x"))
        .groupBy("cell")
        .agg(
            expr("sort_array(collect_list(struct(pos, x))).x AS mean"),
            expr("sqrt(sum(x * x)) AS mean_length"),
        )
    )
    dot_product = expr(
        "aggregate(zip_with(unit, mean, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    )
    cos_half_angle = math.sqrt((1 + settings.threshold) / 2) + 1e-9
    is_core = coalesce(dot_product > cos_half_angle * col("mean_length"), lit(False))
    with_centroids = cell_nodes.join(workspace.save(centroids).rows, "cell", "left")
    return workspace.save(
        with_centroids.select(*cell_nodes.columns, is_core.alias("core"))
    ).rows


def _assign_groups(
    workspace: Workspace, cell_nodes: DataFrame, tile_vectors: int
) -> DataFrame:
    """Split cells into core and non-core groups, adding ``group``, ``total`` and ``n_parts``."""
    groups = cell_nodes.groupBy("cell", "core").agg(
        F.min("node").alias("group"),
        F.sum("copies").alias("total"),
        ceil(count("*") / tile_vectors).alias("n_parts"),
    )
    return workspace.save(
        cell_nodes.join(workspace.save(groups).lookup(), ["cell", "core"])
    ).rows


def _build_tiles(
    workspace: Workspace, grouped: DataFrame, shared_filters: DataFrame
) -> DataFrame:
    """Build one tile of vectors for each pair of parts whose groups share a filter."""
    groups = MaterializedTable(grouped.select("node", "group", "core", "n_parts"))
    filter_groups = shared_filters.join(groups.lookup(), "node").select(
        "filter", "group", "core", "n_parts"
    )
    postings = workspace.save(filter_groups.distinct()).rows
    pairs = (
        postings.join(
            postings.drop("core").toDF("filter", "other_group", "other_parts"), "filter"
        )
        .filter("group < other_group OR group = other_group AND NOT core")
        .drop("filter", "core")
        .distinct()
        .withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
        .repartition(get_shuffle_partitions(workspace.spark), "group", "part")
        .withColumn("other_part", expr("explode(sequence(0, other_parts - 1))"))
        .filter("group < other_group OR part <= other_part")
    )
    by_part = grouped.groupBy("group", pmod(xxhash64("node"), "n_parts").alias("part"))
    parts = workspace.save(
        by_part.agg(expr("collect_list(struct(node, copies, unit)) AS ones"))
    ).rows
    return (
        workspace.save(pairs)
        .rows.join(parts, ["group", "part"])
        .join(
            parts.toDF("other_group", "other_part", "others"),
            ["other_group", "other_part"],
        )
        .select("ones", "others")
    )


def _min_connected_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
):
    """Return the smallest connected id for each node on both sides of a bipartite graph."""
    sentinel = np.iinfo(np.int64).max
    while True:
        left_min = np.minimum(
            left_ids, np.where(adjacency, right_ids, sentinel).min(axis=1)
        )
        right_min = np.minimum(
            right_ids, np.where(adjacency, left_min[:, None], sentinel).min(axis=0)
        )
        if np.array_equal(right_min, right_ids):
            return left_min, right_min
        left_ids, right_ids = left_min, right_min


def _unpack_tile_sides(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    node, copies, unit = column.flatten().flatten()
    fields = (node.to_numpy(), copies.to_numpy(), batches.to_matrix(unit))
    split_indices = batches.lengths_to_offsets(column.value_lengths().to_numpy())[1:-1]
    return zip(*(np.split(field, split_indices) for field in fields))


def _verify_candidate_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``n_links`` and a connected ``partner``."""

    def verify(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            results = [np.empty((3, 0), np.int64)]
            for left, right in zip(
                _unpack_tile_sides(batch["ones"]), _unpack_tile_sides(batch["others"])
            ):
                (left_ids, left_copies, left_vectors), (
                    right_ids,
                    right_copies,
                    right_vectors,
                ) = (left, right)
                adjacency = left_vectors @ right_vectors.T >= threshold
                if left_ids[0] == right_ids[0]:
                    adjacency = np.triu(adjacency, 1)
                if adjacency.any():
                    left_roots, right_roots = _min_connected_ids(
                        adjacency, left_ids, right_ids
                    )
                    results.append(
                        np.stack([left_ids, adjacency @ right_copies, left_roots])
                    )
                    results.append(
                        np.stack([right_ids, left_copies @ adjacency, right_roots])
                    )
            columns = np.hstack(results)
            yield pa.record_batch(
                list(columns[:, columns[1] > 0]), ["node", "n_links", "partner"]
            )

    return tiles.mapInArrow(verify, "node bigint, n_links bigint, partner bigint")


def embedding_duplicate_groups(
    embeddings: DataFrame, settings: CapSettings = CapSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two vectors are linked if their cosine similarity, in double precision, is at least the
    threshold. ``n_links`` counts the other directly linked ids, ``component_id`` is the smallest id
    in the connected component, and ``kept`` marks the vector with that id.

    Null, empty, zero, non-finite and mismatched-dimension vectors have no links. Rows that share an
    id are deduplicated to their greatest vector and get the same result. A row with a null id has
    no links or component and is kept. Empty input returns no rows.
    """
    with Workspace(embeddings.sparkSession, "embedding-duplicates") as workspace:
        vectors = deduplicate_vectors(workspace, embeddings)
        filters = design_filters(
            vectors.dimension,
            vectors.n_nodes,
            settings.threshold,
            settings.miss_rate,
            settings.seed,
        )
        nodes = workspace.save(_assign_filters(vectors.nodes, filters)).rows
        shared_filters = _find_shared_filters(workspace, nodes)
        grouped = _assign_groups(
            workspace,
            _assign_cells(workspace, nodes, shared_filters, settings),
            settings.tile_vectors,
        )
        links = workspace.save(
            _verify_candidate_pairs(
                _build_tiles(workspace, grouped, shared_filters), settings.threshold
            )
            .union(grouped.filter("core").selectExpr("node", "total - copies", "group"))
            .union(
                nodes.filter("copies > 1").selectExpr(
                    "node", "copies - 1", "node AS partner"
                )
            )
        ).rows
        roots = find_connected_components(workspace, links.select("node", "partner"))
        link_counts = workspace.save(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        )
        members = with_root(vectors.members, roots, "node", "root")
        groups = (
            embeddings.select(col("vec_id").cast("bigint").alias("vec_id"))
            .join(members.join(link_counts.lookup(), "node"), "vec_id", "left")
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(root, vec_id) AS component_id",
                "vec_id <=> coalesce(root, vec_id) AS kept",
            )
        )
        return materialize(groups, "embedding-groups")
