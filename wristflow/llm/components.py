"""Distributed connected components for graphs too large to fit on one machine.

Each iteration hooks every node to its smallest neighbour, flattens the resulting trees by pointer
jumping, and contracts them. This takes O(log n) iterations at worst and one or two on star graphs.
High-degree nodes are only aggregated or looked up, so their edges never end up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wristflow.sources.storage import create_empty_dataframe
from wristflow.sources.workspace import MaterializedTable, Workspace


def with_root(
    df: DataFrame, roots: MaterializedTable, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``, or to the node itself if not in ``roots``."""
    root_lookup = roots.lookup().toDF("listed_node", "listed_root")
    joined = df.join(root_lookup, col(node_col) == col("listed_node"), "left")
    return joined.withColumn(output_col, coalesce("listed_root", node_col)).drop(
        *root_lookup.columns
    )


def _contract_edges(
    workspace: Workspace, edges: DataFrame, roots: MaterializedTable
) -> MaterializedTable:
    relabelled = with_root(
        with_root(edges.toDF("a", "b"), roots, "a", "a"), roots, "b", "b"
    )
    cross_edges = relabelled.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS smaller"
    )
    return workspace.save(cross_edges)


def _compress_paths(
    workspace: Workspace, parents: MaterializedTable
) -> MaterializedTable:
    while True:
        ancestors = with_root(
            with_root(parents.rows, parents, "root", "above"), parents, "above", "root"
        )
        compressed = workspace.save(
            ancestors.selectExpr("node", "root", "root != above AS moved")
        ).rows
        parents = MaterializedTable(compressed.drop("moved"))
        if not compressed.filter("moved").count():
            return parents


def find_connected_components(
    workspace: Workspace,
    edges: DataFrame,
    initial_roots: MaterializedTable | None = None,
) -> MaterializedTable:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Direction, duplicates, self-loops and edges with a null
    endpoint are ignored. Pass a previous result as ``initial_roots`` to update it incrementally.
    """
    roots = initial_roots or MaterializedTable(
        create_empty_dataframe(workspace.spark, "node bigint, root bigint")
    )
    remaining_edges = _contract_edges(workspace, edges, roots)
    while remaining_edges.count:
        min_neighbours = remaining_edges.rows.groupBy("node").agg(
            F.min("smaller").alias("root")
        )
        parents = _compress_paths(workspace, workspace.save(min_neighbours))
        updated_roots = with_root(roots.rows, parents, "root", "root")
        roots = (
            workspace.save(updated_roots.unionByName(parents.rows))
            if roots.count
            else parents
        )
        remaining_edges = _contract_edges(workspace, remaining_edges.rows, parents)
    return roots
