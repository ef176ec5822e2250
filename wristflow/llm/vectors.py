"""Validation and deduplication of embeddings into graph nodes, one per distinct valid vector."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, struct, xxhash64

from wristflow.sources.workspace import Workspace

# Spark orders NaN above infinity, so the first condition also rejects NaN.
_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false)) "
    "AND exists(embedding, x -> x != 0)"
)
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


@dataclass(frozen=True)
class DistinctVectors:
    """The result of deduplicating vectors.

    ``members`` maps each ``vec_id`` to its ``node``, the smallest id with the same vector.
    ``nodes`` has one row per ``node``, with its ``vector`` and its number of ``copies``.
    """

    members: DataFrame
    nodes: DataFrame
    n_nodes: int
    dimension: int


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for valid embeddings, with one row per id.

    Rows are dropped if the id or vector is null, or if the vector is empty, all zeros, or contains
    a null or non-finite value. If an id has several vectors, the one that sorts last is kept.
    """
    valid = embeddings.filter(f"vec_id IS NOT NULL AND {_IS_VALID_EMBEDDING}")
    by_id = valid.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("vector"))


def deduplicate_vectors(workspace: Workspace, embeddings: DataFrame) -> DistinctVectors:
    """Deduplicate identical vectors so that heavily repeated ones add no downstream cost.

    Only vectors with the most common dimension are kept. Ties go to the larger dimension.
    """
    digests = {name: xxhash64(lit(name), "vector") for name in _DIGEST_COLUMNS}
    hashed = filter_valid_vectors(embeddings).withColumns(
        {**digests, "dimension": size("vector")}
    )
    vectors = workspace.save(hashed).rows
    modal_dimension = (
        vectors.groupBy("dimension").count().agg(F.max(struct("count", "dimension")))
    )
    _, dimension = modal_dimension.first()[0] or (0, 1)
    vectors = vectors.filter(col("dimension") == dimension)
    digest_groups = vectors.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("vec_id").alias("node"), count("*").alias("n")
    )
    assignments = vectors.join(
        workspace.save(digest_groups.filter("n > 1")).lookup(), _DIGEST_COLUMNS, "left"
    ).selectExpr(
        "vec_id", "coalesce(node, vec_id) AS node", "vector", "coalesce(n, 1) AS copies"
    )
    saved = workspace.save(assignments).rows
    nodes = saved.filter("vec_id = node").drop("vec_id")
    return DistinctVectors(
        saved.select("vec_id", "node"), nodes, nodes.count(), dimension
    )
