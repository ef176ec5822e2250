"""Verify star-shaped candidate edges against the full shingle sets.

A star has a centre, which is one document or several already connected ones, and spokes. Each spoke
is compared with the centre, never with another spoke. Both sides of a large star are split into
blocks of bounded size, forming a grid of tiles that is distributed across tasks. A shingle set is
shuffled once per tile rather than once per comparison, and a tile emits at most one edge per spoke.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wristflow.llm import batches
from wristflow.sources.workspace import Workspace

PART_SHINGLES = 2**17
# Each document counts as at least this many shingles, which also bounds the documents per block.
_MIN_SHINGLES = 256

ShingleSets = tuple[np.ndarray, np.ndarray]


def _intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    (left_hashes, left_offsets), (right_hashes, right_offsets) = left, right
    if len(left_offsets) > len(right_offsets):
        return _intersection_sizes(right, left).T
    unique_hashes, left_indices = np.unique(left_hashes, return_inverse=True)
    right_indices = unique_hashes.searchsorted(right_hashes)
    right_indices[unique_hashes.take(right_indices, mode="clip") != right_hashes] = len(
        unique_hashes
    )
    counts = []
    for start, end in pairwise(left_offsets):
        is_member = np.zeros(len(unique_hashes) + 1, np.int32)
        is_member[left_indices[start:end]] = 1
        counts.append(np.add.reduceat(is_member[right_indices], right_offsets[:-1]))
    return np.array(counts, np.int64)


def _unpack_tile_sides(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, ShingleSets]]:
    doc_ids, shingle_sets = column.flatten().flatten()
    ids, (hashes, offsets) = doc_ids.to_numpy(), batches.from_list_array(shingle_sets)
    for start, end in pairwise(
        batches.lengths_to_offsets(column.value_lengths().to_numpy())
    ):
        tile_offsets = offsets[start : end + 1]
        yield ids[start:end], (
            hashes[tile_offsets[0] : tile_offsets[-1]],
            tile_offsets - tile_offsets[0],
        )


def _build_tiles(
    workspace: Workspace, stars: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return each tile's ``centres`` and ``spokes`` as arrays of (doc_id, shingles) structs."""
    weight = f"greatest(n_shingles, {_MIN_SHINGLES}) / {PART_SHINGLES}"
    grids = stars.groupBy("star").agg(
        *(
            expr(
                f"least(count_if({condition}), ceil(sum(IF({condition}, {weight}, 0)))) AS {name}"
            )
            for name, condition in (
                ("centre_parts", "is_centre"),
                ("spoke_parts", "NOT is_centre"),
            )
        )
    )
    large_grids = workspace.save(grids.filter("centre_parts * spoke_parts > 1"))

    def block_index_sql(n_blocks_col: str, side_condition: str) -> str:
        n = f"coalesce({n_blocks_col}, 1)"
        return f"explode(IF({side_condition}, array(pmod(xxhash64(doc_id), {n})), sequence(0, {n} - 1)))"

    tile_assignments = (
        stars.join(large_grids.lookup(), "star", "left")
        .withColumn("row", expr(block_index_sql("centre_parts", "is_centre")))
        .withColumn("column", expr(block_index_sql("spoke_parts", "NOT is_centre")))
        .select("star", "row", "column", "doc_id", "is_centre")
    )
    collect_template = "collect_list(struct(doc_id, shingles)) FILTER (WHERE {}) AS {}"
    return (
        shingle_sets.join(workspace.save(tile_assignments).lookup(), "doc_id")
        .repartition("star", "row", "column")
        .groupBy("star", "row", "column")
        .agg(
            expr(collect_template.format("is_centre", "centres")),
            expr(collect_template.format("NOT is_centre", "spokes")),
        )
        .filter("size(centres) > 0 AND size(spokes) > 0")
        .select("centres", "spokes")
    )


def confirm_stars(
    workspace: Workspace, stars: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ``doc_id`` and ``centre`` for spokes with Jaccard similarity >= ``threshold_pct``.

    ``stars`` has ``star``, ``doc_id``, ``n_shingles`` and ``is_centre``, and may have duplicates.
    ``shingle_sets`` has the ``shingles`` of each ``doc_id``.
    """

    def verify_tiles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            edges = [np.empty((2, 0), np.int64)]
            tiles = zip(
                _unpack_tile_sides(batch["spokes"]),
                _unpack_tile_sides(batch["centres"]),
            )
            for (spoke_ids, spokes), (centre_ids, centres) in tiles:
                size_sums = np.diff(spokes[1])[:, None] + np.diff(centres[1])
                is_match = (100 + threshold_pct) * _intersection_sizes(
                    spokes, centres
                ) >= threshold_pct * size_sums
                first_matches = np.stack(
                    [spoke_ids, centre_ids[is_match.argmax(axis=1)]]
                )
                edges.append(first_matches[:, is_match.any(axis=1)])
            yield pa.record_batch(list(np.hstack(edges)), ["doc_id", "centre"])

    tiles = _build_tiles(workspace, workspace.save(stars.distinct()).rows, shingle_sets)
    return tiles.mapInArrow(verify_tiles, "doc_id bigint, centre bigint")
