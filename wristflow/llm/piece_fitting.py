"""Fit a vocabulary's piece probabilities to a corpus with expectation-maximisation (EM).

Each task runs the forward-backward algorithm on its partition of the distinct words, and Spark
sums the expected counts by piece. Only those sums, one per piece, are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import astuple, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from wristflow.llm import batches
from wristflow.llm.pieces import Vocabulary
from wristflow.llm.word_counts import WordCounts

# Total pseudocount given to the initial probabilities, so that no piece gets zero probability.
PRIOR_PSEUDOCOUNT = 1_000
_CHUNK_BYTES = 2**17
# Longer segments are split to about this size, because all lattices are processed in lockstep.
_MAX_SEGMENT_BYTES = 1_024


class PieceCounter:
    """Vectorised forward-backward algorithm over the lattices of a batch of words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        piece_to_id = {
            vocabulary.surfaces[piece_id]: piece_id for piece_id in vocabulary.text_ids
        }
        prefixes = sorted(
            {piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)}
        )
        nodes = {prefix: index for index, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self._ids = np.array([piece_to_id.get(prefix, -1) for prefix in prefixes])

    def _edges(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the start, end and piece id of each lattice edge with ``end <= limits[start]``."""
        starts = ends = np.arange(len(data))
        nodes = np.zeros_like(starts)
        matches = [np.empty((3, 0), np.int64)]
        while len(starts):
            nodes = self._steps.get_indexer(256 * nodes + data[ends]) + 1
            ends = ends + 1
            ids = self._ids[nodes]
            matches.append(np.stack([starts, ends, ids]).compress(ids >= 0, axis=1))
            active = np.flatnonzero((nodes > 0) & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        starts, ends, _ = piece_edges = np.hstack(matches)
        char_indices = np.cumsum(_is_utf8_start_byte(data))
        covered_chars = char_indices[
            starts[char_indices[starts] == char_indices[ends - 1]]
        ]
        fallback_positions = np.flatnonzero(~np.isin(char_indices, covered_chars))
        byte_ids = np.take(self._vocabulary.byte_ids, data[fallback_positions])
        return np.hstack(
            [piece_edges, [fallback_positions, fallback_positions + 1, byte_ids]]
        )

    def expected_uses(
        self, words: pa.Array, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece id over all segmentations of the words."""
        data, offsets = _split_long_segments(self._vocabulary.segments(words)[0])
        segment_ids = batches.offsets_to_segment_ids(offsets)
        edges = self._edges(data, offsets[segment_ids + 1])
        depths = (edges[0] - offsets[segment_ids[edges[0]]]).astype(np.int16)
        starts, ends, ids = edges.take(np.argsort(depths, kind="stable"), axis=1)
        # A segment of n bytes has n + 1 nodes. Edges at the same depth have distinct end nodes.
        starts, ends = starts + segment_ids[starts], ends + segment_ids[starts]
        node_offsets = offsets + np.arange(len(offsets))
        layer_offsets = batches.lengths_to_offsets(np.bincount(depths))
        layers = list(map(slice, layer_offsets[:-1], layer_offsets[1:]))

        weights = log_probabilities[ids]
        forward = np.full(node_offsets[-1], -np.inf)
        forward[node_offsets[:-1]] = 0
        for layer in layers:
            incoming = forward[starts[layer]] + weights[layer]
            forward[ends[layer]] = np.logaddexp(forward[ends[layer]], incoming)
        edge_probs = np.exp(forward[starts] + weights - forward[ends])
        node_probs = np.zeros(node_offsets[-1])
        node_probs[node_offsets[1:] - 1] = 1
        for layer in reversed(layers):
            edge_probs[layer] *= node_probs[ends[layer]]
            np.add.at(node_probs, starts[layer], edge_probs[layer])
        return np.bincount(ids, edge_probs, len(log_probabilities))


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _split_long_segments(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return segment bytes and offsets, splitting long segments at character boundaries."""
    data, offsets = batches.get_bytes_and_offsets(segments)
    char_starts = np.flatnonzero(_is_utf8_start_byte(data))
    chunk_ids = (
        char_starts - offsets[batches.offsets_to_segment_ids(offsets)[char_starts]]
    ) // _MAX_SEGMENT_BYTES
    return data, np.union1d(offsets, char_starts[batches.run_start_mask(chunk_ids)])


def fit_pieces(
    vocabulary: Vocabulary, counts: WordCounts, iterations: int = 3
) -> Vocabulary:
    """Return the vocabulary with its piece probabilities fitted to the words in ``counts``.

    Each distinct word counts once, because pieces matter for rare or unseen words, which resemble
    the word list more than running text. If there are no words, the vocabulary is unchanged.
    """
    if counts.n_tokens == counts.n_texts:
        return vocabulary
    get_counter = batches.broadcast_with_worker_cache(
        counts.table.sparkSession,
        astuple(vocabulary),
        lambda fields: PieceCounter(Vocabulary(*fields)),
    )

    def run_em_step(log_probs: np.ndarray) -> np.ndarray:
        def count_pieces(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            expected_counts = np.zeros(len(log_probs))
            for batch in record_batches:
                for chunk in batches.chunks(batch["word"], _CHUNK_BYTES):
                    expected_counts += get_counter().expected_uses(
                        batch["word"][chunk], log_probs
                    )
            used_ids = np.flatnonzero(expected_counts)
            yield pa.record_batch([used_ids, expected_counts[used_ids]], ["id", "uses"])

        partial_counts = counts.table.select("word").mapInArrow(
            count_pieces, "id bigint, uses double"
        )
        ids, expected_counts = (
            partial_counts.groupBy("id").sum("uses").toArrow().columns
        )
        totals = PRIOR_PSEUDOCOUNT * np.exp(vocabulary.log_probabilities)
        totals[ids.to_numpy()] += expected_counts.to_numpy()
        return np.log(totals / totals[vocabulary.text_ids + vocabulary.byte_ids].sum())

    log_probs = np.array(vocabulary.log_probabilities)
    for _ in range(iterations):
        log_probs = run_em_step(log_probs)
    return replace(vocabulary, log_probabilities=log_probs.tolist())
