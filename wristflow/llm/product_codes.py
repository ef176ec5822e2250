"""Locality-sensitive filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a spherical cap: a unit vector passes if its inner product with the filter's direction
exceeds a threshold, the cap height. The directions of a code are all concatenations of one codeword
from each of a few small random codebooks, under a random rotation. This structure allows listing
all caps that contain a vector without scanning the others, of which there may be trillions.
"""

import math
from dataclasses import dataclass

import numpy as np

from wristflow.llm import batches

_N_BLOCKS = 3
_MIN_DIMENSION = 33
# With this many directions per code and vector, unrelated vectors rarely collide in a filter.
_DIRECTIONS_PER_VECTOR = 256
# The cap height is chosen so that this fraction of the unit sphere passes some filter of a code.
# A lower height needs fewer codes, but some vectors then pass hundreds of near-identical filters.
_COVERAGE_FRACTION = 0.15
_N_TRIALS = 8000
_VECTOR_BATCH_SIZE = 512


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _padded_dimension(dimension: int) -> int:
    return max(_MIN_DIMENSION, _N_BLOCKS * math.ceil(dimension / _N_BLOCKS))


def random_code(dimension: int, n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Generate a random product code, indexed by coordinate, block and codeword.

    Each filter direction is the sum of one codeword from each block.
    """
    padded_dim = _padded_dimension(dimension)
    rotation, _ = np.linalg.qr(rng.standard_normal((padded_dim, dimension)))
    codewords = normalise_rows(
        rng.standard_normal((_N_BLOCKS, n_words, padded_dim // _N_BLOCKS))
    )
    rotated = (
        codewords @ rotation.reshape(_N_BLOCKS, -1, dimension) / math.sqrt(_N_BLOCKS)
    )
    return np.ascontiguousarray(rotated.transpose(2, 0, 1), np.float32)


def _codeword_scores(unit_vectors: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.tensordot(unit_vectors.astype(np.float32), code, 1)


def list_decode(
    unit_vectors: np.ndarray, code: np.ndarray, height: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and direction id for every cap that contains an input vector.

    A prefix of codewords is extended only if the best codewords of the remaining blocks would
    bring its score up to ``height``, so the cost scales with the output size.
    """
    scores = _codeword_scores(unit_vectors, code)
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=1) - np.float32(height)
    rows = np.flatnonzero(slack >= 0)
    slack = slack[rows]
    direction_ids = np.zeros(len(rows), np.int64)
    for block in range(_N_BLOCKS):
        remaining_slack = (
            scores[rows, block] - max_scores[rows, block, None] + slack[:, None]
        )
        candidates, codeword_ids = np.nonzero(remaining_slack >= 0)
        rows = rows[candidates]
        slack = remaining_slack[candidates, codeword_ids]
        direction_ids = direction_ids[candidates] * code.shape[2] + codeword_ids
    return rows, direction_ids


@dataclass(frozen=True)
class CapFilters:
    """Parameters of several independent product codes.

    The codes are regenerated from the seed, so only these parameters are sent to executors.
    """

    dimension: int
    n_words: int
    n_codes: int
    height: float
    seed: int

    def codes(self) -> list[np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return [
            random_code(self.dimension, self.n_words, rng) for _ in range(self.n_codes)
        ]

    def passed(
        self, unit_vectors: np.ndarray, codes: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the filters that each unit vector passes, with per-vector offsets."""
        row_chunks, filter_id_chunks = [], []
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            batch = unit_vectors[start : start + _VECTOR_BATCH_SIZE]
            for code_index, code in enumerate(codes):
                rows, direction_ids = list_decode(batch, code, self.height)
                row_chunks.append(start + rows)
                filter_id_chunks.append(direction_ids * self.n_codes + code_index)
        rows = np.concatenate(row_chunks)
        offsets = batches.lengths_to_offsets(
            np.bincount(rows, minlength=len(unit_vectors))
        )
        return (
            np.concatenate(filter_id_chunks)[np.argsort(rows, kind="stable")],
            offsets,
        )


def design_filters(
    dimension: int, n_vectors: int, threshold: float, miss_rate: float, seed: int
) -> CapFilters:
    """Tune filters to a false negative rate of about ``miss_rate`` at cosine ``threshold``.

    The random rotation makes the collision probability depend only on the angle of a pair, so it
    is estimated for one code by Monte Carlo simulation, without reading any data.
    """
    n_words = max(8, math.ceil((_DIRECTIONS_PER_VECTOR * n_vectors) ** (1 / _N_BLOCKS)))
    rng = np.random.default_rng([seed, 1])
    code = random_code(_padded_dimension(dimension), n_words, rng)
    anchors, orthogonal = normalise_rows(
        rng.standard_normal((2, _N_TRIALS, _padded_dimension(dimension)))
    )
    orthogonal = normalise_rows(
        orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    )
    neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    trials = np.array_split(
        np.stack([anchors, neighbours]), _N_TRIALS // _VECTOR_BATCH_SIZE, axis=1
    )
    max_scores = [
        _codeword_scores(batch, code).max(axis=2).sum(axis=1) for batch, _ in trials
    ]
    height = float(np.quantile(np.concatenate(max_scores), 1 - _COVERAGE_FRACTION))
    collision_rate = 0.0
    for pair_batch in trials:
        matches = [set(zip(*list_decode(side, code, height))) for side in pair_batch]
        collision_rate += len({row for row, _ in matches[0] & matches[1]}) / _N_TRIALS
    if collision_rate < 0.005:
        raise ValueError(f"A cosine of {threshold} is too low for these filters")
    n_codes = math.ceil(math.log(miss_rate) / math.log1p(-collision_rate))
    return CapFilters(dimension, n_words, n_codes, height, seed)
