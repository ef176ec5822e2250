"""MinHash sketches of word shingles using one-permutation hashing.

Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum (Li,
Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each
copies the first non-empty bin in its own probe sequence. The probability that two sketches agree in
a bin then equals the Jaccard similarity of their sets.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wristflow.llm import batches
from wristflow.llm.tokens import hash_ngrams, hash_tokens

_CHUNK_BYTES = 2**19
_PROBE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The defaults miss 1 in 50,000 pairs at the similarity threshold."""

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 40
    bins_per_band: int = 5


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, with per-text offsets."""
    hashes, offsets = hash_ngrams(*hash_tokens(pc.ascii_lower(texts)), shingle_words)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = batches.run_start_mask(hashes)
    is_first[offsets[offsets < len(hashes)]] = True
    return hashes[is_first], batches.lengths_to_offsets(is_first)[offsets]


def _assign_bins(hashes: np.ndarray, bins: int) -> np.ndarray:
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(bins) >> shift).view(np.int64)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return a signature of ``bins`` values for each sorted set, or zeros for an empty set."""
    flat_indices = batches.offsets_to_segment_ids(offsets) * bins + _assign_bins(
        hashes, bins
    )
    is_bin_min = batches.run_start_mask(flat_indices)
    signatures = np.zeros((len(offsets) - 1, bins), np.uint64)
    is_filled = np.zeros(signatures.shape, bool)
    signatures.ravel()[flat_indices[is_bin_min]] = hashes[is_bin_min]
    is_filled.ravel()[flat_indices[is_bin_min]] = True

    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    n_attempts = 0
    while len(rows):
        attempts = n_attempts + np.arange(
            max(1, min(n_attempts, _PROBE_BATCH_SIZE // len(rows)))
        )
        probes = _assign_bins(
            batches.splitmix64(np.arange(bins)[:, None] + bins * attempts), bins
        )[empty_bins]
        hits = is_filled[rows[:, None], probes]
        found = hits.any(axis=1)
        source_bins = probes[found, hits[found].argmax(axis=1)]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], source_bins
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        n_attempts = n_attempts + len(attempts)
    return signatures


def sketch_column(settings: MinHashSettings) -> Column:
    """Return the size, 128-bit digest and LSH band buckets of the shingle set of ``text``."""
    bins = settings.bands * settings.bins_per_band

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(texts, settings.shingle_words)
        bin_hashes = batches.splitmix64(
            compute_signatures(hashes, offsets, bins)
            + batches.splitmix64(np.arange(bins))
        )
        buckets = bin_hashes.reshape(len(texts), settings.bands, -1).sum(axis=2)
        return batches.to_struct(
            n_shingles=np.diff(offsets),
            digest_a=batches.segment_sums(hashes, offsets).view(np.int64),
            digest_b=batches.segment_sums(batches.splitmix64(hashes), offsets).view(
                np.int64
            ),
            buckets=batches.matrix_to_list_array(buckets.view(np.int64)),
        )

    schema = (
        "n_shingles bigint, digest_a bigint, digest_b bigint, buckets array<bigint>"
    )
    return batches.apply_text_udf(sketch_batch, schema, _CHUNK_BYTES)


def shingles_column(settings: MinHashSettings) -> Column:
    """Return the full shingle set of ``text`` as an array of hashes."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(texts, settings.shingle_words)
        return batches.to_list_array(hashes.view(np.int64), offsets)

    return batches.apply_text_udf(shingle_batch, "array<bigint>", _CHUNK_BYTES)
