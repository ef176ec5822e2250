"""Quality selection by importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed n-grams. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.

Text is never shuffled: tasks emit bucket counts, and the cutoff is computed from a numeric table.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from wristflow.functions.hashing import DEFAULT_SEED
from wristflow.llm import batches
from wristflow.llm.tokens import WHITE_SPACE, hash_ngrams, hash_tokens
from wristflow.sources.storage import materialize

DEFAULT_BUCKETS = 10_000

# Tokens are words, punctuation runs and newlines, with case preserved; all are quality signals.
_BYTE_CLASSES = bytes(
    (
        3
        if byte == 10
        else 0 if byte in WHITE_SPACE else 2 if chr(byte) in string.punctuation else 1
    )
    for byte in range(256)
)
_REPEAT_NGRAM_SIZE = 6
_ALLOWED_OCCURRENCES = 3
_PRIOR_FEATURES = 100
_CHUNK_BYTES = 2**19
# Log weights are quantised to multiples of this, so sums do not depend on the order of addition.
_KEY_RESOLUTION = 2.0**-28
_RADIX_BITS = 16


def _count_repeated_ngrams(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's long n-gram occurrences in excess of ``_ALLOWED_OCCURRENCES``."""
    hashes, ngram_offsets = hash_ngrams(tokens, offsets, _REPEAT_NGRAM_SIZE)
    text_id_bits = np.uint64(len(offsets).bit_length())
    hash_bits = np.uint64(64) - text_id_bits
    keys = np.sort(
        batches.offsets_to_segment_ids(ngram_offsets).view(np.uint64) << hash_bits
        | hashes >> text_id_bits
    )
    shifted_keys = keys[_ALLOWED_OCCURRENCES:]
    repeat_text_ids = (
        shifted_keys[shifted_keys == keys[: len(shifted_keys)]] >> hash_bits
    )
    return np.bincount(repeat_text_ids.view(np.int64), minlength=len(offsets) - 1)


def hashed_features(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and per-text offsets for unigram, bigram and repetition features.

    A bag of n-grams cannot detect repetitive text, so long n-grams that recur often within a text
    are also counted in a dedicated bucket at index ``n_buckets``.
    """
    tokens, offsets = hash_tokens(texts, _BYTE_CLASSES)
    shift = np.uint64(32)
    for hashes, feature_offsets in ((tokens, offsets), hash_ngrams(tokens, offsets, 2)):
        yield ((hashes >> shift) * np.uint64(n_buckets) >> shift).view(
            np.int64
        ), feature_offsets
    feature_offsets = batches.lengths_to_offsets(
        _count_repeated_ngrams(tokens, offsets)
    )
    yield np.full(feature_offsets[-1], n_buckets), feature_offsets


def bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets + 1, np.int64)
        for batch in record_batches:
            for chunk in batches.chunks(batch["text"], _CHUNK_BYTES):
                for features, _ in hashed_features(batch["text"][chunk], n_buckets):
                    counts += np.bincount(features, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select(batches.sanitized_text()).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets + 1, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw probability."""

    log_ratios: np.ndarray

    def log_weight(self) -> Column:
        """Return the log importance weight of the ``text`` column, or 0 for null or empty text."""
        quantised_ratios = np.rint(self.log_ratios / _KEY_RESOLUTION).astype(np.int64)

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            features = hashed_features(texts, len(quantised_ratios) - 1)
            return pa.array(
                _KEY_RESOLUTION
                * sum(
                    batches.segment_sums(quantised_ratios[bucket_ids], offsets)
                    for bucket_ids, offsets in features
                )
            )

        return batches.apply_text_udf(compute_log_weights, "double", _CHUNK_BYTES)


def fit_importance(
    target: DataFrame, raw: DataFrame, n_buckets: int = DEFAULT_BUCKETS
) -> ImportanceModel:
    """Fit the target and raw models on their full corpora.

    A small target sample misses many benign n-grams, so each bucket's ratio is smoothed towards a
    prior and deviates from it only with enough evidence. The prior is the pooled ratio of all but
    the most frequent 10% of buckets. With no target text, all documents get the same weight.
    """
    target_counts = bucket_counts(target, n_buckets)
    raw_counts = bucket_counts(raw, n_buckets)
    if not target_counts.any():
        return ImportanceModel(np.zeros(n_buckets + 1))
    raw_probs = (raw_counts + 0.01) / (raw_counts + 0.01).sum()
    expected_counts = raw_probs * target_counts.sum()
    prior_mask = raw_counts <= np.quantile(
        np.append(raw_counts[raw_counts > 0], 0), 0.9
    )
    prior_ratio = (target_counts[prior_mask].sum() + 1) / (
        expected_counts[prior_mask].sum() + 1
    )
    ratios = (target_counts + _PRIOR_FEATURES * prior_ratio) / (
        expected_counts + _PRIOR_FEATURES
    )
    target_probs = raw_probs * ratios
    return ImportanceModel(np.log(target_probs / target_probs.sum() / raw_probs))


def _gumbel_key(log_weight: Column, seed: int) -> Column:
    """Add deterministic per-row Gumbel noise to the log weight, in units of ``_KEY_RESOLUTION``."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return floor((log_weight - log(-log((bits + 0.5) / 2.0**52))) / _KEY_RESOLUTION)


def kth_largest(df: DataFrame, column: str, k: int) -> int:
    """Return the ``k``-th largest value of a bigint column with at least ``k`` values.

    Uses radix selection over histograms of at most 65,536 rows, which avoids a global sort and
    prevents a large ``k`` or ties from concentrating rows in one partition.
    """
    prefix = 0
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        leading_bits = shiftright(column, shift)
        for prefix, count in sorted(
            df.groupBy(leading_bits).count().collect(), reverse=True
        ):
            if k <= count:
                break
            k -= count
        df = df.filter(leading_bits == prefix)
    return prefix


@dataclass(frozen=True)
class ResampleResult:
    """The result of importance resampling.

    ``decisions`` has one row per input row: ``doc_id``, ``log_weight``, ``gumbel_key`` and
    ``kept``. ``is_kept`` is the equivalent predicate for filtering the input without a join.
    """

    decisions: DataFrame
    is_kept: Column


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
) -> ResampleResult:
    """Sample ``k`` documents by Gumbel top-k, or all of them if there are at most ``k``.

    By default ``k`` is the number of documents that are at least as likely under the target model
    as under the raw one. Null and empty texts have log weight 0, and null ids get no special
    handling. Rows with the same id and text get the same noise and therefore the same decision;
    more than ``k`` rows are kept only if they tie at the cutoff. Empty input returns no rows.
    """
    weighted = docs.select("doc_id", "text", model.log_weight().alias("log_weight"))
    key = _gumbel_key(col("log_weight"), seed).alias("key")
    keyed = materialize(
        weighted.select("doc_id", "log_weight", key), "importance-weights"
    )
    n_docs, n_target_like = keyed.agg(
        F.count("*"), count_if(col("log_weight") >= 0)
    ).first()
    sample_size = min(n_docs, n_target_like if k is None else k)
    cutoff = kth_largest(keyed, "key", sample_size) if sample_size > 0 else 2**63 - 1
    decisions = keyed.select(
        "doc_id",
        "log_weight",
        (col("key") * _KEY_RESOLUTION).alias("gumbel_key"),
        (col("key") >= cutoff).alias("kept"),
    )
    return ResampleResult(decisions, _gumbel_key(model.log_weight(), seed) >= cutoff)
