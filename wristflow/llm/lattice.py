"""Text likelihood under a unigram subword model, marginalised over all segmentations.

The forward algorithm runs in log space over the subword lattice (Kudo, 2018). Each corpus word also
has a whole-word path, weighted by its count. A word-level baseline model is scored in the same
pass. Frequent words are resolved with a broadcast lookup, so only rare-word occurrences are
shuffled, never the full text.
"""

import math
import struct
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    monotonically_increasing_id,
    zeroifnull,
)

from wristflow.llm import batches
from wristflow.llm.pieces import Vocabulary
from wristflow.llm.tokens import split_words
from wristflow.llm.word_counts import WordCounts
from wristflow.sources.storage import materialize
from wristflow.sources.workspace import Workspace

_SUMS_DDL = (
    "n_words bigint, log_marginal double, n_frequent bigint, frequent_gain double, "
    "rare_words array<struct<word: string, spelled: double>>"
)


class Lattice:
    """Runs the forward algorithm over a vocabulary's subword lattice."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._trie = vocabulary.trie(vocabulary.log_probabilities)
        self._memo = batches.BoundedCache(
            lambda segments: [
                struct.pack("d", self.forward(segment.decode())) for segment in segments
            ]
        )

    def forward(self, text: str) -> float:
        """Return the natural log of the probability of ``text``, summed over all segmentations."""
        trie = self._trie
        active_prefixes = []
        log_alpha = 0.0
        for character in text:
            children, _, log_prob = trie[character]
            next_prefixes = [(children, log_alpha)]
            log_alpha += log_prob
            for node, start_log_alpha in active_prefixes:
                if entry := node.get(character):
                    children, ids, log_prob = entry
                    if ids:
                        log_ratio = start_log_alpha + log_prob - log_alpha
                        log_alpha += (
                            log_ratio
                            if log_ratio > 40
                            else math.log1p(math.exp(log_ratio))
                        )
                    if children:
                        next_prefixes.append((children, start_log_alpha))
            active_prefixes = next_prefixes
        return log_alpha

    def log_marginals(self, texts: pa.Array) -> np.ndarray:
        """Compute ``forward`` for each prefixed text by summing cached per-segment results."""
        segments, offsets = self._vocabulary.segments(texts)
        return batches.segment_sums(
            batches.get_bytes_and_offsets(self._memo(segments))[0].view(float), offsets
        )


def _compute_partial_scores(
    vocabulary: Vocabulary, counts: WordCounts, backoff_weight: int
) -> Column:
    """Compute map-side partial scores for ``text`` and collect the rare words that need a join.

    A word's gain is the log10 ratio of its probability to that of an unseen word. Its marginal is
    unnormalised: its count plus its share of ``backoff_weight``. The ``spelled`` field holds the
    log of that share.
    """
    get_models = batches.broadcast_with_worker_cache(
        counts.table.sparkSession,
        (astuple(vocabulary), counts.frequent()),
        lambda payload: (Lattice(Vocabulary(*payload[0])), payload[1]),
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        lattice, frequent = get_models()
        words, offsets = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        indices = pc.index_in(frequent["word"], encoded.dictionary)
        word_counts = np.zeros(len(encoded.dictionary), np.int64)
        word_counts[indices.drop_null().to_numpy()] = (
            frequent["n"].filter(indices.is_valid()).to_numpy()
        )
        is_rare = (word_counts == 0)[codes]
        rare_offsets = batches.lengths_to_offsets(is_rare)[offsets]
        log_backoff = lattice.log_marginals(encoded.dictionary) + math.log(
            backoff_weight
        )
        log_counts = np.log(
            word_counts, out=np.full(len(word_counts), -np.inf), where=word_counts > 0
        )
        rare_words = batches.to_struct(
            word=words.filter(is_rare), spelled=log_backoff[codes[is_rare]]
        )
        return batches.to_struct(
            n_words=np.diff(offsets),
            log_marginal=batches.segment_sums(
                np.logaddexp(log_backoff, log_counts)[codes], offsets
            ),
            n_frequent=np.diff(offsets - rare_offsets),
            frequent_gain=batches.segment_sums(
                np.log10(2 * word_counts + 1)[codes], offsets
            ),
            rare_words=batches.to_list_array(rare_words, rare_offsets),
        )

    return batches.apply_text_udf(score_batch, _SUMS_DDL)


def score_documents(
    docs: DataFrame, vocabulary: Vocabulary, counts: WordCounts
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    Both scores are log10 probabilities of a text's tokens: its lower-cased words and an end-of-text
    token. ``score`` uses Witten-Bell smoothing (Witten and Bell, 1991): a word with count ``c`` and
    lattice marginal ``p`` has probability ``(c + D * p) / (W + D)``, given ``W`` total and ``D``
    distinct corpus words. The end-of-text probability is estimated from the corpus.

    In ``base_score`` a token has probability ``(c + 0.5) / (N + 0.5 * (V + 1))``; ``n_known``
    counts tokens with ``c > 0``. The baseline maps all unseen words to one unknown token, while
    ``score`` also applies a subword spelling penalty, which ``piece_fitting.fit_pieces`` reduces.

    A null or empty text is scored as a single end-of-text token. Long texts do not underflow. Rows
    are scored independently, including duplicates and rows with a null id. Empty input returns no
    rows.
    """
    unseen_log_prob = math.log10(
        0.5 / (counts.n_tokens + 0.5 * (counts.n_distinct + 1))
    )
    end_gain = math.log10(2 * counts.n_texts + 1)
    end_prob = (counts.n_texts + 0.5) / (counts.n_tokens + 1)
    backoff_weight = max(1, counts.n_distinct - 1)
    norm_factor = (1 - end_prob) / (counts.n_tokens - counts.n_texts + backoff_weight)
    length_score = col("n_words") * math.log10(norm_factor) + math.log10(end_prob)
    with Workspace(docs.sparkSession, "lattice-scores") as workspace:
        partial_scores_col = _compute_partial_scores(vocabulary, counts, backoff_weight)
        nested_scores = docs.select("doc_id", partial_scores_col.alias("sums"))
        row_id = monotonically_increasing_id().alias("row_no")
        partial_scores = workspace.save(
            nested_scores.select(row_id, "doc_id", "sums.*")
        ).rows
        rare_scores = (
            partial_scores.select("row_no", inline("rare_words"))
            .join(counts.rare(), "word")
            .withColumn("gap", expr("ln(n) - spelled"))
            .groupBy("row_no")
            .agg(
                expr("count(*) AS n_rare"),
                expr("sum(log10(2 * n + 1)) AS rare_gain"),
                expr("sum(greatest(gap, 0) + log1p(exp(-abs(gap)))) AS rare_marginal"),
            )
        )
        log_marginal = col("log_marginal") + zeroifnull("rare_marginal")
        n_tokens = col("n_words") + 1
        gain = col("frequent_gain") + zeroifnull("rare_gain") + end_gain
        n_known = col("n_frequent") + zeroifnull("n_rare") + int(counts.n_texts > 0)
        scores = partial_scores.join(rare_scores, "row_no", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (gain + n_tokens * unseen_log_prob).alias("base_score"),
            (log_marginal / math.log(10) + length_score).alias("score"),
        )
        return materialize(scores, "text-scores")
