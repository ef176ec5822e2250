"""Exact word counts for a corpus, defining a unigram model with add-half smoothing.

Texts are split on ASCII whitespace and ASCII-lowercased, with one end token per text. The counts
stay in a distributed table because the vocabulary keeps growing with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from wristflow.llm import batches
from wristflow.llm.tokens import split_words
from wristflow.sources.storage import materialize

# Together these limits keep the frequent-word table under 60 MB, and typically around 20 MB.
MAX_FREQUENT_WORDS = 1_000_000
_FREQUENT_WORD_BYTES = 48
_COUNTING_BYTES = 32 * 2**20


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of each ``word`` and its count ``n``, with totals that include the end token."""

    table: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    frequent_from: int

    @property
    def _is_frequent(self) -> str:
        return f"n >= {self.frequent_from} AND octet_length(word) <= {_FREQUENT_WORD_BYTES}"

    def frequent(self) -> pa.Table:
        """Collect a bounded table of the most frequent words, which would be hot keys."""
        return self.table.filter(self._is_frequent).toArrow().combine_chunks()

    def rare(self) -> DataFrame:
        """Return the words not included in ``frequent``."""
        return self.table.filter(f"NOT ({self._is_frequent})")


def count_words(docs: DataFrame, max_frequent: int = MAX_FREQUENT_WORDS) -> WordCounts:
    """Count the tokens in all rows. A null text contributes only an end token.

    At most ``max_frequent`` words are classed as frequent. This does not affect the counts.
    """

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_size(record_batches, _COUNTING_BYTES):
            words, _ = split_words(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

    partial_counts = docs.select(batches.sanitized_text()).mapInArrow(
        count_partition, "word string, n bigint"
    )
    table = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    log2_buckets = (
        table.groupBy(length(F.bin("n"))).agg(count("*"), F.sum("n")).collect()
    )
    frequency_threshold = 2**62
    n_words = 0
    n_occurrences = 0
    for bit_length, bucket_words, bucket_occurrences in sorted(
        log2_buckets, reverse=True
    ):
        n_words = n_words + bucket_words
        n_occurrences = n_occurrences + bucket_occurrences
        if n_words <= max_frequent:
            frequency_threshold = 2 ** (bit_length - 1)
    n_texts = docs.count()
    n_distinct = n_words + (n_texts > 0)
    return WordCounts(
        table, n_texts, n_occurrences + n_texts, n_distinct, frequency_threshold
    )
