"""Toxicity scoring based on the weighted density of lexicon terms in a text.

Scoring takes a single pass with no shuffle. Labelled documents are used to extend and reweight the
built-in lexicon, adapting it to other languages and slang, and to calibrate the density threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, explode, expr, length, sqrt, xxhash64

from wristflow.llm import batches
from wristflow.llm.lexicon import Lexicon, LexiconMatcher, WordNormaliser
from wristflow.llm.tokens import split_words
from wristflow.operators.sizing import collect_arrow_bounded
from wristflow.sources.workspace import Workspace

MAX_EXAMPLES = 50_000
MAX_LEARNED_TERMS = 20_000

# Added to each text's word count so that a single match in a short text cannot give a high density.
_PADDING_WORDS = 50
_STEM_LENGTHS = (5, 7)
# Priors for toxic terms: the log-odds that a term is toxic, and the fraction of texts containing
# such a term that are toxic.
_PRIOR_LOG_ODDS = math.log(1 / 2000)
_TERM_PRECISION = 0.9
_MIN_WEIGHT = 0.1
_MAX_MATCHED_TERMS = 20_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log-odds of toxicity are ``intercept + slope * sqrt(density)``.

    The default decision threshold is a total term weight of 1 per 200 words.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    intercept: float = -4.0
    slope: float = 4.0 * math.sqrt(200)


def _shared_matcher(
    spark: SparkSession, lexicon: Lexicon
) -> Callable[[], LexiconMatcher]:
    return batches.broadcast_with_worker_cache(
        spark, astuple(lexicon), lambda fields: LexiconMatcher(Lexicon(*fields))
    )


def toxicity_struct(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a struct of ``n_words``, ``n_matches``, ``density`` and ``score`` for ``text``."""
    get_matcher = _shared_matcher(spark, model.lexicon)
    intercept, slope = model.intercept, model.slope

    def score_batch(texts: pa.Array) -> pa.Array:
        matcher = get_matcher()
        normalised = map(matcher.fold, texts.to_pylist())
        n_words, n_matches, weight = zip(
            *((len(words), *matcher.weigh(words)) for words in normalised)
        )
        density = np.array(weight) / (np.array(n_words) + _PADDING_WORDS)
        score = _sigmoid(intercept + slope * np.sqrt(density))
        return batches.to_struct(
            n_words=n_words, n_matches=n_matches, density=density, score=score
        )

    schema = "n_words bigint, n_matches bigint, density double, score double"
    return batches.apply_text_udf(score_batch, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_words``, ``n_matches``, ``density`` and ``score``. A score >= 0.5 means toxic.

    The score depends only on the text, which is never truncated. Null or empty text gets density 0
    and the minimum score. If several terms match at the same position, the highest weight is used.
    Duplicate rows are kept, other columns may be null, and empty input returns no rows.
    """
    return batches.with_struct_fields(docs, toxicity_struct(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below 0.5, without adding columns."""
    return docs.filter(toxicity_struct(docs.sparkSession, model)["score"] < 0.5)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _count_document_frequencies(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the normalised texts, total and toxic, that contain each word and stem, per batch."""
    for batch in batches.rebatch_by_size(parts, 2 * batches.CHUNK_BYTES):
        words, text_offsets = split_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        encoded = words.dictionary_encode()
        text_ids = batches.offsets_to_segment_ids(text_offsets)
        for stem_length in (None, *_STEM_LENGTHS):
            stems = pc.utf8_slice_codeunits(
                encoded.dictionary, 0, stem_length
            ).dictionary_encode()
            terms = stems.dictionary
            pairs = np.sort(
                text_ids << 32 | stems.indices.take(encoded.indices).to_numpy()
            )
            pairs = pairs[batches.run_start_mask(pairs)]
            term_ids = pairs & (2**32 - 1)
            n_texts = np.bincount(term_ids, minlength=len(terms))
            n_toxic = np.bincount(term_ids[is_toxic[pairs >> 32]], minlength=len(terms))
            patterns = pc.binary_join_element_wise(
                terms, "*" if stem_length else "", ""
            )
            counts = pa.record_batch(
                {"term": patterns, "n": n_texts, "n_toxic": n_toxic}
            )
            yield counts.filter(
                pc.greater_equal(pc.utf8_length(terms), stem_length or 1)
            )


def _select_toxic_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the words and stems that indicate toxicity, with their posterior probabilities."""
    precision = max(_TERM_PRECISION, (1 + toxic_rate) / 2)
    log_odds = (
        F.sum("n_toxic") * math.log(precision / toxic_rate)
        + expr("sum(n - n_toxic)") * math.log((1 - precision) / (1 - toxic_rate))
        + _PRIOR_LOG_ODDS
    )
    ranked_terms = (
        examples.mapInArrow(
            _count_document_frequencies, "term string, n bigint, n_toxic bigint"
        )
        .groupBy("term")
        .agg(log_odds.alias("log_odds"))
        .filter(col("log_odds") >= math.log(_MIN_WEIGHT))
        .filter(length("term") <= batches.BoundedCache.LONGEST_KEY)
        .orderBy(desc("log_odds"), "term")
    )
    return {
        term: float(_sigmoid(logit))
        for term, logit in ranked_terms.limit(max_terms).collect()
    }


def _fit_term_weights(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Jointly fit the term weights by EM, as independent causes of toxicity (noisy-OR).

    A word that merely co-occurs with toxic terms, such as any word of a heavily duplicated toxic
    text, gets no credit when another term explains the label. Each non-toxic text that contains it
    lowers its weight.
    """
    get_matcher = _shared_matcher(examples.sparkSession, lexicon)

    def find_term_ids(texts: pa.Array) -> pa.Array:
        matches = (get_matcher().matches(text.split()) for text in texts.to_pylist())
        return pa.array(
            [sorted({term_id for _, term_id in hits}) for hits in matches],
            pa.list_(pa.int32()),
        )

    terms = explode(batches.apply_text_udf(find_term_ids, "array<int>")).alias("term")
    matched = examples.select(xxhash64("text").alias("example"), "toxic", terms)
    match_table = collect_arrow_bounded(
        matched, _MAX_MATCHED_TERMS, "terms in the labelled texts"
    )
    match_table = match_table.sort_by(
        [(name, "ascending") for name in match_table.column_names]
    )
    example_ids, is_toxic, term_ids = (
        column.to_numpy() for column in match_table.columns
    )
    is_first = (
        batches.run_start_mask(example_ids)
        | batches.run_start_mask(is_toxic)
        | batches.run_start_mask(term_ids)
    )
    example_ids = batches.run_start_mask(example_ids[is_first]).cumsum()
    is_toxic = is_toxic[is_first]
    term_ids = term_ids[is_first]

    prior = weights = np.minimum(np.array(list(lexicon.weights.values())), 0.99)
    n_texts = np.bincount(term_ids, minlength=len(prior))
    for _ in range(50):
        p_toxic = 1 - 0.99 * np.exp(
            np.bincount(example_ids, np.log1p(-weights[term_ids]))
        )
        expected_counts = np.bincount(
            term_ids, is_toxic * weights[term_ids] / p_toxic[example_ids], len(prior)
        )
        weights = (expected_counts + prior) / (n_texts + 1)
    fitted = zip(lexicon.weights, weights.round(6).tolist())
    return Lexicon(
        {term: w for term, w in fitted if w >= _MIN_WEIGHT}, lexicon.exceptions
    )


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> ToxicityModel:
    """Fit a logistic regression on ``sqrt(density)``, regularised towards the default model."""
    default_model = ToxicityModel(lexicon)
    sqrt_density = F.round(
        sqrt(toxicity_struct(examples.sparkSession, default_model)["density"]), 3
    )
    histogram = (
        examples.select(sqrt_density.alias("level"), "toxic")
        .groupBy("level", "toxic")
        .count()
    )
    levels, labels, counts = np.array(sorted(histogram.collect()), float).T
    features = np.stack([np.ones_like(levels), levels], axis=1)
    coefs = prior = np.array([default_model.intercept, default_model.slope])
    l2_penalty = np.diag(4 / prior**2)
    # This is an upper bound on the Hessian, so steps scaled by its inverse cannot overshoot.
    preconditioner = np.linalg.inv(features.T * counts / 4 @ features + l2_penalty)
    for _ in range(2000):
        residuals = counts * (labels - _sigmoid(features @ coefs))
        coefs = coefs + preconditioner @ (
            residuals @ features - l2_penalty @ (coefs - prior)
        )
    return ToxicityModel(lexicon, float(coefs[0]), max(float(coefs[1]), 0.0))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_LEARNED_TERMS,
) -> ToxicityModel:
    """Extend ``lexicon`` by up to ``max_terms`` terms, and fit its weights and the threshold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labelled documents
    are sampled by a hash of their id. Label rows with a null are ignored, and conflicting labels
    resolve to toxic. If either class is missing, the model uses the given lexicon and the default
    coefficients.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    get_matcher = _shared_matcher(docs.sparkSession, lexicon)

    def normalise_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(get_matcher().fold(text)) for text in texts.to_pylist()],
            pa.string(),
        )

    with Workspace(docs.sparkSession, "toxicity") as workspace:
        labelled = docs.select("doc_id", "text").join(
            workspace.save(sampled_labels).lookup(), "doc_id"
        )
        normalised = labelled.select(
            batches.apply_text_udf(normalise_batch, "string").alias("text"), "toxic"
        )
        examples = workspace.save(normalised).rows
        toxic_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0]
        if toxic_rate in (None, 0, 1):
            return ToxicityModel(lexicon)
        weights = _select_toxic_terms(examples, toxic_rate, max_terms)
        normaliser = WordNormaliser()
        for term, weight in lexicon.weights.items():
            weights[normaliser.term(term)] = max(
                weight, weights.get(normaliser.term(term), 0.0)
            )
        return _calibrate(
            examples, _fit_term_weights(examples, Lexicon(weights, lexicon.exceptions))
        )
