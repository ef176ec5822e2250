"""Test lattice scores against the sum over all segmentations, and word scores against counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    plain_words,
    generate_text,
)
from tests.llm.toy_pieces import TOY_VOCABULARY, enumerate_segmentations
from wristflow.llm.lattice import Lattice, score_documents
from wristflow.llm.piece_fitting import PRIOR_PSEUDOCOUNT, PieceCounter, fit_pieces
from wristflow.llm.pieces import load_vocabulary
from wristflow.llm.queries import PIECE_MODEL, text_likelihoods
from wristflow.llm.tables import read_table, get_tokenizer_path
from wristflow.llm.word_counts import count_words

END_TOKEN = " "


def count_tokens(texts) -> Counter:
    return Counter(token for text in texts for token in [*plain_words(text), END_TOKEN])


def reference_word_scores(
    text: str | None, counts: Counter, total: int
) -> tuple[int, int, float]:
    tokens = [*plain_words(text), END_TOKEN]
    log_probs = (
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), math.fsum(log_probs)


@given(st.text("ab cé", max_size=10))
@settings(deadline=None, max_examples=200)
def test_forward_algorithm_sums_over_all_segmentations(text):
    segmentations = enumerate_segmentations(text and f" {text}")
    total = sum(
        math.exp(sum(TOY_VOCABULARY.log_probabilities[n] for n in ids))
        for ids in segmentations
    )
    assert Lattice(TOY_VOCABULARY).log_marginals(pa.array([text]))[0] == pytest.approx(
        math.log(total)
    )


def test_pretrained_vocabulary_is_normalised_and_scores_real_words_higher():
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_MODEL))
    log_probs = np.array(vocabulary.log_probabilities)[
        vocabulary.text_ids + vocabulary.byte_ids
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)
    sentence = "the weather is fine this morning"
    original_score, reversed_score = Lattice(vocabulary).log_marginals(
        pa.array([sentence, sentence[::-1]])
    )
    assert 0 > original_score > reversed_score


@pytest.mark.parametrize("max_frequent", [0, 300, 10**6])
def test_edge_case_scores_are_independent_of_frequent_word_limit(spark, max_frequent):
    rows = [*edge_case_documents(), *((n, generate_text(n).title()) for n in range(30))]
    docs = create_documents_df(spark, rows).withColumns(
        {"score": lit("x"), "word": lit(None)}
    )
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 2]
    counts = count_tokens(train_texts)
    lattice = Lattice(TOY_VOCABULARY)
    end_prob = (len(train_texts) + 0.5) / (counts.total() + 1)

    def compute_word_log_prob(word: str) -> float:
        n_words = counts.total() - counts[END_TOKEN]
        n_distinct = len(counts) - 1
        log_pseudocount = lattice.forward(f" {word}") + math.log(n_distinct)
        log_smoothed_count = (
            np.logaddexp(log_pseudocount, math.log(counts[word]))
            if counts[word]
            else log_pseudocount
        )
        return log_smoothed_count - math.log(n_words + n_distinct)

    def build_expected_row(doc_id, text):
        log_probs = [
            compute_word_log_prob(word) + math.log(1 - end_prob)
            for word in plain_words(text)
        ]
        score = (math.fsum(log_probs) + math.log(end_prob)) / math.log(10)
        return doc_id, *reference_word_scores(text, counts, counts.total()), score

    model = count_words(docs.filter("doc_id % 2 = 1"), max_frequent)
    assert len(model.frequent()) <= max_frequent
    assert_same_rows(
        score_documents(docs, TOY_VOCABULARY, model),
        [build_expected_row(*row) for row in rows],
    )


def test_handles_empty_tables(spark):
    docs = create_documents_df(spark, [(1, "ab")])
    empty_model = count_words(docs.limit(0))
    assert score_documents(docs.limit(0), TOY_VOCABULARY, empty_model).count() == 0
    (row,) = score_documents(docs, TOY_VOCABULARY, empty_model).collect()
    assert row[:4] == (1, 2, 0, 0.0) and -10 < row.score < 0


def test_text_likelihoods_query_fits_on_train_split_and_scores_all_documents(
    spark, data_dir
):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    held_out = {n: zlib.crc32(str(n).encode()) % 5 == 1 for n in texts}
    counts = count_tokens(text for n, text in texts.items() if not held_out[n])
    total = counts.total()
    result_df = text_likelihoods(spark, data_dir).filter("score < 0")
    assert_same_rows(
        result_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (n, held_out[n], total, *reference_word_scores(text, counts, total))
            for n, text in texts.items()
        ],
    )


def brute_force_expected_counts(words, log_probs: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(log_probs))
    for word in words:
        segmentations = enumerate_segmentations(word and f" {word}")
        probs = np.exp([log_probs[ids].sum() for ids in segmentations])
        for ids, posterior in zip(segmentations, probs / probs.sum()):
            np.add.at(counts, ids, posterior)
    return counts


@given(st.lists(st.text("ab cé", max_size=8), max_size=4))
@settings(deadline=None, max_examples=200)
def test_expected_piece_counts_match_brute_force(words):
    log_probs = np.array(TOY_VOCABULARY.log_probabilities)
    counts = PieceCounter(TOY_VOCABULARY).expected_uses(
        pa.array(words, pa.string()), log_probs
    )
    assert counts == pytest.approx(brute_force_expected_counts(words, log_probs))


def test_expected_piece_counts_cover_every_byte_of_long_word():
    word = "ab" * 40_000 + "é" * 700
    counts = PieceCounter(TOY_VOCABULARY).expected_uses(
        pa.array([word]), np.array(TOY_VOCABULARY.log_probabilities)
    )
    assert counts @ list(map(len, TOY_VOCABULARY.surfaces)) == pytest.approx(
        len(f" {word}".encode())
    )


def test_fit_pieces_matches_reference_expectation_maximisation(spark, many_blocks):
    docs = create_documents_df(
        spark, [(1, "abab ABA cab"), (2, "abab bbbba é"), (3, None)]
    )
    log_probs = np.array(TOY_VOCABULARY.log_probabilities)
    for _ in range(2):
        counts = brute_force_expected_counts(
            ["abab", "aba", "cab", "bbbba", "é"], log_probs
        )
        smoothed_counts = counts + PRIOR_PSEUDOCOUNT * np.exp(
            TOY_VOCABULARY.log_probabilities
        )
        log_probs = np.log(smoothed_counts / smoothed_counts.sum())
    assert fit_pieces(
        TOY_VOCABULARY, count_words(docs), 2
    ).log_probabilities == pytest.approx(log_probs)
    assert (
        fit_pieces(TOY_VOCABULARY, count_words(docs.filter("text IS NULL")))
        == TOY_VOCABULARY
    )


def test_held_out_scores_are_close_to_word_model_baseline(spark, tmp_path):
    # The language is synthetic, so none of its words are in the pretrained vocabulary.
    rng = random.Random(0)
    syllables = "zu keit ouq vi ñar th ble os ga ung".split()
    words = ["".join(rng.choices(syllables, k=4)) for _ in range(2000)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    rows = [(n, " ".join(rng.choices(words, weights, k=100))) for n in range(200)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    held_out_df = text_likelihoods(spark, str(tmp_path)).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert score == pytest.approx(base_score, rel=0.1)
