"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_matches_sql,
    reference_connected_components,
    create_documents_df,
    edge_case_documents,
    plain_words,
    generate_text,
    generate_words,
)
from wristflow.llm import near_duplicates, stars
from wristflow.llm.minhash import (
    MinHashSettings,
    compute_shingle_sets,
    compute_signatures,
)
from wristflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wristflow.llm.queries import text_duplicates
from wristflow.llm.queries_sql import TEXT_DUPLICATE_GROUPS


def brute_force_duplicate_groups(texts: list[str]) -> list[tuple]:
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in map(plain_words, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(range(len(shingles)), edges)
    return [(n, len(shingles[n]), root, n == root) for n, root in roots.items()]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if n in positions else word for n, word in enumerate(words)
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_match_rate_approximates_jaccard_similarity(size):
    match_rates = []
    for trial in range(60):
        tokens = [f"{trial}-{n}" for n in range(size)]
        texts = pa.array([" ".join(tokens), " ".join(tokens[size // 4 :]), ""])
        full_signature, subset_signature, empty_signature = compute_signatures(
            *compute_shingle_sets(texts, 1), bins=200
        )
        assert (
            full_signature.all()
            and subset_signature.all()
            and not empty_signature.any()
        )
        match_rates.append((full_signature == subset_signature).mean())
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.025)


def test_matches_brute_force_on_chains_sparse_groups_and_threshold_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(stars, "PART_SHINGLES", 2000)
    chain_words = generate_words(1, 400)
    base_words = generate_words(2, 200)
    boundary_words = [f"w{n}" for n in range(44)]
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        replace_random_words(base_words, 2 + seed % 6, seed) for seed in range(90)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "words two",
        "É a",
        "é a",
        generate_text(5),
        generate_text(5).upper(),
    ]
    random.Random(0).shuffle(texts)
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, enumerate(texts))),
        brute_force_duplicate_groups(texts),
    )


def test_links_similar_members_that_do_not_match_star_centre(spark):
    passage = generate_text(1, 2000)
    texts = [passage] + [
        f"{passage} {generate_text(n // 2 + 2, 800)} end{n}" for n in range(12)
    ]
    coarse_settings = MinHashSettings(bands=2, bins_per_band=1)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), coarse_settings
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(texts))
    assert groups_df.filter("kept").count() == 7


def test_candidate_pairs_are_bounded_for_large_groups_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []

    def confirm_stars_spy(workspace, candidates_df, shingle_sets, threshold_percent):
        n_pairs = count_if("is_centre") * count_if(~col("is_centre"))
        pair_counts.extend(
            row[1]
            for row in candidates_df.distinct().groupBy("star").agg(n_pairs).collect()
        )
        return stars.confirm_stars(
            workspace, candidates_df, shingle_sets, threshold_percent
        )

    monkeypatch.setattr(near_duplicates, "confirm_stars", confirm_stars_spy)
    texts = [generate_text(1)] * 500 + [
        replace_random_words(generate_words(2, 200), 1, seed) for seed in range(500)
    ]
    texts += [
        f"{generate_text(3, 160)} own{n} {generate_text(n + 9, 39)}" for n in range(500)
    ]
    groups_df = near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
    assert groups_df.filter("kept").count() == 502
    assert sum(pair_counts) < 10 * len(texts)


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *edge_case_documents(),
        (950, generate_text(904, 60_000) + " more"),
        (951, ""),
        (None, None),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"kept": lit("x"), "row": lit(None).cast("int")}
    )
    groups_df = near_duplicate_groups(docs)
    assert_same_rows(
        groups_df.select("doc_id", "component_id", "kept"),
        [(n, 904, False) if n == 950 else (n, n, True) for n, _ in rows],
    )
    assert groups_df.filter("n_shingles = 0").count() == 5
    expected_df = docs.filter("NOT doc_id <=> 950").distinct()
    assert_same_rows(drop_near_duplicates(docs), expected_df)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_text_duplicates_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        text_duplicates(spark, data_dir), TEXT_DUPLICATE_GROUPS, data_dir
    )
