"""Tests for matching obfuscated terms and learning new ones. All abusive text is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    get_physical_plan,
    generate_text,
)
from wristflow.llm.lexicon import Lexicon, LexiconMatcher
from wristflow.llm.queries import toxicity_scores
from wristflow.llm.tables import read_table
from wristflow.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABEL_DDL = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "text, n_matches",
    [
        ("You IDIOT!!", 1),
        ("1d10t, m0r0n and 5cum", 3),
        ("іdіоt in Cyrillic, ＩＤＩＯＴ in full width, 𝐢𝐝𝐢𝐨𝐭 in bold", 3),
        ("id\u200biot ídïòt", 2),
        ("a$$hole c1own $tupid sh!t", 4),
        ("scum$$$ trash###", 2),
        ("shut \n up, idiots", 2),
        ("the oxymoron of a scumble", 0),
        ("a trash can and a circus clown", 0),
        ("trash cans are for trash", 1),
        ("5417 and 10101 are numbers", 0),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, n_matches):
    matcher = LexiconMatcher(Lexicon())
    assert matcher.weigh(matcher.fold(text))[0] == n_matches


def test_automaton_matches_brute_force_search():
    weights = {"a": 0.1, "a b": 0.5, "ab*": 0.3, "abb": 0.9, "b": 0.2}
    matcher = LexiconMatcher(Lexicon(weights, ["c a"]))

    @given(st.lists(st.sampled_from(["a", "b", "ab", "abb", "abc", "c"]), max_size=12))
    @settings(deadline=None)
    def check(words):
        expected = []
        for index, word in enumerate(words):
            unigrams = (
                [] if words[max(index - 1, 0) : index + 1] == ["c", "a"] else [word]
            )
            terms = [
                *unigrams,
                f"{word[:2]}*",
                f"{word} {''.join(words[index + 1 : index + 2])}",
            ]
            expected += sorted(weights[term] for term in terms if term in weights)[-1:]
        assert matcher.weigh(words) == (len(expected), pytest.approx(sum(expected)))

    check()


def test_score_decreases_with_length_and_edge_cases_score_lowest(spark):
    toxic_rows = [
        (1, "what an idiot"),
        (2, f"{generate_text(1, 3000)} {'moron ' * 60}"),
    ]
    rows = [
        *edge_case_documents(),
        (3, f"what an idiot {generate_text(1, 3000)}"),
        *toxic_rows,
    ]
    docs_df = create_documents_df(spark, rows).withColumn("Score", lit("clash"))
    scored_df = score_toxicity(docs_df, ToxicityModel())
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert min(scores[1], scores[2]) > 0.5 > scores[3] > scores[901] == scores[902] > 0
    assert_same_rows(
        drop_toxic(docs_df, ToxicityModel()), [(*row, "clash") for row in rows[:-2]]
    )
    assert score_toxicity(docs_df.limit(0), ToxicityModel()).collect() == []
    assert drop_toxic(docs_df, ToxicityModel(Lexicon({}, []))).count() == len(rows)


def test_fit_learns_new_terms_and_ignores_cooccurring_benign_terms(spark):
    slurs = ["zorblat", "quuxard", "fnorble"]
    rows = [
        (n, f"{generate_text(n)} {f'{slurs[n % 3]} ' * 3 if n % 8 == 0 else ''}")
        for n in range(400)
    ]
    near_duplicates = [
        (1000 + n, f"{generate_text(1000)} zorblat zorblat innocent v{n}")
        for n in range(80)
    ]
    benign_rows = [
        (2000 + n, f"innocent {generate_text(2000 + n, 20)}") for n in range(12)
    ]
    docs_df = create_documents_df(
        spark, rows + near_duplicates + benign_rows + edge_case_documents()
    )
    labels = [(n, int(n % 8 == 0)) for n in range(300)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    labels += [(2000 + n, 0) for n in range(10)] + [
        (None, 1),
        (5, None),
        (901, 0),
        (907, 0),
    ] * 2
    model = fit_toxicity(docs_df, create_documents_df(spark, labels, LABEL_DDL))
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(docs_df, model).filter("score >= 0.5").collect()
    }
    assert flagged_ids == set(range(0, 400, 8)) | {n for n, _ in near_duplicates}


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)]])
def test_fit_keeps_initial_lexicon_when_a_class_is_missing(spark, labels):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b")])
    assert (
        fit_toxicity(docs_df, create_documents_df(spark, labels, LABEL_DDL))
        == ToxicityModel()
    )


def test_model_without_predictive_terms_flags_nothing(spark):
    docs_df = create_documents_df(spark, [(1, None), (2, ""), (3, "")])
    model = fit_toxicity(
        docs_df, create_documents_df(spark, [(1, 1), (2, 0), (3, 0)], LABEL_DDL)
    )
    assert drop_toxic(docs_df, model).count() == 3


def test_query_meets_recall_and_precision_thresholds_on_held_out_documents(
    spark, data_dir
):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    scored_df = toxicity_scores(spark, large_data_dir).filter("held_out")
    labelled_rows = scored_df.join(
        read_table(spark, large_data_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in labelled_rows)
    assert true_positives / sum(row.toxic for row in labelled_rows) > 0.85
    assert true_positives / sum(row.predicted for row in labelled_rows) > 0.9
