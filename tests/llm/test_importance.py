"""Test that importance resampling selects text similar to the target, in proportion to weight."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    get_physical_plan,
    generate_text,
    generate_words,
)
from wristflow.llm.importance import (
    ImportanceModel,
    bucket_counts,
    fit_importance,
    hashed_features,
    kth_largest,
    resample,
)
from wristflow.llm.queries import quality_resample, resample_towards_labelled
from wristflow.llm.tables import read_table


def test_drops_low_quality_text_and_keeps_unlabelled_prose(spark):
    low_quality = [" | ".join(generate_words(n, 120)) for n in range(10)]
    low_quality += ["!! ".join(generate_words(n, 120)).upper() for n in range(10)] + [
        f"{generate_text(7, 3)} " * 300
    ] * 3
    docs = create_documents_df(
        spark, enumerate([generate_text(n, 300) for n in range(200)] + low_quality)
    )
    sample = resample(docs, fit_importance(docs.filter("doc_id < 80"), docs))
    sampled_df = docs.filter(sample.is_kept)
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(200))
    assert_same_rows(
        sample.decisions.filter("kept").select("doc_id"), sampled_df.select("doc_id")
    )
    assert "Exchange" not in get_physical_plan(sampled_df)


def test_counts_and_weights_cover_every_feature(spark):
    texts = ["a b, c", "a", "x " * 20]
    docs = create_documents_df(spark, enumerate(texts))
    counts = bucket_counts(docs, 50)
    assert (counts[:-1].sum(), counts[-1]) == ((4 + 3) + (1 + 1) + (20 + 19), 15 - 3)
    model = ImportanceModel(np.linspace(-1, 1, 51))
    expected = [
        sum(
            model.log_ratios[buckets].sum()
            for buckets, _ in hashed_features(pa.array([text]), 50)
        )
        for text in texts
    ]
    log_weights = [row[0] for row in docs.select(model.log_weight()).collect()]
    assert log_weights == pytest.approx(expected, abs=1e-6)


def test_resample_selects_gumbel_top_k_in_proportion_to_weights(spark):
    docs = create_documents_df(
        spark, [(n, "word" if n % 2 else "") for n in range(20_000)]
    )
    triple_weight_model = ImportanceModel(np.full(11, math.log(3) / 2))
    rows = resample(docs, triple_weight_model, k=600).decisions.collect()
    sampled_ids = {row.doc_id for row in rows if row.kept}
    assert sampled_ids == {
        row.doc_id for row in sorted(rows, key=lambda row: -row.gumbel_key)[:600]
    }
    assert sum(n % 2 for n in sampled_ids) / 600 == pytest.approx(0.75, abs=0.06)
    repartitioned_sample_df = resample(
        docs.repartition(3), triple_weight_model, k=600
    ).decisions.filter("kept")
    assert {row.doc_id for row in repartitioned_sample_df.collect()} == sampled_ids


def test_radix_select_handles_ties_and_negative_values(spark):
    values = [random.Random(n).randint(-(2**62), 2**62) for n in range(20)] + [
        -1,
        0,
        0,
        0,
        1,
    ]
    keys_df = create_documents_df(spark, [(value,) for value in values], "key bigint")
    for k in (1, 12, len(values)):
        assert kth_largest(keys_df, "key", k) == sorted(values)[-k]


def test_handles_edge_case_rows_and_sample_sizes(spark):
    docs = create_documents_df(spark, edge_case_documents()).withColumns(
        {"key": lit("x"), "kept": lit(0)}
    )
    model = fit_importance(docs.limit(0), docs)
    assert_same_rows(
        resample(docs, model).decisions.select("doc_id", "log_weight", "kept"),
        [(doc_id, 0.0, True) for doc_id, _ in edge_case_documents()],
    )
    assert docs.filter(resample(docs, model, k=0).is_kept).count() == 0
    assert_same_rows(
        docs.filter(resample(docs, fit_importance(docs, docs), k=99).is_kept), docs
    )
    empty_df = docs.limit(0)
    assert resample(empty_df, fit_importance(empty_df, empty_df)).decisions.count() == 0


def test_sampling_decisions_match_held_out_labels(spark, data_dir):
    docs, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    sample = resample_towards_labelled(docs, labels_df.filter("doc_id % 3 != 0"))
    held_out_rows = sample.decisions.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert (
        sum(row.kept == row.quality for row in held_out_rows) / len(held_out_rows)
        > 0.95
    )
    assert quality_resample(spark, data_dir).count() == docs.count()
