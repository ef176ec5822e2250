"""Test the effect of each corpus pipeline stage. All toxic text and PII are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    generate_words,
)
from wristflow.llm.queries import PACKING_TOKENIZER
from wristflow.llm.tables import read_table, get_tokenizer_path

DOCUMENT_DDL = (
    "doc_id bigint, text string, lang string, n_chars bigint, score string, kept int"
)


def write_corpus(spark, corpus_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, len(text or ""), "extra", None) for doc_id, text in texts
    ]
    create_documents_df(spark, rows, DOCUMENT_DDL).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = create_documents_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 400)) for n in range(150)]
    low_quality = [
        (200 + n, " | ".join(generate_words(200 + n, 200))) for n in range(30)
    ]
    toxic = [
        (300 + n, f"{generate_text(300 + n, 400)} {'idiot m0r0n ' * 4}")
        for n in range(10)
    ]
    duplicates = [
        (400, generate_text(100, 400)),
        (401, f"{generate_text(101, 400)} ba"),
        (102, generate_text(102, 400)),
    ]
    pii_doc = (500, f"{generate_text(500, 400)} ann at example dot com")
    labels = [(n, 1, 0) for n in range(60)] + [(200, 0, 0), (300, 1, 1), (301, 1, 1)]
    corpus_dir = write_corpus(
        spark, tmp_path, [*clean, *low_quality, *toxic, *duplicates, pii_doc], labels
    )

    docs, ids_by_stage = read_table(spark, corpus_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, corpus_dir)
        assert result_df.dtypes == docs.dtypes
        result_df.write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    pending_removal_by_stage = ([*toxic, *duplicates], duplicates, [], [])
    assert ids_by_stage == [
        sorted(n for n, _ in [*clean, pii_doc, *pending])
        for pending in pending_removal_by_stage
    ]

    redacted = docs.filter("doc_id = 500").first()
    assert (
        redacted.text == f"{generate_text(500, 400)} [EMAIL]"
        and redacted.n_chars == len(redacted.text)
    )
    chunk = (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
        .filter("doc_id = 500")
        .first()
    )
    token_ids = (
        Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
        .encode(redacted.text)
        .ids
    )
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [*token_ids, 2]


def test_edge_case_rows_pass_through_pipeline(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, edge_case_documents(), [(None, None, None), (901, None, 0)]
    )
    first_chunks = corpus_pipeline.run(spark, corpus_dir).filter("start = 0").collect()
    assert sorted(row.doc_id or 0 for row in first_chunks) == [0, *range(901, 908)]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
