"""Small test corpora and helpers. All texts, names and numbers are synthetic."""

import os
import random
import re

import duckdb

from tests.compare import assert_same_rows
from wristflow.operators.sizing import create_local_dataframe

DOCUMENT_DDL = "doc_id bigint, text string"
EMBEDDING_DDL = "vec_id bigint, embedding array<double>"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in ou éa".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words, with shorter words occurring more often."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3))))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int = 120) -> str:
    return " ".join(generate_words(seed, n_words))


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def create_documents_df(spark, rows, schema: str = DOCUMENT_DDL):
    return create_local_dataframe(spark, list(rows), schema)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty, blank and long texts, rare characters and duplicates."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (None, "a row without an id"),
        (904, generate_text(904, 60_000)),
        (905, "x" * 30_000),
        (906, "ÄÖ İ ß 日本語 \U0001f600 e\u0301 a\u00a0b ▁ \x00 <|endoftext|> it's 42"),
        (907, "The same row twice"),
        (907, "The same row twice"),
    ]


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(actual_df, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match ``sql`` run in DuckDB on a corpus."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        expected = connection.execute(sql)
        assert actual_df.columns == [column[0] for column in expected.description]
        assert_same_rows(actual_df, expected.fetchall())
