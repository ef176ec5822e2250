"""Brute-force DuckDB SQL reference implementations of the deduplication queries, for tests."""


def _connected_components_sql(nodes_sql: str) -> str:
    return f"""
reached (node, other) AS (
    SELECT node, node FROM ({nodes_sql}) AS nodes (node)
    UNION
    SELECT node, b FROM reached JOIN links ON other = a
), components AS (
    SELECT node, min(other) AS component_id FROM reached GROUP BY node
)"""


TEXT_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT * FROM words)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
), {_connected_components_sql("SELECT doc_id FROM documents")}
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) JOIN components ON doc_id = node
"""

EMBEDDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT DISTINCT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y
    ON x.vec_id != y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.95
), {_connected_components_sql("SELECT vec_id FROM embeddings")}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id,
       vec_id = component_id AS kept
FROM embeddings JOIN components ON vec_id = node
"""
