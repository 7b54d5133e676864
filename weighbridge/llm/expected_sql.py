"""Brute-force DuckDB reference SQL defining the expected results of some corpus queries."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM split
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM numbered
),
boilerplate AS (
    SELECT bare, true AS is_cut FROM (SELECT DISTINCT bare, source FROM lines WHERE bare <> '')
    GROUP BY bare HAVING count(*) >= 10
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(is_cut) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_cut IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (bare) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, lang, source, n_chars,
    coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_removed, 0)::INT AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

_FINITE_VECTORS = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

HIGHEST_INNER_PRODUCTS = f"""
WITH whole AS (
    SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)::BIGINT) AS vector
    FROM ({_FINITE_VECTORS})
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(
        list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0
    )::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

VECTOR_GROUPS = f"""
WITH RECURSIVE usable AS (
    FROM ({_FINITE_VECTORS}) WHERE len(list_filter(vector, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM marked
"""
