"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TRANSITIVE_CLOSURE_CTE = (
    "reach AS (FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)"
)

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(2, len(words) - 3))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
),
{_TRANSITIVE_CLOSURE_CTE}
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
       coalesce((SELECT min(b) FROM reach WHERE a = doc_id), doc_id) AS component_id
FROM documents
"""

EMBEDDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.93
),
{_TRANSITIVE_CLOSURE_CTE}
SELECT vec_id,
       (SELECT count(*) FROM links WHERE a = vec_id AND a != b) AS n_links,
       coalesce(root, vec_id) AS component_id,
       vec_id = component_id AS kept
FROM embeddings LEFT JOIN (SELECT a AS vec_id, min(b) AS root FROM reach GROUP BY a) USING (vec_id)
"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

ARCHIVE_RECORDS = """
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
             max(page_id) OVER (PARTITION BY payload) AS last_id
      FROM pages)
"""

TEXTS_WITHOUT_REPEATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT *, list(trim(line, ' ' || chr(9) || chr(13))) OVER (
        PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three
    FROM lines
),
judged AS (
    SELECT *, len(three) = 3 AND three != ['', '', '']
              AND row_number() OVER (PARTITION BY three ORDER BY doc_id, number) > 1 AS later
    FROM windows
),
covered AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY number ROWS 2 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS text,
       count(*) AS n_lines,
       count(*) FILTER (removed) AS n_removed,
       coalesce(list(number ORDER BY number) FILTER (removed), []) AS removed_lines
FROM covered
GROUP BY doc_id
"""
