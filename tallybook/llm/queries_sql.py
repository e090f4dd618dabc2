"""Reference DuckDB SQL for the corpus reports. The queries assume unique document ids and are not built to scale."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_LEAKS_SQL = f"""
WITH
docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, words, least(len(words), 10) AS n FROM (SELECT item_id, {_WORDS} AS words FROM benchmark)),
windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM items WHERE n > 0
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word FROM stretches JOIN windows USING (passage)),
leaks AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, leaks.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN leaks USING (doc_id)
"""
