"""Reference queries in plain DuckDB SQL, used to validate the output of the Spark operators."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM runs WHERE place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS content, unnest(range(len(parts))) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), split AS (
    SELECT doc_id, line, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words FROM lines
), masked AS (
    SELECT doc_id, line, CASE
        WHEN list_bool_and([regexp_matches(word, '[0-9]') FOR word IN words]) THEN words
        ELSE [IF(regexp_matches(word, '[0-9]'), '<*>', word) FOR word IN words] END AS tokens
    FROM split
), fields AS (
    SELECT doc_id, line, len(tokens) AS size, tokens[1:2] AS lead,
        unnest(tokens) AS token, unnest(range(len(tokens))) AS place
    FROM masked
), supported AS (
    SELECT *, count(*) OVER (PARTITION BY size, lead, place, token) AS support FROM fields
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY doc_id, line ORDER BY support DESC) AS standing
    FROM supported
), templates AS (
    SELECT doc_id, line, string_agg(
        IF(standing <= greatest((3 * size + 4) // 5, 3), token, '<*>'), ' ' ORDER BY place) AS shape
    FROM ranked GROUP BY doc_id, line
), judged AS (
    SELECT doc_id, line, content,
        shape IS NOT NULL AND count(DISTINCT doc_id) OVER (PARTITION BY shape) >= 5 AS dropped
    FROM lines LEFT JOIN templates USING (doc_id, line)
)
SELECT doc_id,
    IF(count(line) = 0, NULL,
        coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (NOT dropped), '')) AS text,
    count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
