"""DuckDB equivalents of the queries in ``queries`` that can be expressed in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text FROM documents),
lines AS (
    SELECT *, trim(line, E' \t\r\x0B\x0C') AS content
    FROM (SELECT page, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT page, source, string_split(text, chr(10)) AS parts FROM pages))),
boilerplate AS (
    SELECT used.source, content
    FROM (SELECT source, content, count(DISTINCT page) AS n FROM lines GROUP BY ALL) used
    JOIN (SELECT source, count(*) AS total FROM pages GROUP BY ALL) hosts
      ON used.source IS NOT DISTINCT FROM hosts.source
    WHERE content != '' AND n >= 5 AND n / total > 0.02),
stripped AS (
    SELECT page,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.content IS NULL), '')
               AS text,
           count(*) AS n_lines,
           count(b.content) AS n_dropped
    FROM lines
    LEFT JOIN boilerplate b
      ON lines.source IS NOT DISTINCT FROM b.source AND lines.content = b.content
    GROUP BY page)
SELECT doc_id, source, stripped.text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM pages LEFT JOIN stripped USING (page)
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT doc_id, place, n,
                 concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
                     AS shingle
          FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                       generate_subscripts(words, 1) AS place
                FROM worded)
          WINDOW w AS (PARTITION BY doc_id ORDER BY place))
    WHERE place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
"""
