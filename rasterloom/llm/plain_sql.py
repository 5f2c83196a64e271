"""DuckDB SQL reference implementations of selected queries, which tests compare results against."""

QUALITY_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, page, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n,
           trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                               '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS normalised
    FROM (SELECT doc_id, source, md5(text) AS page, unnest(string_split(text, chr(10))) AS line
          FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, normalised) AS pages,
           count(DISTINCT page) OVER (PARTITION BY source) AS host_pages
    FROM lines
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (pages > 5 AND pages / host_pages > 0.02) AS n_removed_lines,
           sum(n) FILTER (pages > 5 AND pages / host_pages > 0.02) AS n_removed_words
    FROM counted GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       2 * n_removed_words > n_words AS depleted, NOT (base_failed OR depleted) AS kept
FROM measured
"""

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT *, nullif(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)), '') AS trimmed
    FROM (SELECT doc_id, source, page, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, md5(text) AS page, string_split(text, chr(10)) AS parts FROM documents))
), judged AS (
    SELECT *, trimmed IS NOT NULL AND pages >= 5 AND pages / host_pages > 0.01 AS boilerplate
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, trimmed) AS pages,
                 count(DISTINCT CASE WHEN trimmed IS NOT NULL THEN page END)
                     OVER (PARTITION BY source) AS host_pages
          FROM lines)
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT boilerplate), '') AS text,
           count(*) FILTER (boilerplate) AS n_lines,
           sum(length(line)) FILTER (boilerplate) AS n_chars
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_removed_lines,
       coalesce(cleaned.n_chars, 0)::BIGINT AS n_removed_chars
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
