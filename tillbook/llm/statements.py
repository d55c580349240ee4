"""DuckDB statements that say independently what a query returns. The tests compare the two."""

REPEATED_WORDS_SQL = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS text_no, doc_id,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), places AS (
        SELECT text_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
    ), windows AS (
        SELECT text_no, place, md5(string_agg(word, ' ') OVER ahead) AS digest
        FROM places
        WINDOW ahead AS (
            PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        QUALIFY count(*) OVER ahead = 35
    ), removed AS (
        SELECT text_no, unnest(range(place, place + 35)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1)
    ), kept AS (
        SELECT text_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM places ANTI JOIN removed USING (text_no, place)
        GROUP BY text_no
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (text_no)
"""
