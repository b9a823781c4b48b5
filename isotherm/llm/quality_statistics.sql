-- The counts behind the fixed quality rules, and their verdict.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated_runs AS (
    SELECT doc_id, first
    FROM (
        SELECT doc_id, first,
               string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY first
                                           ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
        FROM (SELECT doc_id, unnest(range(len(words))) AS first, unnest(words) AS word FROM texts)
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(first, first + 5)) AS word FROM repeated_runs)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
