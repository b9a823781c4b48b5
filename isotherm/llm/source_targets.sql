-- Each document's size, and the size and target of its source.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 1.5::DOUBLE * sum(sum(size)) OVER () AS budget,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT 0::DOUBLE AS level
    UNION
    SELECT (any_value(budget) - sum(if(is_full, 2 * source_size, 0))) / sum(if(is_full, 0, weight))
    FROM (SELECT *, weight * level > 2 * source_size AS is_full FROM sources, levels)
    GROUP BY level
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
