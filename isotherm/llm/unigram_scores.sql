-- Each document's score under the word counts of the documents that are not held out.
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        SELECT doc_id,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS lowered,
               -- CRC-32 of the id as text, bit by bit.
               xor(list_reduce(
                   [4294967295] || flatten([[ascii(digit) >> bit & 1 FOR bit IN range(8)]
                                            FOR digit IN string_split(doc_id::VARCHAR, '')]),
                   lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)
               ), 4294967295) % 7 = 2 AS held_out
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
