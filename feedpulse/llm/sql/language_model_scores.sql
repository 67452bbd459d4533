-- The columns up to the additive unigram baseline. The empty word stands for the end token.
WITH docs AS (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
        -- CRC-32 of the id's digits, bit by bit, with the standard reversed polynomial.
        xor(4294967295, list_reduce(
            flatten([[(ascii(c) >> n) & 1 FOR n IN range(8)] FOR c IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295
        )) % 10 = 0 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM docs
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
