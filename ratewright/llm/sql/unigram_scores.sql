-- Each document's log10 probability under a word model with add-one smoothing. A blank stands for the end token.
WITH folded AS (
    -- CRC-32 of the id as text, bit by bit.
    SELECT doc_id, text, xor(4294967295, list_reduce(
        flatten([[(ord(digit)::BIGINT >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)),
        4294967295
    )) % 7 = 2 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) || [' ']) AS token
    FROM folded
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       fsum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
