-- Where each document names one of three common licences.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS second, unnest(words[3:]) AS third,
           unnest(range(len(words))) AS place
    FROM worded
), named AS (
    SELECT doc_id, place, CASE
        WHEN word = 'mit' AND second = 'license' THEN 'mit'
        WHEN word = 'apache' AND second = 'license' THEN 'apache'
        WHEN word = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
    END AS label
    FROM placed WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN named USING (doc_id)
GROUP BY doc_id, n_words
