WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER onwards AS phrase, count(*) OVER onwards AS size
    FROM words
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, true AS starts_repeat
    FROM windows
    WHERE size = 20
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), marked AS (
    SELECT doc_id, place, word,
        count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
