WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), letters AS (
    -- Five hexadecimal digits make four letters of base 32.
    SELECT digest, place, (('0x' || substr(digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31 AS letter
    FROM (SELECT digest, unnest(range(32)) AS place FROM (SELECT DISTINCT digest FROM payloads))
), digests AS (
    SELECT digest,
        string_agg(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', letter + 1, 1), '' ORDER BY place) AS payload_digest
    FROM letters
    GROUP BY digest
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads JOIN digests USING (digest)
