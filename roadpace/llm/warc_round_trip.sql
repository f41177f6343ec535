WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
firsts AS (
    SELECT *, min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest) AS first_id
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN page_id > first_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id > first_id THEN first_id END AS refers_to,
    true AS intact
FROM firsts
